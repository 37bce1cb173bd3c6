"""Tests for SimHash fingerprints, edges and connected components against a brute-force pairwise comparison."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    create_documents_df,
    generate_text,
)
from zonewatt.llm.components import connected_components
from zonewatt.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)

DOCS = [
    *EDGE_CASE_DOCS,
    *((100 + n, f"{generate_text(9, 900)} Edit{n}") for n in range(20)),
    (99, generate_text(9, 900).replace("ka", "KA")),
]


def signed(value):
    return value - (value >> 63 << 64)


@pytest.fixture(scope="module")
def groups():
    """Return each document's fingerprint, along with the fingerprints and document ids in its group."""
    fingerprints = [brute_force.compute_fingerprint(text) for _, text in DOCS]
    components = brute_force.find_connected_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 2
    )
    ids_by_group = {
        group: [
            doc_id
            for (doc_id, _), fingerprint in zip(DOCS, fingerprints)
            if fingerprint in group
        ]
        for group in components.values()
    }
    return [
        (fingerprint, components[fingerprint], ids_by_group[components[fingerprint]])
        for fingerprint in fingerprints
    ]


def min_non_null_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def test_near_duplicate_groups_match_brute_force(spark, groups):
    groups_df = near_duplicate_groups(
        create_documents_df(
            spark, DOCS, clashing=["fingerprint", "root", "component_id"]
        )
    )
    expected = (
        (doc_id, signed(fingerprint), min_non_null_id(ids))
        for (doc_id, _), (fingerprint, _, ids) in zip(DOCS, groups)
    )
    assert to_multiset(
        groups_df.select("doc_id", "fingerprint", "component_id")
    ) == to_multiset(expected)
    assert len(groups[-1][1]) > 1


def test_deduplication_keeps_exactly_one_row_per_group(spark, groups):
    docs_df = create_documents_df(spark, DOCS, clashing=["key", "count", "stays"])
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert to_multiset((row.doc_id,) for row in deduplicated_rows) == to_multiset(
        {group: (min_non_null_id(ids),) for _, group, ids in groups}.values()
    )
    assert to_multiset(deduplicated_rows) <= to_multiset(docs_df)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("distance, segments", [(2, 32), (3, 16), (1, 4)])
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, segments
):
    monkeypatch.setattr("zonewatt.llm.batches.BATCH_BYTES", 2000)
    rng = random.Random(distance)
    values = [0, 2**64 - 1, 2**63, 0x5555555555555555, 0xAAAAAAAAAAAAAAAA]
    for _ in range(300):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in set(values)], "fingerprint long"
    ).coalesce(2)
    components = brute_force.find_connected_components(
        values, lambda left, right: (left ^ right).bit_count() <= distance
    )
    expected = {
        (signed(value), min(map(signed, group))) for value, group in components.items()
    }
    actual_df = connected_components(
        build_fingerprint_edges(fingerprints_df, distance, segments)
    )
    assert to_multiset(actual_df) == to_multiset(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_chain_and_star_components_are_merged_across_blocks(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (7, 7),
        (900, 900),
    ]
    random.Random(1).shuffle(edges)
    actual_df = connected_components(
        spark.createDataFrame(edges, "one long, other long"), block_links=25
    )
    star_component = [(node, 100) for node in [*range(101, 140), 500]]
    assert to_multiset(actual_df) == to_multiset(
        [*((node, 0) for node in range(1, 60)), *star_component]
    )
