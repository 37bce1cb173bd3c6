"""Tests for Relative Lempel-Ziv substring deduplication against a brute-force index of all windows."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    create_documents_df,
    generate_text,
)
from tests.support import get_physical_plan
from zonewatt.llm.substrings import remove_repeated_passages


def assert_matches_brute_force(docs_df, rows, window, **kwargs):
    result_df = remove_repeated_passages(docs_df, window, **kwargs).drop("spans")
    assert to_multiset(result_df) == to_multiset(
        brute_force.without_repeats(rows, window)
    )


def test_handles_edge_cases_and_passage_copied_from_end_of_long_text(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (
            30,
            f"{generate_text(1)}\t{generate_text(4)} {generate_text(5, 30_000)[-900:]}",
        ),
        (31, "la " * 12),
        (32, "la " * 13),
    ]
    assert_matches_brute_force(
        create_documents_df(spark, rows, clashing=["references", "block", "n_words"]),
        rows,
        13,
    )


@pytest.mark.parametrize(
    "window, alphabet", [(13, "ab"), (4, "abcdefg"), (1, list(map(str, range(900))))]
)
def test_dense_overlaps_across_small_blocks_batches_and_buckets(
    spark, monkeypatch, window, alphabet
):
    monkeypatch.setattr("zonewatt.llm.batches.BATCH_BYTES", 1000)
    monkeypatch.setattr("zonewatt.llm.buckets.PORTION_RECORDS", 50)
    monkeypatch.setattr("zonewatt.llm.buckets.FAN_OUT", 3)
    rng = random.Random(window)
    rows = [
        (rng.randint(-50, 50), " ".join(rng.choices(alphabet, k=rng.randint(0, 60))))
        for _ in range(80)
    ]
    assert_matches_brute_force(
        create_documents_df(spark, rows, 3),
        rows,
        window,
        block_words=5,
        bucket_bytes=500,
    )


def test_detects_repeat_spanning_a_factor_boundary(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "a b c d"), (2, "c d e"), (3, "x a b c d e y z b c d"), (4, "x y z")],
    )
    rows = remove_repeated_passages(docs_df, 3).collect()
    results_by_id = {
        row.doc_id: (list(map(tuple, row.spans)), row.kept_text) for row in rows
    }
    # Document 4 is unchanged because it only matches the deduplicated text of document 3, not the original.
    assert results_by_id[3] == ([(1, 6), (8, 11)], "x y z") and results_by_id[4] == (
        [],
        "x y z",
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(n, generate_text(7)) for n in range(500)]],
    ids=["none", "null", "copies"],
)
def test_handles_empty_null_and_fully_duplicated_input(spark, rows):
    assert_matches_brute_force(create_documents_df(spark, rows), rows, 13)


def test_texts_are_shuffled_only_once(spark, tmp_path):
    create_documents_df(
        spark, [(1, generate_text(1)), (2, generate_text(1))]
    ).write.parquet(f"{tmp_path}/documents")
    result_df = remove_repeated_passages(spark.read.parquet(f"{tmp_path}/documents"))
    result_df.collect()
    assert "ReusedExchange [doc_id" in get_physical_plan(result_df)
