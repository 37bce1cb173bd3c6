"""Spaced seeds against a comparison of every window with every other."""

import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    create_documents_df,
    generate_text,
)
from zonewatt.llm.decontamination import (
    OverlapConfig,
    contamination_report,
    drop_contaminated,
)

ITEM_TOKENS = [f"token{n}" for n in range(13)]


def create_benchmark_df(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "item_id long, text string"
    ).coalesce(1)


def get_contaminated_ids(docs, items):
    return {
        row.doc_id
        for row in contamination_report(docs, items).collect()
        if row.contaminated
    }


def test_any_two_substitutions_are_seen_through_and_no_three(spark):
    changes = [*combinations(range(13), 2), *combinations(range(13), 3)]
    copies = (
        " ".join(
            "other" if at in changed else token for at, token in enumerate(ITEM_TOKENS)
        )
        for changed in changes
    )
    docs = create_documents_df(
        spark,
        (
            (n, f"{generate_text(n, n % 3)} {copy} {generate_text(n, n % 2)}")
            for n, copy in enumerate(copies)
        ),
    )
    assert get_contaminated_ids(
        docs, create_benchmark_df(spark, [" ".join(ITEM_TOKENS)])
    ) == set(range(78))


@pytest.mark.parametrize(
    "is_large", [True, False], ids=["too large to broadcast or filter", "small"]
)
def test_random_texts_match_brute_force(spark, monkeypatch, is_large):
    for limit in ["_MAX_FILTER_POWER", "_MAX_BROADCAST_TOKENS"] if is_large else []:
        monkeypatch.setattr(f"zonewatt.llm.decontamination.{limit}", 1)
    rng = random.Random(1)
    items, texts = (
        [rng.choices("abc", k=rng.randint(11, 40)) for _ in range(count)]
        for count in (6, 120)
    )

    def overlaps(text, item):
        for shift in range(-len(item), len(text)):
            equal = [
                0 <= at + shift < len(text) and text[at + shift] == token
                for at, token in enumerate(item)
            ]
            if any(sum(equal[start : start + 13]) >= 11 for start in range(len(item))):
                return True
        return False

    expected = {
        n for n, text in enumerate(texts) if any(overlaps(text, item) for item in items)
    }
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    assert (
        get_contaminated_ids(docs, create_benchmark_df(spark, map(" ".join, items)))
        == expected
    )
    assert 10 < len(expected) < 110


def test_case_and_punctuation_hide_nothing_and_short_items_must_be_whole(spark):
    items = create_benchmark_df(
        spark, [None, "", "far too short", "Où est la gare, s'il vous plaît?"]
    )
    texts = [
        "… “OÙ est\nla gare—s’il vous plaît”",
        "où est la gare s'il vous",
        "far too short",
    ]
    assert get_contaminated_ids(
        create_documents_df(spark, enumerate(texts)), items
    ) == {0}


@pytest.mark.parametrize("most_keys", [0, 100], ids=["shuffled", "broadcast"])
def test_odd_rows_are_judged_by_their_own_text(spark, monkeypatch, most_keys):
    monkeypatch.setattr("zonewatt.llm.tables.MAX_BROADCAST_KEYS", most_keys)
    leaked = [generate_text(1), generate_text(3), generate_text(5, 30_000)]
    docs = create_documents_df(
        spark, EDGE_CASE_DOCS, clashing=["key", "seed", "text_hash", "item_id"]
    )
    items = create_benchmark_df(spark, [text[-200:] for text in leaked])
    report = contamination_report(docs, items).select(
        "doc_id", "contaminated", "item_id"
    )
    item_of = {text: item_id for item_id, text in enumerate(leaked)}
    assert to_multiset(report) == to_multiset(
        (n, text in leaked, item_of.get(text)) for n, text in EDGE_CASE_DOCS
    )
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(
        row for row in docs.collect() if row.text not in leaked
    )


def test_empty_tables_contaminate_nothing(spark):
    assert (
        get_contaminated_ids(
            create_documents_df(spark, EDGE_CASE_DOCS), create_benchmark_df(spark, [])
        )
        == set()
    )
    assert (
        contamination_report(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [generate_text(1)]),
        ).collect()
        == []
    )


def test_masks_that_could_miss_an_overlap_are_refused():
    with pytest.raises(ValueError, match="no mask finds"):
        OverlapConfig(masks=("1111111",))
