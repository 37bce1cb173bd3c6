"""Test rule statistics against a brute-force reference, and isolation forest predictions on unlabeled documents."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    create_documents_df,
    generate_text,
)
from zonewatt.llm.isolation_forest import IsolationForest
from zonewatt.llm.quality import QualityModel, evaluate_quality, with_rule_statistics

# Deliberate text corruptions, none of which violates a hard rule.
WORD_CORRUPTIONS = [
    "{}$$$".format,
    "{} |".format,
    "{0} {0}".format,
    lambda word: f"{word.upper()}!!",
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def is_good(doc_id):
    return doc_id % 5 > 0


@pytest.fixture(scope="module")
def mixed(spark):
    def build_text(doc_id):
        return (
            generate_text(doc_id, 40 + doc_id)
            if is_good(doc_id)
            else " ".join(
                map(
                    WORD_CORRUPTIONS[doc_id // 5 % 4],
                    generate_text(doc_id, 40 + doc_id).split(),
                )
            )
        )

    return create_documents_df(
        spark, ((doc_id, build_text(doc_id)) for doc_id in range(300))
    )


def test_edge_case_statistics_match_brute_force_and_only_hard_rules_apply_without_labels(
    spark,
):
    docs = create_documents_df(
        spark, EDGE_CASE_DOCS, clashing=["n_words", "kept", "computed"]
    )
    expected = [
        (doc_id, *brute_force.compute_rule_statistics(text))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert to_multiset(evaluate_quality(docs, labels(spark, []))) == to_multiset(
        (*row, not row[-1], 0.0) for row in expected
    )
    filtered_df = QualityModel().keep(docs).select("doc_id", "kept")
    assert to_multiset(filtered_df) == to_multiset(
        (row[0], "clash") for row in expected if not row[-1]
    )


def test_repetition_rule_fails_only_above_twenty_percent(spark):
    texts = [
        "a b c d e " * 2 + " ".join(map(str, range(n_unique_words)))
        for n_unique_words in (40, 39)
    ]
    stats_df = with_rule_statistics(
        create_documents_df(spark, enumerate(texts))
    ).select("doc_id", "n_repeat_words", "base_failed")
    assert to_multiset(stats_df) == to_multiset([(0, 10, False), (1, 10, True)])


def test_model_generalizes_to_unlabeled_documents(spark, mixed):
    labels_df = labels(
        spark,
        [
            *((doc_id, int(is_good(doc_id))) for doc_id in range(0, 300, 2)),
            (None, 1),
            (1, None),
            (0, 1),
            (999, 0),
        ],
    )
    model = QualityModel.fit(with_rule_statistics(mixed), labels_df)
    predictions_df = model.judge(with_rule_statistics(mixed)).select("doc_id", "kept")
    assert to_multiset(predictions_df) == to_multiset(
        (doc_id, is_good(doc_id)) for doc_id in range(300)
    )
    assert to_multiset(model.keep(mixed)) == to_multiset(mixed.filter("doc_id % 5 > 0"))
    assert (
        QualityModel.fit(
            with_rule_statistics(mixed.repartition(3)), labels_df
        ).threshold
        == model.threshold
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            create_documents_df(spark, []), labels(spark, [(1, 1)])
        ).collect()
        == []
    )


def test_anomaly_scores_increase_with_distance_even_along_a_constant_feature():
    training_points = np.column_stack(
        [np.random.default_rng(0).normal(size=500), np.zeros(500)]
    )
    forest = IsolationForest.grow(
        training_points, trees=50, tree_rows=64, resolution=0.05, seed=1
    )
    for test_points in ([[0, 0], [2, 0], [5, 0], [50, 0]], [[0, 0], [0, 0.01], [0, 1]]):
        assert (np.diff(forest.scores(np.array(test_points))) > 0).all()
