"""Tests for metrics and quantile rearrangement against hand-computed values, and for approximate percentile error bounds."""

import numpy as np
import pytest
from pytest import approx

from tests.support import assert_same_rows, at, connect_duckdb, frame, to_sorted_tuples
from zonewatt.operators import evaluation, quantiles
from zonewatt.queries import grid, ledger
from zonewatt.queries.ledger_sql import WITH_ERRORS

NOON = at("2024-06-01T12:00")


@pytest.mark.parametrize(
    "actuals, predictions, expected",
    [
        ([1, 2, 3], [1, 2, 5], (3, 1.154701, 0.666667, -1)),
        ([1, 2, 3, None], [1, 2, None, 4], (2, 0, 0, 1)),
        ([0.1, 0.1, 0.1], [0.1, 0.1, 0.1], (3, 0, 0, 1)),
        ([4, 4], [4, 6], (2, 2**0.5, 1, 0)),
        ([4], [5], (1, 1, 1, None)),
    ],
)
def test_count_rmse_mae_and_r2(spark, actuals, predictions, expected):
    pairs_df = spark.createDataFrame(
        list(zip(actuals, predictions)), ["actual", "prediction"]
    )
    assert to_sorted_tuples(evaluation.scores(pairs_df, [])) == [
        approx(expected, abs=1e-6)
    ]


def test_residual_is_actual_minus_prediction(spark):
    pairs_df = spark.createDataFrame(
        [(1, 1), (10, 12), (None, 3)], ["actual", "prediction"]
    )
    assert to_sorted_tuples(evaluation.residuals(pairs_df), "residual") == [
        (None,),
        (-2,),
        (0,),
    ]


def test_quantile_rearrangement_sorts_per_target_and_is_idempotent(spark):
    quantile_rows = [(0.1, 5, 1, None, 2), (0.5, 3, 2, 8, 2), (0.9, 9, 3, 7, 2)]
    raw_df = quantiles.get_latest_quantile_predictions(
        frame(
            spark, "predictions", [(1, "m", "AA", NOON, *row) for row in quantile_rows]
        )
    )
    rearranged_df = quantiles.rearrange_quantiles(raw_df)
    assert [row[3:] for row in to_sorted_tuples(rearranged_df)] == [
        (0.1, 3, 1, 7, 2),
        (0.5, 5, 2, 8, 2),
        (0.9, 9, 3, None, 2),
    ]
    assert_same_rows(quantiles.rearrange_quantiles(rearranged_df), rearranged_df)
    crossed_targets = [
        to_sorted_tuples(quantiles.count_crossings(df).where("any_crossing"), "target")
        for df in (raw_df, rearranged_df)
    ]
    assert crossed_targets == [
        [("solar_generation",), ("wind_generation_off",)],
        [("wind_generation_off",)],
    ]


def assert_is_quantile(estimate, values, level, relative_error):
    values, rank_tolerance = np.asarray(values), relative_error * len(values) + 1
    assert np.isclose(values, estimate, rtol=1e-12).any()
    assert (values < estimate - 1e-9).sum() <= level * len(values) + rank_tolerance
    assert (values <= estimate + 1e-9).sum() >= level * len(values) - rank_tolerance


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_exact_results(input_dir, relation):
    return (
        connect_duckdb(input_dir)
        .sql(f"{WITH_ERRORS} SELECT * FROM {relation}")
        .to_arrow_table()
        .to_pandas()
    )


def test_net_load_percentiles_are_within_rank_error_bound(spark, tables):
    net_load_by_zone = (
        query_exact_results(tables, "net_hours WHERE net_load_mw IS NOT NULL")
        .groupby("country_code")
        .net_load_mw
    )
    percentiles = to_sorted_tuples(grid.net_load_percentiles(spark, tables))
    assert len(percentiles) == 7 * net_load_by_zone.ngroups
    for zone, level, count, estimate in percentiles:
        assert count == len(net_load_by_zone.get_group(zone))
        assert_is_quantile(estimate, net_load_by_zone.get_group(zone), level, 0.001)


def test_ledger_error_percentiles_are_within_rank_error_bound(spark, tables):
    grouped_errors = (
        query_exact_results(tables, "technology_errors WHERE error_mw IS NOT NULL")
        .groupby(["model", "technology"])
        .error_mw
    )
    percentiles = to_sorted_tuples(ledger.ledger_error_percentiles(spark, tables))
    assert len(percentiles) == 5 * grouped_errors.ngroups
    for model, technology, level, count, estimate in percentiles:
        assert count == len(grouped_errors.get_group((model, technology)))
        assert_is_quantile(
            estimate, grouped_errors.get_group((model, technology)), level, 0.001
        )
