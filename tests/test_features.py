"""Tests for features, capacity factors, scaling and sliding windows."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import assert_same_rows, at, frame, to_sorted_tuples
from zonewatt.columns import FEATURES, GENERATION, TARGETS, WEATHER_MEANS
from zonewatt.operators import capacity
from zonewatt.operators.features import build_features_and_targets
from zonewatt.operators.grid import hourly_generation
from zonewatt.operators.scaling import Scaler, compute_column_statistics
from zonewatt.operators.sequences import build_sliding_windows
from zonewatt.queries import features

NEW_YEAR = at("2023-01-01")


@pytest.fixture(scope="module")
def day(spark):
    values = np.random.default_rng(0).uniform(0, 1000, (24, 9)).tolist()
    rows = [
        ("AA", NEW_YEAR + timedelta(hours=hour), *values[hour]) for hour in range(24)
    ]
    hourly_df = spark.createDataFrame(
        rows, ["country_code", "hourly", *WEATHER_MEANS, *GENERATION]
    ).repartition(5)
    return build_features_and_targets(
        hourly_df, frame(spark, "capacity", [(1, NEW_YEAR, "AA", 60_000, 9000, 50_000)])
    )


def test_full_day_has_twelve_features_and_four_targets_per_hour(day):
    assert day.columns == ["country_code", "hourly", *FEATURES, *TARGETS]
    assert (len(FEATURES), len(TARGETS), day.dropna().count()) == (12, 4, 24)


# Generation and capacity are (solar, offshore, onshore); the factors are (solar, onshore, offshore, combined).
@pytest.mark.parametrize(
    "generated, installed, factors",
    [
        ((100, 300, 200), (1000, 500, 500), (0.1, 0.4, 0.6, 0.3)),
        ((100, 5000, 100), (1000, 0, 1000), (0.1, 0.1, None, 0.1)),
        ((100, None, 100), (1000, None, 1000), (0.1, 0.1, None, 0.1)),
        ((None, 100, 100), (1000, 1000, 1000), (None, 0.1, 0.1, None)),
        ((100, 100, 100), (0, 0, 0), (None, None, None, None)),
        ((300, 0, -50), (100, 100, 50), (3, -1, 0, 1)),
    ],
)
def test_capacity_factors(spark, generated, installed, factors):
    hourly_df = hourly_generation(
        frame(spark, "generation", [(1, NEW_YEAR, "AA", *generated)])
    )
    snapshots_df = frame(spark, "capacity", [(1, at("2023-08-01"), "AA", *installed)])
    assert to_sorted_tuples(
        capacity.to_capacity_factors(hourly_df, snapshots_df), *TARGETS
    ) == [factors]


def test_snapshot_at_local_new_year_requires_time_zone(spark):
    hourly_df = hourly_generation(
        frame(spark, "generation", [(1, NEW_YEAR, "AA", 1, 1, 1)])
    )
    snapshots_df = frame(
        spark, "capacity", [(1, at("2022-12-31T23:00"), "AA", 2, 2, 2)]
    )
    assert to_sorted_tuples(
        capacity.to_capacity_factors(hourly_df, snapshots_df), *TARGETS
    ) == [(None,) * 4]
    assert to_sorted_tuples(
        capacity.to_capacity_factors(hourly_df, snapshots_df, "CET"), *TARGETS
    ) == [(0.5,) * 4]


def test_scale_is_population_stddev_or_one_for_constant_columns(spark):
    rows = [(1.0, 0.1 + 0.2, None), (2.0, 0.3, None), (3.0, None, None)]
    df = spark.createDataFrame(rows, "varying double, constant double, absent double")
    assert to_sorted_tuples(compute_column_statistics(df, df.columns)) == [
        ("absent", 0, None, None),
        ("constant", 2, approx(0.3), 1),
        ("varying", 3, 2, approx((2 / 3) ** 0.5)),
    ]


def test_scaler_centers_only_training_rows_and_round_trips(day):
    is_train = F.col("hourly") < F.lit(NEW_YEAR + timedelta(hours=18))
    scaler = Scaler.fit(day.filter(is_train))
    scaled_df = scaler.standardize(day, WEATHER_MEANS)
    train, test = (
        np.array(to_sorted_tuples(scaled_df.filter(split_filter), *WEATHER_MEANS))
        for split_filter in (is_train, ~is_train)
    )
    assert train.mean(axis=0) == approx(0, abs=1e-12) and train.std(axis=0) == approx(1)
    assert np.abs(test.mean(axis=0)).min() > 1e-3
    assert_same_rows(scaler.restore(scaled_df, WEATHER_MEANS), day)


def test_builds_scaler_from_saved_statistics(spark, tiny_tables, tmp_path):
    scaler = Scaler.from_statistics(
        features.scaler_stats(spark, tiny_tables, str(tmp_path))
    )
    assert (
        set(scaler.scales) == {*FEATURES, *TARGETS} and min(scaler.scales.values()) > 0
    )


def test_full_day_yields_twenty_windows_of_four_hours(day):
    windows = to_sorted_tuples(
        build_sliding_windows(day, F.array(*FEATURES), 4), "feature_window"
    )
    assert np.array(windows).shape == (20, 1, 4, 12)


def test_window_contains_preceding_rows_across_gaps_and_nulls(spark):
    hours_and_values = [(0, 1), (1, None), (2, 3), (9000, 4)]
    rows = [
        ("AA", NEW_YEAR + timedelta(hours=hour), value)
        for hour, value in hours_and_values
    ]
    series_df = spark.createDataFrame(
        [*rows, ("BB", NEW_YEAR, 9)], "country_code string, hourly timestamp, x int"
    )
    windows_df = build_sliding_windows(series_df, F.array("x"), 2)
    assert to_sorted_tuples(windows_df, "x", "feature_window", "gap_free") == [
        (3, [[1], [None]], True),
        (4, [[None], [3]], False),
    ]
