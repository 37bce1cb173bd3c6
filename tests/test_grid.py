"""Tests for hourly grid metrics (against hand-computed values), their query plans and the SQL views."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    at,
    frame,
    get_physical_plan,
    to_sorted_tuples,
    settings,
)
from zonewatt import schemas
from zonewatt.operators import grid
from zonewatt.periods import Splits
from zonewatt.plans import relations
from zonewatt.plans.views import VIEWS, publish_views
from zonewatt.queries import grid as grid_queries
from zonewatt.queries import ledger as ledger_queries
from zonewatt.sources.inputs import Inputs
from zonewatt.sources.store import Store

NOON = at("2024-06-01T12:00")
QUARTER_PAST = at("2024-06-01T12:15")


@pytest.fixture(scope="module")
def load(spark):
    return frame(
        spark,
        "load",
        [
            (n, at(f"2024-06-01T12:{15 * n:02d}"), "AA", 100.0 * (n + 1))
            for n in range(4)
        ],
    )


@pytest.fixture(scope="module")
def generation(spark):
    return frame(
        spark,
        "generation",
        [(1, NOON, "AA", 10, 20, 20), (2, QUARTER_PAST, "AA", 90, 90, 90)],
    )


def test_net_load_uses_average_load_and_hour_aligned_generation(load, generation):
    assert to_sorted_tuples(grid.net_load(load, generation)) == [
        ("AA", NOON, 250, 10, 20, 20, 200)
    ]
    assert to_sorted_tuples(grid.renewable_share(load, generation)) == [
        ("AA", NOON, 250, 10, 50, 0.2)
    ]


def test_null_revision_keeps_row_with_null_net_load(spark, load, generation):
    revised_df = generation.union(
        frame(spark, "generation", [(3, NOON, "AA", None, 20, 20)])
    )
    assert to_sorted_tuples(
        grid.net_load(load, revised_df), "avg_load_mw", "net_load_mw"
    ) == [(250, None)]


def test_renewable_share_is_null_for_zero_load(spark, generation):
    zero_load_df = frame(spark, "load", [(1, NOON, "AA", 0)])
    assert to_sorted_tuples(
        grid.renewable_share(zero_load_df, generation), "renewable_share_percent"
    ) == [(None,)]


def test_grid_balance_subtracts_hour_aligned_outbound_flows(spark, load, generation):
    aligned_outbound_rows = [
        (1, NOON, "AA", "B", 30),
        (2, NOON, "AA", "C", 20),
        (3, NOON, "AA", "D", None),
    ]
    other_rows = [(4, QUARTER_PAST, "AA", "B", 90), (5, NOON, "B", "AA", 7)]
    flows_df = frame(spark, "flows", aligned_outbound_rows + other_rows)
    assert to_sorted_tuples(
        grid.grid_balance(load, generation, flows_df), "net_balance"
    ) == [(150,)]
    assert to_sorted_tuples(grid.mean_grid_balance(load, generation, flows_df)) == [
        ("AA", NOON, 250, 160, 80, 10)
    ]
    assert grid.grid_balance(
        load, generation, frame(spark, "flows", other_rows)
    ).isEmpty()


def test_inland_and_offshore_wind_are_averaged_separately(spark):
    inland_rows = [
        (n, NOON, "AA", f"town {n}", None, None, None, None, wind)
        for n, wind in enumerate([4, 6])
    ]
    weather_df = frame(
        spark, "weather", [*inland_rows, (9, NOON, "AA", "sea", *[None] * 6, 12)]
    )
    assert to_sorted_tuples(
        grid.hourly_weather(weather_df), "avg_wind_speed_10m", "avg_wind_speed_10m_off"
    ) == [(5, 12)]


def test_dst_transition_days_have_23_and_25_hours(spark, awkward_tables):
    daily_df = grid_queries.daily_energy(spark, awkward_tables)
    hours_by_day = {
        str(day): hours
        for day, hours in to_sorted_tuples(daily_df, "local_day", "day_hours")
    }
    assert [
        hours_by_day[day] for day in ("2021-03-28", "2022-10-30", "2024-02-29")
    ] == [23, 25, 24]


def test_feature_table_scans_each_series_once_and_shuffles_only_aggregates(
    spark, sample_tables
):
    plan = get_physical_plan(
        relations.get_hourly_relation(
            Inputs(spark, sample_tables), "forecast_features", 2024
        )
    )
    assert plan.count("FileScan") == plan.count("GreaterThanOrEqual(time_stamp") == 4
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange.*\n.*HashAggregate", plan))
        == 5
    )
    assert "Broadcast" not in plan and "direct_radiation" not in plan


def test_each_view_matches_its_corresponding_query(spark, tiny_tables, awkward_tables):
    publish_views(Inputs(spark, tiny_tables))
    publish_views(Inputs(spark, awkward_tables))
    queries = vars(grid_queries) | vars(ledger_queries)
    for view in VIEWS:
        assert_same_rows(
            spark.sql(f"SELECT * FROM {view}"),
            queries[view.removeprefix("v_")](spark, awkward_tables),
        )


def test_views_reflect_rows_appended_after_publishing(
    spark, empty_tables, load, generation, tmp_path
):
    store = Store(spark, tmp_path)
    store.fill(Inputs(spark, empty_tables))
    publish_views(store)
    assert to_sorted_tuples(spark.sql("SELECT net_load_mw FROM net_load")) == []
    store.append("load", load)
    store.append("generation", generation)
    assert to_sorted_tuples(spark.sql("SELECT net_load_mw FROM net_load")) == [(200,)]
    store.append("generation", frame(spark, "generation", [(0, NOON, "AA", 0, 0, 5)]))
    assert to_sorted_tuples(spark.sql("SELECT net_load_mw FROM net_load")) == [(245,)]


def test_views_handle_missing_and_overwritten_tables_across_sessions(
    spark, load, generation, tmp_path
):
    store = Store(spark, tmp_path)
    other_session = spark.newSession()
    publish_views(store)
    assert other_session.table("v_ledger_with_actuals").isEmpty()
    store.append("load", load)
    store.append("generation", generation)
    assert to_sorted_tuples(other_session.table("net_load"), "net_load_mw") == [(200,)]
    Store(spark, tmp_path).table("load").replace(load.filter("total_load = 100"))
    store.append("load", load.filter("total_load = 200"))
    assert to_sorted_tuples(other_session.table("net_load"), "net_load_mw") == [(100,)]


def test_custom_view_supports_training_and_year_filter_pushdown(
    spark, awkward_tables, tmp_path
):
    store = Store(spark, tmp_path)
    splits = Splits(train=2024)
    store.fill(Inputs(spark, awkward_tables), list(schemas.SERIES_TABLES))
    publish_views(store)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY VIEW own AS SELECT * FROM v_forecast_features WHERE country_code = 'AA'"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(relations.get_hourly_relation(store, "own", 2024))
    assert (
        len(
            re.findall(
                r"PushedFilters: [^\]]*GreaterThanOrEqual\((?:hourly|time_stamp)", plan
            )
        )
        == 4
    )
    expected_df = relations.build_training_frame(
        store, splits, "forecast_features"
    ).filter("country_code = 'AA'")
    assert_same_rows(relations.build_training_frame(store, splits, "own"), expected_df)
    assert not expected_df.isEmpty()
    with pytest.raises(ValueError, match="lacks"):
        relations.build_training_frame(store, splits, "net_load")
