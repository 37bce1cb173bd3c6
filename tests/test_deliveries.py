"""Tests for feed corrections, incremental ingestion and small batches of late-arriving data in large tables."""

from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_arrow_table,
    at,
    frame,
    append_input_file,
    read_input,
    to_sorted_tuples,
)
from zonewatt import schemas
from zonewatt.plans.end_to_end import ForecastRun
from zonewatt.plans.experiment import Experiment
from zonewatt.queries import ledger
from zonewatt.sources.change_log import ChangeLog, KeySet
from zonewatt.sources.inputs import INPUT_TABLES, Inputs
from zonewatt.sources.layouts import TimePartitionLayout
from zonewatt.streaming.closed_hours import ClosedHourStream
from zonewatt.streaming.grid import NetLoadStream
from zonewatt.streaming.ledger import LedgerErrorStream

NOON = at("2024-06-01T12:00")


def append_input_rows(input_dir, table_name, rows):
    append_input_file(
        input_dir,
        table_name,
        to_arrow_table(
            table_name,
            (dict(zip(INPUT_TABLES[table_name][1].names, row)) for row in rows),
        ),
    )


def make_record(dataset, time_text, mw, technology=None, record_id=1):
    request = (dataset, "2020-01-01", "2025-01-01", "AA", None)
    return (record_id, NOON, *request, time_text, technology, "Actual Aggregated", mw)


def test_capacity_snapshot_at_local_new_year_does_not_affect_previous_year(
    spark, tmp_path
):
    hours = [
        at(f"{year}-06-01T{hour}:00") for year in (2023, 2024) for hour in (10, 11, 12)
    ]
    technologies = enumerate(["Solar", "Wind Offshore", "Wind Onshore"])
    tables = {
        "weather": [
            (n, hour, "AA", "town", *[1.0] * 7) for n, hour in enumerate(hours)
        ],
        "load": [(n, hour, "AA", 900.0) for n, hour in enumerate(hours)],
        "generation": [
            (n, hour, "AA", *[50.0 * (hour.year - 2022)] * 3)
            for n, hour in enumerate(hours)
        ],
        "flows": [(n, hour, "AA", "BB", 0.0) for n, hour in enumerate(hours)],
        "capacity": [(1, at("2023-01-01"), "AA", 100.0, 100.0, 100.0)],
        "feed": [
            make_record("capacity", "2024-01-01 00:00:00+01:00", 200.0, name, n)
            for n, name in technologies
        ],
    }
    for name in INPUT_TABLES:
        append_input_rows(tmp_path / "in", name, tables.get(name, []))
    run = ForecastRun(Inputs(spark, tmp_path / "in"), str(tmp_path))
    # The capacity factor is 0.5 in both years: 50 of 100 MW, then 100 of 200 MW.
    assert [rmse for (rmse,) in to_sorted_tuples(run.run(), "rmse")] == pytest.approx(
        [0] * 4, abs=1e-6
    )
    assert (
        to_sorted_tuples(
            Experiment(spark, tmp_path / "experiment").frame, "solar_generation"
        )
        == [(0.5,)] * 6
    )
    assert [
        mw
        for (mw,) in to_sorted_tuples(run.store.read("ledger"), "solar_generation_pred")
    ] == pytest.approx([100] * 3)


def test_late_data_writes_one_row_per_affected_key(spark, tiny_tables, tmp_path):
    for name in NetLoadStream.streams:
        append_input_file(tmp_path, name, read_input(tiny_tables, name))
    job = NetLoadStream(spark, tmp_path / "job")
    stream = Inputs(spark, tmp_path).stream
    before = to_sorted_tuples(job.catch_up(stream))
    late_rows = [
        (10**9 + n, hour, zone, 1e9)
        for n, (zone, hour, *_) in enumerate(before[:: len(before) // 20])
    ]
    append_input_rows(tmp_path, "load", late_rows)
    after = to_sorted_tuples(job.catch_up(stream))
    assert len(after) == len(before) > 20 * len(late_rows) and len(
        set(after) - set(before)
    ) == len(late_rows)
    for table in ("hourly_load", "net_load"):
        assert spark.read.parquet(
            str(max((tmp_path / "job" / table).glob("run-*")))
        ).count() == len(late_rows)


def test_change_log_compacts_runs_and_ignores_replayed_batch(spark, tmp_path):
    def sum_by_zone_hour(df):
        return df.groupBy("country_code", "hourly").agg(F.sum("mw").alias("mw"))

    change_log = ChangeLog(
        spark,
        tmp_path,
        schemas.hourly_schema("mw"),
        sum_by_zone_hour,
        TimePartitionLayout("hourly"),
    )
    batch_df = frame(
        spark, "load", [(1, NOON, "AA", 1), (2, at("2023-01-01"), "AA", 2)]
    )
    batch_df = batch_df.toDF("id", "hourly", "country_code", "mw")
    for batch_id in [*range(10), 9]:
        change_log.add(batch_df.coalesce(1), f"batch {batch_id}")
    assert to_sorted_tuples(change_log.read(), "mw") == [
        (10,),
        (20,),
    ] and change_log.runs() == [8, 9, 10]
    assert [Path(run_dir).name for run_dir in change_log.superseded()] == [
        f"run-{run:09d}" for run in range(1, 8)
    ]
    recent_df = change_log.read(
        KeySet(batch_df.filter("id = 1").select("hourly"), ["2024"])
    )
    assert (
        to_sorted_tuples(recent_df, "mw") == [(10,)]
        and len(recent_df.inputFiles()) == 3
    )


def test_reading_revised_to_null_retracts_its_forecast_error(spark, tmp_path):
    job = LedgerErrorStream(spark, tmp_path / "job")
    stream = Inputs(spark, tmp_path).stream
    append_input_rows(tmp_path, "ledger", [(1, NOON, "AA", "oak", 1.0, 2.0, 3.0)])
    append_input_rows(tmp_path, "generation", [(1, NOON, "AA", 5.0, 5.0, None)])
    assert to_sorted_tuples(job.catch_up(stream), "bias_mw") == [(3,), (4,)]
    append_input_rows(tmp_path, "generation", [(2, NOON, "AA", None, 9.0, None)])
    assert to_sorted_tuples(
        job.catch_up(stream), "technology", "hour_count", "bias_mw"
    ) == [("wind_generation_off", 1, 7)]


def test_future_timestamp_closes_no_windows_and_finish_closes_all(spark, tmp_path):
    job = ClosedHourStream(spark, tmp_path / "job")
    stream = Inputs(spark, tmp_path).stream
    append_input_rows(
        tmp_path, "load", [(1, at("2999-01-01"), "AA", 1.0), (2, NOON, "AA", 10.0)]
    )
    assert job.catch_up(stream).isEmpty() and to_sorted_tuples(
        job.implausible.read(), "data_id"
    ) == [(1,)]
    job.finish()
    append_input_rows(tmp_path, "load", [(3, NOON, "AA", 99.0)])
    assert to_sorted_tuples(job.catch_up(stream)) == [("AA", NOON, 10, 1, 1)]
