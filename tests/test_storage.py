"""Tests for stored tables, the store, prediction sets and the SQL database."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    Stopped,
    assert_same_rows,
    at,
    frame,
    append_input_file,
    get_physical_plan,
    to_sorted_tuples,
    stop_before_publishing,
)
from zonewatt import schemas, session
from zonewatt.operators import market
from zonewatt.plans import ingest, maintenance, relations
from zonewatt.queries import ledger
from zonewatt.sources.database import Database, DatabaseTable, get_database_url
from zonewatt.sources.files import Folder
from zonewatt.sources.inputs import Inputs
from zonewatt.sources.layouts import TimePartitionLayout
from zonewatt.sources.prediction_sets import PredictionSets
from zonewatt.sources.store import Store
from zonewatt.sources.table import ConstraintError, Table

OLD = at("2023-12-31T23:59:59.999999")
NEW = at("2024-01-01")
FORECAST = (1, NEW, "AA", "oak", 1, 2, 3)


@pytest.fixture
def load(spark):
    return frame(spark, "load", [(1, OLD, "AA", 10), (2, NEW, "AA", 20)])


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        tmp_path / "a table",
        schemas.LOAD,
        TimePartitionLayout("time_stamp", "month"),
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_inputs_match_across_file_formats(spark, tiny_tables, tmp_path, file_format):
    parquet_inputs = Inputs(spark, tiny_tables)
    converted_inputs = Inputs(spark, tmp_path, file_format)
    for name in ("load", "ledger"):
        parquet_inputs.read_verbatim(name).write.save(
            converted_inputs.location(name), file_format, header=True, escape='"'
        )
        assert_same_rows(converted_inputs.read(name), parquet_inputs.read(name))


def test_append_is_idempotent_only_for_labeled_batches(table, load):
    for label in ("", "", "day 1/a-b", "day 1/a-b"):
        table.append(load, label)
    assert table.read().count() == 6 and table.labels() == ["day 1/a-b"]
    assert_same_rows(table.read_batch("day 1/a-b"), load)


def test_read_by_year_prunes_partitions(table, load):
    table.append(load)
    assert (
        to_sorted_tuples(table.read(2023), "total_load") == [(10,)]
        and len(table.read(2023).inputFiles()) == 1
    )
    assert table.read((2023, 2024)).count() == 2 and table.read(2022).count() == 0


def test_replace_preserves_other_partitions_and_reader_snapshots(table, load):
    table.append(load)
    snapshot_df = table.read()
    table.replace_partitions(
        load.filter("data_id = 2").withColumn("total_load", F.lit(99))
    )
    assert to_sorted_tuples(table.read(), "total_load") == [(10,), (99,)]
    assert [Path(folder).name for folder in table.superseded()] == ["part=202401"]
    table.replace_partitions(load.limit(0), also=["202312"])
    assert to_sorted_tuples(table.read(), "total_load") == [(99,)]
    table.replace(load.limit(0))
    assert table.read().count() == 0
    assert_same_rows(snapshot_df, load)


@pytest.mark.parametrize(
    "write", [Table.append, Table.replace, Table.replace_partitions]
)
def test_interrupted_write_leaves_table_unchanged(table, load, write):
    table.append(load)
    with stop_before_publishing(), pytest.raises(Stopped):
        write(table, load.withColumn("total_load", F.lit(0)))
    assert_same_rows(table.read(), load)
    assert len(table.superseded()) == 1


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_write_fails_on_concurrent_commit(spark, table, load, write, monkeypatch):
    concurrent_writer = Table(spark, table.path, table.schema, table.layout)
    original_write = table._write

    def write_with_concurrent_append(*args):
        original_write(*args)
        concurrent_writer.append(load, "rival")

    monkeypatch.setattr(table, "_write", write_with_concurrent_append)
    with pytest.raises(RuntimeError, match="another job"):
        write(table, load, "own")
    assert table.labels() == ["rival"]


def test_read_does_not_use_superseded_folders(table, load):
    table.replace(load)
    table.replace(load)
    for df in (load, load, load.filter("data_id = 1")):
        table.replace_partitions(df)
    superseded = [Path(folder) for folder in table.superseded()]
    assert sorted(path.name for path in superseded) == [
        "batch=000002-replace-",
        "part=202312",
        "part=202312",
        "part=202401",
        "version=000000001",
    ]
    input_files = [
        Path(unquote(urlparse(file).path)) for file in table.read().inputFiles()
    ]
    assert len(input_files) == 2 and not any(
        file.is_relative_to(folder) for file in input_files for folder in superseded
    )


def test_missing_required_value_rejects_entire_write(spark, table, load):
    with pytest.raises(ConstraintError, match="country_code is required"):
        table.append(
            load.union(frame(spark, "load", [(3, NEW, None, 1)])).repartition(2)
        )
    with pytest.raises(ConstraintError, match="time_stamp"):
        table.append(load.drop("time_stamp"))
    assert table.read().count() == 0


def test_store_rejects_not_null_violation_detected_in_task(
    spark, store, awkward_tables
):
    load_df = Inputs(spark, awkward_tables).read("load")
    with pytest.raises(ConstraintError, match="country_code is required"):
        store.append(
            "load",
            load_df.withColumn("country_code", F.nullif("country_code", F.lit("AA"))),
        )
    assert not store.table("load").exists()


def test_append_assigns_ids_in_arrival_order_and_converts_nan_to_null(spark, store):
    batch_df = spark.createDataFrame(
        [(9, NEW, "AA", NAN), (-4, NEW, "AA", 1.0)],
        ["record_id", *schemas.LOAD.names[1:]],
    )
    for df in (batch_df, batch_df.limit(0), batch_df.filter("record_id < 0")):
        store.append("load", df)
    rows_by_id = to_sorted_tuples(
        store.table("load").read(), "data_id", "record_id", "total_load"
    )
    assert [row[1:] for row in rows_by_id] == [(-4, 1), (9, None), (-4, 1)]
    assert (
        len({row[0] for row in rows_by_id}) == 3
        and store.read("load").columns == schemas.LOAD.names
    )


def test_fill_overwrites_series_but_preserves_ledger_rows(
    spark, store, load, tiny_tables
):
    inputs = Inputs(spark, tiny_tables)
    store.append("load", load)
    store.append("ledger", frame(spark, "ledger", [FORECAST]))
    for _ in range(2):
        store.fill(inputs, ["load", "ledger"])
    assert_same_rows(store.read("load"), inputs.read("load"))
    assert store.read("ledger").count() == inputs.read("ledger").count() + 1
    assert (
        store.read("ledger").select("data_id").distinct().count()
        == store.read("ledger").count()
    )


@pytest.mark.parametrize(
    "rule, rows",
    [
        ("required", [(2, NEW, "BB", "oak", 1, NAN, 3)]),
        ("hour_aligned", [(2, OLD, "BB", "oak", 1, 2, 3)]),
        ("quantile_order", [(2, NEW, "BB", "oak", 1, 2, 3, 2, 1, None)]),
        ("json", [(2, NEW, "BB", "oak", 1, 2, 3, 1, 1, 1, "{")]),
        ("repeated_key", [(2, NEW, "BB", "oak", 1, 2, 3)] * 2),
        ("already_stored", [FORECAST]),
    ],
)
def test_ledger_rejects_batch_with_constraint_violation(spark, store, rule, rows):
    store.table("ledger").append(frame(spark, "ledger", [FORECAST]))
    valid_row = (3, NEW, "AA", "Oak", 1, 2, 3, 9, None, 1, "null")
    with pytest.raises(ConstraintError, match=f"{{'{rule}': 1}}"):
        store.append("ledger", frame(spark, "ledger", [valid_row, *rows]))
    assert store.read("ledger").count() == 1


def test_market_ingest_filters_by_date_and_zone_and_writes_in_time_order(
    spark, store, awkward_tables
):
    feed_df = Inputs(spark, awkward_tables).read("feed")
    ingest.ingest_market(feed_df, store, "2021-03-28", "2022-10-30", zones=["AA"])
    flows = to_sorted_tuples(store.read("flows"), "time_stamp", "from_zone")
    assert {zone for _, zone in flows} == {"AA"}
    assert flows[0][0] == at("2021-03-27T23:00") and flows[-1][0] < at(
        "2022-10-29T22:00"
    )
    files = sorted(Path(store.location("flows")).rglob("*.parquet"))
    assert [
        time for file in files for time in pq.read_table(file)["time_stamp"].to_pylist()
    ] == [t for t, _ in flows]
    assert set(
        to_sorted_tuples(ingest.rejected_records_table(store).read(), "reason")
    ) == {("bad_time",), ("no_zone",)}


def test_market_ingest_scans_feed_once_and_does_not_duplicate_rejects(
    spark, store, awkward_tables
):
    feed_df = Inputs(spark, awkward_tables).read("feed")
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    ingest.ingest_market(
        feed_df.mapInArrow(count_rows, feed_df.schema),
        store,
        "2020-01-01",
        "2022-01-01",
    )
    assert rows_scanned.value == feed_df.count()
    ingest.ingest_market(feed_df, store, "2022-01-01", "2025-01-01")
    assert_same_rows(
        ingest.rejected_records_table(store).read(),
        market.get_rejected_records(feed_df),
    )


def test_in_place_compaction_preserves_ingestion_history(spark, store, awkward_tables):
    read = Inputs(spark, awkward_tables).read
    counts = []
    for _ in range(2):
        ingest.ingest_weather(read("payloads"), read("sites"), store, label="january")
        counts.append(store.read("weather").count())
        maintenance.compact_weather(store.read("weather"), store.table("weather"))
        counts.append(store.read("weather").count())
    assert counts[0] > counts[1] == counts[2] == counts[3]
    rejected_df = ingest.rejected_payloads_table(store).read().drop("reason")
    assert rejected_df.count() > 0 and rejected_df.exceptAll(read("payloads")).isEmpty()


def test_prediction_sets_ignore_unrelated_files(spark, tmp_path):
    predictions_df = frame(
        spark,
        "predictions",
        [(1, "Elm v2.1", "AA", OLD, None, NAN), (2, "", "AA", NEW, 0.5)],
    )
    PredictionSets(spark, tmp_path).save(predictions_df)
    for folder in [tmp_path, *(path for path in tmp_path.rglob("*") if path.is_dir())]:
        (folder / "notes.txt").write_text("not a prediction set")
    (tmp_path / "plots").mkdir()
    prediction_sets = PredictionSets(spark, tmp_path)
    assert (
        prediction_sets.models() == ["", "Elm v2.1"]
        and prediction_sets.read(["Elm v2.1", "oak"]).count() == 1
    )
    assert_same_rows(prediction_sets.read(), predictions_df)


def test_database_pushes_down_year_filter_and_deduplicates_retried_inserts(
    spark, awkward_tables, monkeypatch
):
    inputs = Inputs(spark, awkward_tables)
    table = DatabaseTable(
        spark, get_database_url(spark), "demand", schemas.LOAD, connections=3
    )
    original_write = table._write
    monkeypatch.setattr(
        table,
        "_write",
        lambda df, name: original_write(df.union(df.filter("data_id % 2 = 0")), name),
    )
    table.append(inputs.read("load"))
    assert_same_rows(table.read((2021, 2022)), inputs.read("load", (2021, 2022)))
    assert "Filter " not in get_physical_plan(
        table.read(2022)
    ) and "[numPartitions=3]" in get_physical_plan(table.read(2022))


def test_appends_to_existing_database_table_round_trip(spark, load):
    table = DatabaseTable(spark, get_database_url(spark), "demand", schemas.LOAD)
    table.execute(
        "CREATE TABLE demand (data_id INT GENERATED ALWAYS AS IDENTITY PRIMARY KEY, time_stamp TIMESTAMP NOT NULL, "
        "country_code VARCHAR(20) NOT NULL, total_load DOUBLE PRECISION)"
    )
    assert table.read().count() == 0
    for _ in range(2):
        table.append(load.drop("data_id"))
    assert to_sorted_tuples(table.read(), "time_stamp", "total_load") == [
        (OLD, 10),
        (OLD, 10),
        (NEW, 20),
        (NEW, 20),
    ]
    assert len(set(to_sorted_tuples(table.read(2023), "data_id"))) == 2


def test_client_time_zone_does_not_shift_year_boundary_or_merge_dst_hours(spark):
    # These two instants have the same local time in Berlin because of the DST overlap.
    dst_overlap = [at("2024-10-27T00:30"), at("2024-10-27T01:30")]
    load_df = frame(
        spark,
        "load",
        [(n, instant, "AA", n) for n, instant in enumerate([OLD, NEW, *dst_overlap])],
    )
    jvm_time_zone = spark._jvm.java.util.TimeZone
    original_zone = jvm_time_zone.getDefault()
    jvm_time_zone.setDefault(jvm_time_zone.getTimeZone("Europe/Berlin"))
    try:
        table = DatabaseTable(spark, get_database_url(spark), "demand", schemas.LOAD)
        table.append(load_df)
        assert_same_rows(table.read(2024), load_df.filter("data_id > 0"))
    finally:
        jvm_time_zone.setDefault(original_zone)


@pytest.mark.parametrize(
    "zone, skipped",
    [
        ("Europe/Berlin", "2024-03-31T02:30:07.000250"),
        ("America/Sao_Paulo", "2017-10-15T00:00"),
        ("America/Nuuk", "2024-03-30T23:30"),
        ("Australia/Lord_Howe", "2024-10-06T02:15"),
    ],
)
def test_utc_timestamp_in_client_dst_gap_round_trips(spark, zone, skipped):
    load_df = frame(spark, "load", [(1, at(skipped), "AA", 1.0)])
    jvm_time_zone = spark._jvm.java.util.TimeZone
    original_zone = jvm_time_zone.getDefault()
    jvm_time_zone.setDefault(jvm_time_zone.getTimeZone(zone))
    try:
        table = DatabaseTable(spark, get_database_url(spark), "demand", schemas.LOAD)
        table.append(load_df)
        assert_same_rows(table.read(), load_df)
    finally:
        jvm_time_zone.setDefault(original_zone)


def test_database_distinguishes_null_from_empty_string(spark):
    flows_df = frame(
        spark,
        "flows",
        [
            (1, OLD, "AA", None, 1.0),
            (2, OLD, "AA", "", None),
            (3, OLD, "AA", "BB ", 2.0),
        ],
    )
    table = DatabaseTable(spark, get_database_url(spark), "borders", schemas.FLOWS)
    table.append(flows_df)
    assert_same_rows(table.read(), flows_df)


def test_database_source_matches_file_source(spark, awkward_tables):
    inputs = Inputs(spark, awkward_tables)
    database = Database(spark, get_database_url(spark), {"capacity": "installed"})
    for name in ("generation", "capacity"):
        database.table(name).append(inputs.read(name))
    assert_same_rows(
        relations.build_actuals(database, 2024), relations.build_actuals(inputs, 2024)
    )


def test_initial_ledger_load_enforces_constraints(spark, store, tmp_path):
    append_input_file(
        tmp_path / "in",
        "ledger",
        frame(spark, "ledger", [FORECAST, FORECAST]).toArrow(),
    )
    with pytest.raises(ConstraintError, match="repeated_key"):
        store.fill(Inputs(spark, tmp_path / "in"), ["ledger"])
    assert not store.table("ledger").exists()


def test_multipart_file_round_trips(spark, tmp_path):
    content = bytes(range(256)) * 40_000
    Folder(spark, tmp_path).write("model", content)
    assert Folder(spark, tmp_path).read("model") == content


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert session.new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_does_not_fall_back_to_local_folder(spark, monkeypatch):
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "spark.zonewatt.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        session.get_shared_folder(spark)
    with pytest.raises(RuntimeError, match="all executors"):
        get_database_url(spark)
