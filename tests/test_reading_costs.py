"""Tests that jobs over all readings process each row once, in partitions small enough for a single task."""

import pytest
from pyspark.sql import functions as F
from tests.support import to_sorted_tuples, settings
from zonewatt import schemas
from zonewatt.plans import maintenance
from zonewatt.sources.inputs import Inputs
from zonewatt.sources.store import Store
from zonewatt.sources.table import conform_to_schema


@pytest.fixture
def weather(spark):
    """Return 10,000 hourly readings for one site, followed by 10,000 late-arriving revisions of the first."""
    df = spark.range(0, 20_000, 1, 2).select(
        F.col("id").alias("data_id"),
        F.timestamp_seconds(
            F.when(F.col("id") < 10_000, F.col("id") * 3600).otherwise(0)
        ).alias("time_stamp"),
        F.lit("AA").alias("country_code"),
        F.lit("hill").alias("loc"),
        F.col("id").alias("wind_speed_10m"),
    )
    return conform_to_schema(df, schemas.WEATHER).localCheckpoint()


def test_compaction_partition_count_scales_with_row_count(
    spark, weather, tmp_path, monkeypatch
):
    monkeypatch.setattr("zonewatt.operators.keyed._TASK_ROWS", 5000)
    target = maintenance.compacted_weather_table(spark, str(tmp_path))
    original_replace = target.replace
    partition_counts = []

    def replace_spy(df, **options):
        partition_counts.append(df.rdd.getNumPartitions())
        original_replace(df, **options)

    monkeypatch.setattr(target, "replace", replace_spy)
    maintenance.compact_weather(weather, target)
    expected = [
        *((data_id, data_id, 1) for data_id in range(1, 10_000)),
        (19_999, 19_999, 10_001),
    ]
    assert (
        to_sorted_tuples(target.read(), "data_id", "wind_speed_10m", "version_count")
        == expected
        and partition_counts[0] >= 4
    )


def test_store_fill_uses_small_input_splits_regardless_of_session_config(
    spark, weather, tmp_path
):
    weather.filter("data_id < 100").repartition(16).write.parquet(
        str(tmp_path / "weather_readings.parquet")
    )
    store = Store(spark, tmp_path / "store")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        store.fill(Inputs(spark, tmp_path), ["weather"])
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert (
        store.read("weather").count() == 100
        and len(store.read("weather").inputFiles()) >= 4
    )
