"""Tests that the skew-resistant operators return the same results as plain joins and window functions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_tuples,
    settings,
)
from zonewatt.operators import keyed, ordered
from zonewatt.operators.sequences import assign_shuffled_batches
from zonewatt.queries.features import training_batches

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(1)
    sizes = {"dense": 300, "sparse": 12, "single": 1}
    rows = [
        (key, position, rng.choice([None, rng.randrange(1000)]))
        for key, size in sizes.items()
        for position in rng.sample(range(-200, 200), size)
    ]
    return spark.createDataFrame(rows, "key string, position long, value long")


@pytest.fixture(scope="module")
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 != 1, F.col("id"))
    return spark.range(6000).withColumn("key", key)


def test_latest_record_preserves_null_values(spark):
    df = spark.createDataFrame(
        [("a", 1, 5.0, 6.0), ("a", 2, None, 7.0)], ["key", "data_id", "x", "y"]
    )
    assert to_sorted_tuples(keyed.latest(df, ["key"], ["x", "y"])) == [
        ("a", 2, None, 7.0)
    ]


def test_salted_left_join_matches_left_join_and_distributes_hot_key(spark, skewed):
    lookup_df = spark.range(0, 6000, 2).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("fact")
    )
    with settings(spark, NO_BROADCAST_OR_AQE_CONF):
        joined_df = keyed.salted_left_join(skewed, lookup_df, ["key"], ["id"])
        assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
        rows_per_partition = Counter(
            to_sorted_tuples(joined_df.where("key = 0").select(F.spark_partition_id()))
        )
    assert max(rows_per_partition.values()) < 2000 / 4


@pytest.mark.parametrize("limit, broadcasts", [(10_000, True), (100, False)])
def test_dimension_is_broadcast_only_within_size_limit(
    spark, skewed, monkeypatch, limit, broadcasts
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", limit)
    dimension_df = spark.createDataFrame(
        [(0, "hot"), (4, None)], "key long, name string"
    )
    with settings(spark, NO_BROADCAST_OR_AQE_CONF):
        joined_df = keyed.join_dimension(skewed, dimension_df, ["key"], ["id"])
        assert ("Broadcast" in get_physical_plan(joined_df)) == broadcasts
        assert_same_rows(joined_df, skewed.join(dimension_df, "key", "left"))


@pytest.mark.parametrize("block_size", [1, 7, 50, 10_000])
def test_blockwise_windows_match_full_series_windows(series, block_size):
    block = F.floor(F.col("position") / block_size)
    series_window = Window.partitionBy("key").orderBy("position")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)

    def build_lookback_columns(window):
        return {"recent": F.collect_list("position").over(window.rowsBetween(-5, -1))}

    assert_same_rows(
        ordered.with_lookback_columns(
            series, ["key"], "position", block, 5, build_lookback_columns
        ),
        series.withColumns(build_lookback_columns(series_window)),
    )
    assert_same_rows(
        ordered.with_row_index(series, ["key"], ["position"], block, "number"),
        series.withColumn("number", F.row_number().over(series_window) - 1),
    )
    assert_same_rows(
        ordered.with_preceding_min(
            series, ["key"], ["position"], block, {"least": "value"}
        ),
        series.withColumn("least", F.min("value").over(preceding_window)),
    )


def test_batches_are_full_except_last_and_reshuffled_each_epoch(spark, sample_tables):
    batches = training_batches(spark, sample_tables).toArrow().to_pandas()
    assert sorted(batches.groupby(["epoch", "split"]).groups) == [
        (e, s) for e in (1, 2, 3) for s in ("train", "valid")
    ]
    for _, group in batches.groupby(["epoch", "split"]):
        full_batches, remainder = divmod(len(group), 256)
        assert list(np.bincount(group.batch_no)) == [256] * full_batches + [
            remainder
        ] * bool(remainder)
        assert set(group.batch_count) == {full_batches + bool(remainder)}
        assert abs(group.batch_no.corr(group.hourly.astype("int64"))) < 0.1
    by_epoch = (
        batches[batches.split == "train"]
        .pivot(index=["country_code", "hourly"], columns="epoch")
        .batch_no
    )
    assert by_epoch.notna().all(axis=None)
    assert (by_epoch[1] == by_epoch[2]).mean() < 0.1


def test_batches_depend_on_seed_but_not_input_order(spark):
    df = spark.range(100).select(
        F.lit("AA").alias("country_code"),
        F.timestamp_seconds(F.col("id") * 3600).alias("hourly"),
        F.lit("train").alias("split"),
    )
    assignments = to_sorted_tuples(assign_shuffled_batches(df, 2, batch_size=10))
    assert assignments == to_sorted_tuples(
        assign_shuffled_batches(
            df.orderBy(F.desc("hourly")).repartition(3), 2, batch_size=10
        )
    )
    assert assignments != to_sorted_tuples(
        assign_shuffled_batches(df, 2, batch_size=10, seed=1)
    )
