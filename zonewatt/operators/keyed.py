"""Per-key aggregation and join helpers that handle data skew."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.columns import ZONE_HOUR
from zonewatt.functions.values import total

MAX_BROADCAST_BYTES = 128 << 20

_ROW_OVERHEAD_BYTES = 64
_SALT = "_salt"
_SALT_VALUES = 1024
# Number of rows one task can group and sort in memory. A sixteenth of this justifies the overhead of a task.
_TASK_ROWS = 1 << 19


def latest(
    rows: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: str = "data_id",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate by key, keeping ``order`` and ``values`` from the row with the highest ``order``, including nulls.

    ``order`` must be unique within a key. Uses an aggregation rather than a window so that duplicates are reduced
    before the shuffle. ``extra`` adds aggregate expressions over all rows of a key.
    """
    latest_values = (F.max_by(value, order).alias(value) for value in values)
    return rows.groupBy(*keys).agg(F.max(order).alias(order), *latest_values, *extra)


def aggregate_in_blocks(
    rows: DataFrame, block: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition mostly distinct rows by the ``block`` columns, then apply ``aggregate``.

    ``aggregate`` must group by keys that include ``block``, preserve the columns and accept its own output.
    Map-side aggregation of mostly distinct rows saves nothing and spills them all. Instead, block sizes are counted
    eagerly and the rows are shuffled unaggregated into enough partitions to fit in memory. Only blocks too large for
    one task are pre-aggregated, so that the duplicates of a hot key are never all sent to a single task.
    """
    block_sizes = rows.groupBy(*block).count()
    row_count, max_block_rows = (
        value or 1 for value in block_sizes.agg(F.sum("count"), F.max("count")).first()
    )
    if max_block_rows > _TASK_ROWS:
        # Small enough to broadcast: at most one row per _TASK_ROWS input rows.
        skewed_blocks = F.broadcast(block_sizes.filter(F.col("count") > _TASK_ROWS))
        regular_df, skewed_df = (
            rows.join(skewed_blocks, list(block), how)
            for how in ("left_anti", "left_semi")
        )
        rows = regular_df.unionByName(aggregate(skewed_df))
    min_partitions = row_count / _TASK_ROWS
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return aggregate(
        rows.repartition(
            math.ceil(max(min_partitions, min(parallelism, 16 * min_partitions))),
            *block
        )
    )


def join_on_zone_hour(
    first: DataFrame, *others: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join DataFrames on zone and hour.

    Hourly DataFrames grow with the input, so they are never broadcast. A sort-merge join can spill to disk, and
    needs no shuffle for a DataFrame that was just aggregated by zone and hour.
    """
    return reduce(
        lambda left, right: left.join(right.hint("merge"), ZONE_HOUR, how),
        others,
        first,
    )


def salted_left_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per key, to ``rows``, whose join keys may be skewed.

    Rows are salted by the ``spread_by`` columns, and each lookup row is replicated only for the salts its key has.
    Hot keys are thus spread over many tasks without inflating rare keys, and neither side needs to be small.
    """
    salted_df = rows.withColumn(
        _SALT, F.pmod(F.xxhash64(*spread_by), F.lit(_SALT_VALUES))
    )
    salted_lookup_df = (
        salted_df.select(*keys, _SALT).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, _SALT], "left").drop(_SALT)


def join_dimension(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join a dimension table: estimate its size eagerly, then broadcast if small or use ``salted_left_join``."""
    column_bytes = (
        F.octet_length(name) if dtype == "string" else F.lit(8)
        for name, dtype in dimension.dtypes
    )
    size_bytes = (
        dimension.agg(
            F.sum(total(map(F.zeroifnull, column_bytes)) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(dimension), list(keys), "left")
    return salted_left_join(rows, dimension, keys, spread_by)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
