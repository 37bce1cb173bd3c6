"""Exact window functions over series that are too large for one task.

A plain ``Window.partitionBy(zone)`` sorts a whole zone in one task. These operators partition each series into
blocks, compute within each block, and pass only a few rows per block through a window over the whole series.
``block`` must be non-decreasing in ``order``; otherwise its choice does not affect the result. The ``keys``
that identify a series must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zonewatt.functions.time import DAY_MICROS, floor_time
from zonewatt.operators.keyed import join_dimension
from zonewatt.session import materialize

_BLOCK = "_block"
# Blocks per unit of log(value). Each resolution splits a block of the previous one into at most a few million.
_LOG_GRIDS = (2.0**10, 2.0**31)


def time_block(timestamp_col: str, days: int = 128) -> Column:
    """Return a ``block`` expression that buckets timestamps into intervals of ``days`` days."""
    return F.unix_micros(floor_time(timestamp_col, days * DAY_MICROS))


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add the window expressions from ``build_columns(window)``, which may read up to ``lookback`` preceding rows.

    Only the first ``lookback`` rows of a block depend on earlier blocks, and only on their last ``lookback`` rows.
    Therefore only these boundary rows go through the window over the whole series.
    ``order`` must be non-null and unique within a series.
    """
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(order)
    series_window = Window.partitionBy(*keys).orderBy(order)
    flagged_df = df.withColumn(_BLOCK, block).withColumns(
        {
            "_head": F.row_number().over(block_window) <= lookback,
            "_tail": F.lead(order, lookback).over(block_window).isNull(),
        }
    )
    is_head, is_tail = F.col("_head"), F.col("_tail")
    interior_df = flagged_df.withColumns(build_columns(block_window)).filter(~is_head)
    boundary_df = (
        flagged_df.filter(is_head | is_tail)
        .withColumns(build_columns(series_window))
        .filter(is_head)
    )
    return interior_df.unionByName(boundary_df).drop(_BLOCK, "_head", "_tail")


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    index_col: str,
) -> DataFrame:
    """Add ``index_col``, the zero-based index of each row within its series."""
    bucketed_df = df.withColumn(_BLOCK, block)
    offsets = bucketed_df.groupBy(*keys, _BLOCK).count()
    offsets = offsets.select(
        *keys,
        _BLOCK,
        F.sum("count").over(_preceding_window(keys, [_BLOCK])).alias("_offset"),
    )
    indexed_df = bucketed_df.withColumn(
        index_col, F.count("*").over(_preceding_window([*keys, _BLOCK], order))
    )
    row_index = F.zeroifnull("_offset") + F.col(index_col)
    return indexed_df.join(offsets, [*keys, _BLOCK]).select(
        *df.columns, row_index.alias(index_col)
    )


def with_preceding_min(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    values: Mapping[str, str],
    ungrouped_df: DataFrame | None = None,
) -> DataFrame:
    """Add running minimums over the preceding rows of each series. ``values`` maps output to input column names.

    If ``df`` holds grouped minimums, pass its source rows as ``ungrouped_df``. Block minimums are then
    aggregated from those rows on the map side, which avoids repeating the grouping.
    """
    block_groups = (df if ungrouped_df is None else ungrouped_df).groupBy(
        *keys, block.alias(_BLOCK)
    )
    prior_block_mins = block_groups.agg(
        *(F.min(value).alias(name) for name, value in values.items())
    ).select(
        *keys,
        _BLOCK,
        *(
            F.min(name).over(_preceding_window(keys, [_BLOCK])).alias(f"_{name}")
            for name in values
        ),
    )
    in_block_mins = {
        name: F.min(value).over(_preceding_window([*keys, _BLOCK], order))
        for name, value in values.items()
    }
    joined_df = (
        df.withColumn(_BLOCK, block)
        .withColumns(in_block_mins)
        .join(prior_block_mins, [*keys, _BLOCK])
    )
    return joined_df.select(
        *df.columns, *(F.least(name, f"_{name}").alias(name) for name in values)
    )


def kth_smallest(
    df: DataFrame, keys: Sequence[str], value_col: str, rank: Callable[[Column], Column]
) -> DataFrame:
    """Return the exact ``rank(n)``-th smallest (1-based) of each key's n values. Keys with too few are omitted.

    Values must be non-negative, and nulls are ignored. Instead of being sorted, values are counted per block on the
    map side, and only the block containing the target rank is counted again at a finer resolution.
    """
    candidates = materialize(df.select(*keys, value_col).dropna(subset=value_col))
    series_window = Window.partitionBy(*keys)

    def find_target_block(candidates: DataFrame, block: Column) -> DataFrame:
        """Return the block containing each key's target value, and the ``_rank`` of that value within the block."""
        counts = candidates.groupBy(*keys, "_rank", block.alias(_BLOCK)).count()
        target_rank = F.coalesce("_rank", rank(F.sum("count").over(series_window)))
        rank_in_block = target_rank - F.zeroifnull(
            F.sum("count").over(_preceding_window(keys, [_BLOCK]))
        )
        return (
            counts.withColumn("_rank", rank_in_block)
            .filter(F.col("_rank").between(1, F.col("count")))
            .drop("count")
        )

    remaining_df = candidates.withColumn("_rank", F.lit(None).cast("long"))
    for resolution in _LOG_GRIDS:
        block = F.coalesce(F.floor(F.log(value_col) * resolution), F.lit(-(2**62)))
        target_blocks = materialize(find_target_block(remaining_df, block))
        remaining_df = (
            join_dimension(candidates, target_blocks, keys, [value_col])
            .filter(block == F.col(_BLOCK))
            .drop(_BLOCK)
        )
    return find_target_block(remaining_df, F.col(value_col)).select(
        *keys, F.col(_BLOCK).alias(value_col)
    )


def _preceding_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
