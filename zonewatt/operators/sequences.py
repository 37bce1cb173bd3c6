"""Prepare hourly rows for neural networks as sliding windows and shuffled batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from zonewatt.columns import HOUR, ZONE, ZONE_HOUR
from zonewatt.functions.time import hours_between
from zonewatt.operators.ordered import with_row_index, with_lookback_columns, time_block

# Number of leading bits of the 64-bit hash used to bucket shuffled rows for indexing.
_SHUFFLE_RANGE_BITS = 13


def build_sliding_windows(
    df: DataFrame, step: Column | None, length: int = 24, keys: Sequence[str] = (ZONE,)
) -> DataFrame:
    """Add lookback window columns, dropping rows with fewer than ``length`` preceding rows in their series.

    ``feature_window`` holds the preceding ``step`` values, oldest first and excluding the current row; it is
    omitted if ``step`` is None. ``window_start`` and ``window_end`` are the window's first and last hour. Windows
    are row-based, so they can span missing hours; ``gap_free`` flags those that do not. Include ``split`` in
    ``keys`` to prevent windows from crossing split boundaries.
    """
    if length < 1:
        raise ValueError(f"a window needs at least one row, not {length}")

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {
            "window_start": F.lag(HOUR, length).over(window),
            "window_end": F.lag(HOUR).over(window),
        }
        if step is not None:
            columns["feature_window"] = F.collect_list(step).over(
                window.rowsBetween(-length, -1)
            )
        return columns

    samples = with_lookback_columns(
        df, keys, HOUR, time_block(HOUR), length, build_window_columns
    )
    samples = samples.filter(F.col("window_start").isNotNull())
    return samples.withColumn("gap_free", hours_between("window_start", HOUR) == length)


def assign_shuffled_batches(
    df: DataFrame, epochs: int, batch_size: int = 256, seed: int = 42
) -> DataFrame:
    """Assign the zone-hours of each ``split`` to batches, reshuffled per epoch; only the last batch may be partial.

    Rows are ordered by a hash of the seed, epoch and row key, so the result is independent of input order and
    partitioning.
    """
    if epochs < 1 or batch_size < 1:
        raise ValueError("the number of epochs and the batch size must be positive")
    epoch_rows = df.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    epoch_rows = epoch_rows.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", *ZONE_HOUR)
    )
    hash_bucket = F.shiftright("draw", 64 - _SHUFFLE_RANGE_BITS)
    indexed = with_row_index(
        epoch_rows, ["epoch", "split"], ["draw", *ZONE_HOUR], hash_bucket, "position"
    )
    # Safe to broadcast: one row per split, so three rows at most.
    batch_counts = df.groupBy("split").agg(
        F.ceil(F.count("*") / batch_size).alias("batch_count")
    )
    return indexed.join(F.broadcast(batch_counts), "split").select(
        "epoch",
        *df.columns,
        F.floor(F.col("position") / batch_size).alias("batch_no"),
        "batch_count",
    )
