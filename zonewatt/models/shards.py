"""Training data cached as NumPy shards, for iterative algorithms that make hundreds of passes.

Rows are prepared and shuffled as a DataFrame. As in MLlib, the passes then run on an RDD: each is an imperative
computation over a whole shard followed by a tree reduction, so it gains nothing from query planning.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from operator import itemgetter
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from zonewatt.columns import HOUR, ZONE, ZONE_HOUR
from zonewatt.operators.ordered import with_row_index, time_block

T = TypeVar("T")
U = TypeVar("U")
Arrays = dict[str, np.ndarray]

_MIN_SHARDS = 4
_MAX_SHARDS_PER_TASK = 64
_REDUCE_FAN_IN = 32
_MAX_MODEL_BYTES = 1 << 30
# Length of a time series segment, in windows. Each segment also includes the last window of the previous segment.
_WINDOWS_PER_SEGMENT = 4


@dataclass(frozen=True)
class SlidingWindows:
    """A lazy matrix whose row ``i`` holds the ``length`` rows of ``steps`` before ``ends[i]``, built on access."""

    steps: np.ndarray
    ends: np.ndarray
    length: int

    def __len__(self) -> int:
        return len(self.ends)

    def __getitem__(self, rows: np.ndarray | slice) -> np.ndarray:
        windows = self.steps[self.ends[rows, None] + np.arange(-self.length, 0)]
        return windows.reshape(-1, self.length * self.steps.shape[1])


class Shard(NamedTuple):
    """A random subset of the samples, with one matrix row per sample."""

    number: int
    inputs: np.ndarray | SlidingWindows
    targets: np.ndarray


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a NumPy matrix."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy().reshape(len(array), -1)


def _pack_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("draw", "ascending"), ("place", "ascending")])
    packed = {name: [as_matrix(rows[name]).tobytes()] for name in ("inputs", "targets")}
    is_sample = rows["is_sample"].to_numpy().tobytes()
    return pa.table(
        {"number": [rows["shard"][0].as_py()], "is_sample": [is_sample], **packed}
    )


def _unpack_shard(window: int, row: Row) -> Iterator[Shard]:
    sample_indices = np.flatnonzero(np.frombuffer(row.is_sample, bool))
    shape = (len(row.is_sample), -1)
    inputs, targets = (
        np.frombuffer(row[name], np.float32).reshape(shape)
        for name in ("inputs", "targets")
    )
    if len(sample_indices):
        yield Shard(
            row.number,
            SlidingWindows(inputs, sample_indices, window) if window else inputs,
            targets[sample_indices],
        )


def _assign_segments(rows: DataFrame, window: int, seed: int) -> DataFrame:
    """Split each zone's series into segments. A segment and its ``window`` lookback rows share one ``draw`` hash."""
    row_index = F.col("place")
    segment_length = _WINDOWS_PER_SEGMENT * window
    indexed_df = with_row_index(rows, [ZONE], [HOUR], time_block(HOUR), "place")
    segment_ids = F.sequence(
        F.floor(row_index / segment_length),
        F.floor((row_index + window) / segment_length),
    )
    exploded_df = indexed_df.withColumn("stretch", F.explode(segment_ids))
    is_sample = row_index >= F.greatest(
        F.col("stretch") * segment_length, F.lit(window)
    )
    return exploded_df.withColumns(
        {"draw": F.xxhash64(F.lit(seed), ZONE, "stretch"), "is_sample": is_sample}
    )


def compute_shard_count(row_count: int, rows_per_shard: int) -> int:
    """Return the smallest power of two, at least four, that limits each shard to about ``rows_per_shard`` rows."""
    return max(
        _MIN_SHARDS, 1 << (math.ceil(row_count / rows_per_shard) - 1).bit_length()
    )


@contextmanager
def sharded(
    samples: DataFrame,
    count: int,
    seed: int,
    window: int = 0,
    max_per_task: int = _MAX_SHARDS_PER_TASK,
) -> Iterator[RDD[Shard]]:
    """Partition ``samples``, with array columns ``inputs`` and ``targets``, into ``count`` cached shards.

    A hash of the zone and hour determines each row's shard and its position in it. This avoids skew from large zones
    and keeps the shards deterministic across clusters, input partitionings and recomputation of lost partitions.

    If ``window`` is set, a sample's inputs come from that many preceding rows of its zone. Rows are then distributed
    in short segments, from which tasks build windows on demand, so the windows are neither shuffled nor cached.
    """
    core_count = samples.sparkSession.sparkContext.defaultParallelism
    # Round the task count up to a multiple of the core count so that no core idles at the end of each pass.
    task_count = min(count, core_count * math.ceil(count / (core_count * max_per_task)))
    samples = samples.select(
        *ZONE_HOUR,
        *(F.col(name).cast("array<float>") for name in ("inputs", "targets")),
    )
    default_columns = {
        "draw": F.xxhash64(F.lit(seed), *ZONE_HOUR),
        "place": F.lit(0),
        "is_sample": F.lit(True),
    }
    packed_df = (
        (
            _assign_segments(samples, window, seed)
            if window
            else samples.withColumns(default_columns)
        )
        .select(
            "inputs",
            "targets",
            *default_columns,
            F.pmod("draw", F.lit(count)).cast("int").alias("shard"),
        )
        .repartitionById(task_count, "shard")
        .groupBy("shard")
        .applyInArrow(
            _pack_shard, "number long, is_sample binary, inputs binary, targets binary"
        )
    )
    shards = keep(packed_df.rdd.flatMap(partial(_unpack_shard, window)))
    try:
        yield shards
    finally:
        shards.unpersist()


def keep(rdd: RDD[T]) -> RDD[T]:
    return rdd.persist(StorageLevel.MEMORY_AND_DISK)


def _add_arrays(left: Arrays, right: Arrays) -> Arrays:
    return {
        name: np.add(value, right[name], dtype=np.float64)
        for name, value in left.items()
    }


def freeze_gc() -> None:
    """Exclude loaded libraries from the worker's post-task garbage collection, which can take longer than the task."""
    if not gc.get_freeze_count():
        gc.freeze()


def tree_reduce_shards(
    shards: RDD[T], map_fn: Callable[[T], U], reduce_fn: Callable[[U, U], U]
) -> U:
    """Apply ``map_fn`` to each shard and tree-reduce the results in shard order, with a fan-in of a few dozen.

    The reduction runs on the executors and the driver receives one result. With only a few partitions, their results
    are collected and reduced on the driver instead.
    """

    def reduce_partition(index: int, values: Iterator[U]) -> Iterator[tuple[int, U]]:
        freeze_gc()
        for first in values:
            yield index, reduce(reduce_fn, values, first)

    def reduce_sorted(
        index: int, indexed_values: Iterable[tuple[int, U]]
    ) -> Iterator[tuple[int, U]]:
        return reduce_partition(
            index, map(itemgetter(1), sorted(indexed_values, key=itemgetter(0)))
        )

    partials = shards.mapPartitionsWithIndex(
        lambda index, partition: reduce_partition(index, map(map_fn, partition))
    )
    if shards.getNumPartitions() > _MIN_SHARDS:
        while (count := partials.getNumPartitions()) > 1:
            grouped = partials.partitionBy(
                math.ceil(count / _REDUCE_FAN_IN), lambda index: index // _REDUCE_FAN_IN
            )
            partials = grouped.mapPartitionsWithIndex(reduce_sorted)
    return reduce(reduce_fn, partials.values().collect())


def sum_over(shards: RDD[T], map_fn: Callable[[T], Arrays]) -> Arrays:
    """Sum the named arrays returned by ``map_fn`` across all shards."""
    return {
        name: np.asarray(value, np.float64)
        for name, value in tree_reduce_shards(shards, map_fn, _add_arrays).items()
    }


def compute_weighted_mean(
    shards: RDD[Shard], map_fn: Callable[[Shard], Arrays]
) -> Arrays:
    """Average named arrays across shards, weighted by row count. An extra ``rows`` entry holds the total count."""

    def weight_by_rows(shard: Shard) -> Arrays:
        row_count = np.float64(len(shard.inputs))
        return {
            "rows": row_count,
            **{name: value * row_count for name, value in map_fn(shard).items()},
        }

    totals = sum_over(shards, weight_by_rows)
    return {
        name: value if name == "rows" else value / totals["rows"]
        for name, value in totals.items()
    }


def compute_exact_quantiles(
    shards: RDD[Shard],
    get_matrix: Callable[[Shard], np.ndarray],
    levels: Sequence[float],
) -> np.ndarray:
    """Compute exact lower quantiles across shards for each column of a float32 matrix, with one output row per column.

    Uses radix selection: floats are mapped to order-preserving integers, and four counting passes resolve a byte each.
    """

    def flip_negative_bits(bits: np.ndarray) -> np.ndarray:
        return bits ^ ((bits >> 31) & 0x7FFFFFFF)

    def count_below(bounds: np.ndarray, shard: Shard) -> Arrays:
        columns = np.sort(
            flip_negative_bits(get_matrix(shard).view(np.int32).T).astype(np.int64)
        )
        bounds = np.broadcast_to(bounds, (len(columns), *bounds.shape[1:]))
        counts_below = [
            np.searchsorted(column, column_bounds)
            for column, column_bounds in zip(columns, bounds)
        ]
        return {"rows": len(shard.targets), "below": np.array(counts_below, np.int32)}

    prefixes = np.full((1, len(levels)), -(2**31))
    for shift in (24, 16, 8, 0):
        counts = sum_over(
            shards,
            partial(count_below, prefixes[..., None] + (np.arange(1, 256) << shift)),
        )
        rank = np.floor(np.asarray(levels) * (counts["rows"] - 1))
        prefixes = prefixes + ((counts["below"] <= rank[:, None]).sum(axis=-1) << shift)
    return flip_negative_bits(prefixes.astype(np.int32)).view(np.float32)


def broadcast_parameters(spark: SparkSession, parameters: Arrays) -> Broadcast[Arrays]:
    """Broadcast model parameters. The hyperparameters already bound their size, but it is checked as a safeguard."""
    size_bytes = sum(array.nbytes for array in parameters.values())
    if size_bytes > _MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {size_bytes} bytes is too large to send to every executor; use smaller settings"
        )
    return spark.sparkContext.broadcast(parameters)


def scoring_column(
    spark: SparkSession,
    parameters: Arrays,
    load_model: Callable[[Arrays], Callable[[np.ndarray], np.ndarray]],
) -> Column:
    """Return a column that scores Arrow batches of the ``inputs`` column with ``load_model(parameters)``."""
    broadcast = broadcast_parameters(spark, parameters)

    @F.arrow_udf("array<double>")
    def outputs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = load_model(broadcast.value)
        for batch in batches:
            predictions = predict(as_matrix(batch)).astype(np.float64)
            offsets = np.arange(
                0, predictions.size + 1, predictions.shape[1], dtype=np.int32
            )
            yield pa.ListArray.from_arrays(offsets, predictions.ravel())

    return outputs(F.col("inputs").cast("array<float>"))
