"""Round-based model averaging: a few shards train in parallel from one state, and the next round starts from their mean.

Each round is a Spark stage that shuffles its results directly to the next round's tasks. The model state therefore
stays on the executors, and the driver collects it only at the end of each multi-round job.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from zonewatt.models.shards import Arrays, Shard, freeze_gc

# Takes a model state and a shard, and returns the updated state and the shard's mean loss.
Trainer = Callable[[Arrays, Shard], tuple[Arrays, float]]

# Spark traverses a job's stages recursively, so the lineage must stay short.
_TURNS_PER_JOB = 100
# Each downstream task averages up to this many results itself. Larger rounds are averaged once, in a separate stage.
_MAX_RESULTS_PER_TASK = 8


class _BlockResult(NamedTuple):
    """Training result of the shard at index ``place`` in its round, with each ``earlier`` round's loss and row count."""

    place: int
    state: Arrays
    loss: float
    rows: np.float64
    earlier: list[tuple[float, float]]

    def turns(self) -> list[tuple[float, float]]:
        return [*self.earlier, (self.loss, self.rows)]


_KeyedResult = tuple[int, _BlockResult]


def find_nonempty_partitions(shards: RDD[Shard]) -> set[int]:
    """Return the IDs of the partitions that contain a shard."""
    return set(
        shards.mapPartitionsWithIndex(lambda index, own: [index for _ in own]).collect()
    )


def train_in_turns(
    shards: RDD[Shard], rounds: Sequence[Sequence[int]], train: Trainer, state: Arrays
) -> tuple[Arrays, float]:
    """Run all ``rounds`` and return the final state and mean loss. A round lists partitions holding one shard each."""
    history = []
    for start in range(0, len(rounds), _TURNS_PER_JOB):
        results = None
        for partition_ids in rounds[start : start + _TURNS_PER_JOB]:
            round_shards = _select_partitions(shards, partition_ids)
            positions = np.argsort(partition_ids).tolist()
            if results is None:
                trained = round_shards.mapPartitionsWithIndex(
                    partial(_train_first_round, train, positions, state)
                )
            else:
                trained = round_shards.cartesian(results).mapPartitionsWithIndex(
                    partial(_train_next_round, train, positions)
                )
            results = trained.partitionBy(1)
            if len(partition_ids) > _MAX_RESULTS_PER_TASK:
                results = results.mapPartitions(
                    lambda partition: [(0, _average_results(partition))]
                ).partitionBy(1)
        (job_result,) = results.mapPartitions(
            lambda partition: [_average_results(partition)]
        ).collect()
        results.cleanShuffleDependencies()
        state = job_result.state
        history = history + job_result.turns()
    losses, row_counts = zip(*history)
    return state, np.average(losses, weights=row_counts)


def _select_partitions(shards: RDD[Shard], partition_ids: Sequence[int]) -> RDD[Shard]:
    """Prune the RDD to the given partitions, in ascending order. Unlike a filter, this runs no tasks for the others."""
    jvm = shards.context._jvm
    pruning_rdd_cls = getattr(jvm, "org.apache.spark.rdd.PartitionPruningRDD")
    pruned = pruning_rdd_cls.create(
        shards._jrdd.rdd(), jvm.PythonUtils.toSeq(list(partition_ids)).toSet()
    )
    return RDD(pruned.toJavaRDD(), shards.context, shards._jrdd_deserializer)


def _train_first_round(
    train: Trainer, places: list[int], state: Arrays, index: int, own: Iterable[Shard]
) -> Iterator[_KeyedResult]:
    freeze_gc()
    (shard,) = own
    yield 0, _BlockResult(
        places[index], *train(state, shard), np.float64(len(shard.inputs)), []
    )


def _train_next_round(
    train: Trainer,
    places: list[int],
    index: int,
    pairs: Iterable[tuple[Shard, _KeyedResult]],
) -> Iterator[_KeyedResult]:
    freeze_gc()
    (shard, *_), results = zip(*pairs)
    previous = _average_results(results)
    yield 0, _BlockResult(
        places[index],
        *train(previous.state, shard),
        np.float64(len(shard.inputs)),
        previous.turns()
    )


def _average_results(keyed_results: Iterable[_KeyedResult]) -> _BlockResult:
    """Average a round's results, weighted by row count. They are sorted first so that arrival order has no effect."""
    results = sorted((result for _, result in keyed_results), key=attrgetter("place"))
    row_count = sum(result.rows for result in results)
    state = {
        name: np.asarray(
            sum(result.state[name] * result.rows for result in results) / row_count,
            np.float32,
        )
        for name in results[0].state
    }
    return _BlockResult(
        0,
        state,
        sum(result.loss * result.rows for result in results) / row_count,
        row_count,
        results[0].earlier,
    )
