"""Data-parallel neural network training with early stopping and per-epoch checkpoints.

A fixed number of replicas start from the same weights, each run mini-batch Adam on one shard, and are then averaged
(McMahan et al., 2017). An epoch runs as many such rounds as it takes to cover all shards, so a larger table adds
updates without changing the optimizer. All randomness is derived from the seed, the epoch and the shard number, so a
retried task or a resumed fit reproduces an uninterrupted run.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, SparkSession

from zonewatt.models.family import ModelFamily, TrainingSet
from zonewatt.models.layers import ForwardPass, LayerOutput
from zonewatt.models.shards import (
    Arrays,
    Shard,
    SlidingWindows,
    compute_weighted_mean,
    scoring_column,
    sharded,
)
from zonewatt.models.turns import find_nonempty_partitions, train_in_turns
from zonewatt.session import run_in_parallel, get_shared_folder

Shapes = dict[str, tuple[int, ...]]

# Adam's default decay rates, and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8
_PREDICTION_ROWS = 1024


class Epoch(NamedTuple):
    """Mean losses for one epoch on standardized targets. ``train_loss`` is measured with dropout enabled."""

    epoch: int
    train_loss: float
    valid_loss: float
    improved: bool


def get_best_epoch(history: Sequence[Epoch]) -> Epoch:
    return next(epoch for epoch in reversed(history) if epoch.improved)


def compute_loss_and_gradient(
    outputs: np.ndarray, targets: np.ndarray, levels: Sequence[float]
) -> tuple[float, np.ndarray]:
    """The mean squared error or, with ``levels``, the sum of their mean pinball losses; and its gradient."""
    errors = np.tile(targets, max(len(levels), 1)) - outputs
    if not levels:
        return float(np.square(errors).mean(dtype=np.float64)), errors * (
            -2 / targets.size
        )
    slopes = np.repeat(levels, targets.shape[1]).astype(errors.dtype) - (errors < 0)
    return (
        float((slopes * errors).sum(dtype=np.float64)) / targets.size,
        slopes / -targets.size,
    )


def unflatten_weights(flat_weights: np.ndarray, shapes: Shapes) -> Arrays:
    """Split a flat weight vector into views with the given names and shapes."""
    parts = np.split(
        flat_weights, np.cumsum([np.prod(shape) for shape in shapes.values()])[:-1]
    )
    return {
        name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts)
    }


@dataclass(frozen=True)
class Network(ModelFamily):
    """Base class for neural networks, holding the training hyperparameters.

    An epoch improves if its validation loss is more than ``min_gain`` below the best so far. Training stops after
    ``patience`` consecutive epochs without improvement and restores the last epoch that improved. The ``replicas``
    train in parallel and are averaged after at most about ``sync_batches`` batches each.
    """

    batch_size: int = 256
    learning_rate: float = 0.001
    dropout: float = 0.2
    max_epochs: int = 100
    patience: int = 10
    min_gain: float = 0.0001
    replicas: int = 4
    sync_batches: int = 64
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(
                self.batch_size,
                self.max_epochs,
                self.patience,
                self.replicas,
                self.sync_batches,
            )
            < 1
        ):
            raise ValueError(
                "batch_size, max_epochs, patience, replicas and sync_batches must be positive"
            )
        if not 0 <= self.dropout < 1:
            raise ValueError("dropout must be at least 0 and below 1")

    @abstractmethod
    def initial_weights(
        self, rng: np.random.Generator, input_count: int, output_count: int
    ) -> Arrays:
        """Return randomly initialized weights."""

    @abstractmethod
    def forward(self, net: ForwardPass, inputs: np.ndarray) -> LayerOutput:
        """Return the outputs for a batch and the function that backpropagates their gradient."""

    def next_epoch(
        self, history: Sequence[Epoch], train_loss: float, valid_loss: float
    ) -> Epoch:
        """Build the record for the epoch that follows ``history``."""
        improved = (
            not history
            or valid_loss < get_best_epoch(history).valid_loss - self.min_gain
        )
        return Epoch(len(history) + 1, train_loss, valid_loss, improved)

    def is_finished(self, history: Sequence[Epoch]) -> bool:
        return bool(history) and len(history) >= min(
            self.max_epochs, get_best_epoch(history).epoch + self.patience
        )

    def fit(self, data: TrainingSet) -> Arrays:
        if not data.valid_rows:
            raise ValueError("a network needs validation examples to know when to stop")
        output_count = data.target_count * max(len(data.levels), 1)
        initial_weights = self.initial_weights(
            np.random.default_rng(self.seed), data.input_count, output_count
        )
        shapes = {name: weight.shape for name, weight in initial_weights.items()}
        history, state = _load_checkpoint(
            data,
            np.concatenate([weight.ravel() for weight in initial_weights.values()]),
        )
        get_shared_folder(data.train.sparkSession)
        with (
            sharded(
                data.train,
                self._block_count(data.train_rows),
                self.seed,
                self.window,
                max_per_task=1,
            ) as train,
            sharded(
                data.valid, self._block_count(data.valid_rows), self.seed, self.window
            ) as valid,
        ):

            def validate_and_save(state: Arrays) -> None:
                loss_fn = partial(
                    self._shard_loss,
                    unflatten_weights(state["weights"], shapes),
                    data.levels,
                )
                history.append(
                    self.next_epoch(
                        history,
                        float(state["loss"]),
                        float(compute_weighted_mean(valid, loss_fn)["loss"]),
                    )
                )
                data.epochs.save(
                    {"history": [epoch._asdict() for epoch in history]},
                    state,
                    len(history),
                )

            # Each shard runs one task per epoch. Checkpointing truncates the lineage, so those tasks stop sending
            # the source query's metrics to the driver.
            train.checkpoint()
            train_epoch = partial(
                self._train_epoch,
                train,
                find_nonempty_partitions(train),
                shapes,
                data.levels,
            )
            next_state = None
            while not self.is_finished(history):
                state, next_state = (
                    next_state or train_epoch(state, len(history) + 1),
                    None,
                )
                if self._may_be_last(history):
                    validate_and_save(state)
                else:
                    # The next epoch is guaranteed to run, so train it while this one is validated and saved.
                    jobs = [
                        partial(train_epoch, state, len(history) + 2),
                        partial(validate_and_save, state),
                    ]
                    next_state, _ = run_in_parallel(data.train.sparkSession, jobs)
        return unflatten_weights(
            data.epochs.load(get_best_epoch(history).epoch)[1]["weights"], shapes
        )

    def outputs(self, spark: SparkSession, parameters: Arrays) -> Column:
        return scoring_column(
            spark, parameters, lambda weights: partial(self.predict, weights)
        )

    def predict(
        self, weights: Arrays, inputs: np.ndarray | SlidingWindows
    ) -> np.ndarray:
        batches = (
            inputs[start : start + _PREDICTION_ROWS]
            for start in range(0, len(inputs), _PREDICTION_ROWS)
        )
        return np.concatenate(
            [self.forward(ForwardPass(weights), batch)[0] for batch in batches]
        )

    def _may_be_last(self, history: Sequence[Epoch]) -> bool:
        """Return whether training would stop if the epoch that follows ``history`` does not improve."""
        return self.is_finished(
            [*history, self.next_epoch(history, math.inf, math.inf)]
        )

    def _block_count(self, row_count: int) -> int:
        return self.replicas * math.ceil(
            row_count / (self.replicas * self.sync_batches * self.batch_size)
        )

    def _shard_loss(
        self, weights: Arrays, levels: Sequence[float], shard: Shard
    ) -> Arrays:
        return {
            "loss": compute_loss_and_gradient(
                self.predict(weights, shard.inputs), shard.targets, levels
            )[0]
        }

    def _train_epoch(
        self,
        train: RDD[Shard],
        nonempty_ids: set[int],
        shapes: Shapes,
        levels: Sequence[float],
        state: Arrays,
        epoch: int,
    ) -> Arrays:
        """Train one epoch and return the new state: weights, Adam moments and step count, and training loss."""
        partition_ids = np.random.default_rng([self.seed, epoch]).permutation(
            train.getNumPartitions()
        )
        rounds = (
            [i for i in ids if i in nonempty_ids]
            for ids in partition_ids.reshape(-1, self.replicas).tolist()
        )
        train_fn = partial(self._train_shard, shapes, levels, epoch)
        state, loss = train_in_turns(train, list(filter(None, rounds)), train_fn, state)
        return {**state, "loss": loss}

    def _train_shard(
        self,
        shapes: Shapes,
        levels: Sequence[float],
        epoch: int,
        state: Arrays,
        shard: Shard,
    ) -> tuple[Arrays, float]:
        """Run Adam on one shard in reshuffled mini-batches and return the new state and the mean loss."""
        rng = np.random.default_rng([self.seed, epoch, shard.number])
        flat_weights, moment1, moment2 = (
            state[name].copy() for name in ("weights", "mean", "square")
        )
        weights = unflatten_weights(flat_weights, shapes)
        steps = float(state["steps"])
        total_loss = 0.0
        order = rng.permutation(len(shard.inputs))
        for batch_indices in np.split(
            order, range(self.batch_size, len(order), self.batch_size)
        ):
            net = ForwardPass(weights, self.dropout, rng)
            outputs, backward = self.forward(net, shard.inputs[batch_indices])
            loss, grad_outputs = compute_loss_and_gradient(
                outputs, shard.targets[batch_indices], levels
            )
            backward(grad_outputs)
            gradient = np.concatenate([net.gradients[name].ravel() for name in shapes])
            steps += 1
            moment1 += (1 - _MEAN_DECAY) * (gradient - moment1)
            moment2 += (1 - _SQUARE_DECAY) * (gradient * gradient - moment2)
            denominator = np.sqrt(moment2 / (1 - _SQUARE_DECAY**steps)) + _EPSILON
            flat_weights -= (
                self.learning_rate / (1 - _MEAN_DECAY**steps) * moment1 / denominator
            )
            total_loss += loss * len(batch_indices)
        return {
            "weights": flat_weights,
            "mean": moment1,
            "square": moment2,
            "steps": steps,
        }, total_loss / len(order)


def _load_checkpoint(
    data: TrainingSet, initial_weights: np.ndarray
) -> tuple[list[Epoch], Arrays]:
    """Load the history and state from the last completed epoch, or initialize them if there is no checkpoint."""
    if data.epochs.latest():
        metadata, state = data.epochs.load()
        return [Epoch(**epoch) for epoch in metadata["history"]], state
    zeros = np.zeros(len(initial_weights), np.float32)
    return [], {
        "weights": initial_weights.astype(np.float32),
        "mean": zeros,
        "square": zeros,
        "steps": 0,
    }
