"""Tests that neural network training state stays on the executors between synchronization rounds."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pytest import approx

from tests.costs import costs
from tests.support import training_set
from zonewatt.models.networks import Attention, FeedForward
from zonewatt.models.shards import Shard
from zonewatt.models.turns import train_in_turns
from zonewatt.sources.files import Snapshots

FIVE_SYNC_ROUNDS = {"batch_size": 16, "sync_batches": 1, "max_epochs": 1}


def measure_driver_result_size(spark, checkpoint_dir, network, quantiles=()):
    """Return the bytes sent to the driver during a fit, relative to the state size (weights and Adam's two moments)."""
    inputs = np.random.default_rng(0).normal(size=(320, 2))
    data = training_set(
        spark,
        inputs,
        inputs[:, :1],
        epochs=Snapshots(spark, checkpoint_dir),
        levels=quantiles,
    )
    with costs(spark) as metrics:
        weights = network.fit(replace(data, input_count=2 * max(network.window, 1)))
    return metrics.driver_bytes / (
        3 * sum(weight.nbytes for weight in weights.values())
    )


def test_attention_collects_one_state_per_epoch(spark, tmp_path):
    assert (
        1
        < measure_driver_result_size(
            spark, tmp_path, Attention(window=2, **FIVE_SYNC_ROUNDS)
        )
        < 5
    )


@pytest.mark.parametrize(
    "turns",
    [[[3, 0], [2], [1, 5], [4, 6], [7]], [list(range(9)), [9]]],
    ids=["few", "many"],
)
def test_each_sync_round_starts_from_weighted_mean_of_previous_round(
    spark, monkeypatch, turns
):
    def train(state, shard):
        return {"value": state["value"] / 2 + shard.number}, float(state["value"])

    monkeypatch.setattr("zonewatt.models.turns._TURNS_PER_JOB", 3)
    shards = [
        Shard(shard_id, np.zeros((shard_id + 1, 1)), np.zeros((shard_id + 1, 1)))
        for shard_id in range(10)
    ]
    state, loss = train_in_turns(
        spark.sparkContext.parallelize(shards, 10),
        turns,
        train,
        {"value": np.float32(1)},
    )
    expected_value, expected_losses = 1, []
    for shard_ids in map(np.array, turns):
        expected_losses += [expected_value] * (shard_ids + 1).sum()
        expected_value = expected_value / 2 + np.average(
            shard_ids, weights=shard_ids + 1
        )
    assert (state["value"], loss) == approx((expected_value, np.mean(expected_losses)))


def test_quantile_network_collects_one_state_per_epoch(spark, tmp_path):
    network = FeedForward(hidden=(256, 256), **FIVE_SYNC_ROUNDS)
    assert 1 < measure_driver_result_size(spark, tmp_path, network, (0.1, 0.5, 0.9)) < 5


def test_feed_forward_network_collects_one_state_per_epoch(spark, tmp_path):
    assert (
        1
        < measure_driver_result_size(
            spark, tmp_path, FeedForward(hidden=(256, 256), **FIVE_SYNC_ROUNDS)
        )
        < 5
    )


def test_checkpointing_collects_one_state_per_epoch(spark, tmp_path):
    network = replace(FeedForward(hidden=(256, 256), **FIVE_SYNC_ROUNDS), max_epochs=2)
    assert 2 < measure_driver_result_size(spark, tmp_path, network) < 6
    assert [
        len(Snapshots(spark, tmp_path).load(epoch)[0]["history"]) for epoch in (1, 2)
    ] == [1, 2]


def test_training_task_results_exclude_upstream_query_metrics(spark, tmp_path):
    inputs = np.random.default_rng(0).normal(size=(640, 2))
    num_shards = 40
    data = training_set(spark, inputs, inputs[:, :1], levels=(0.1, 0.5, 0.9))
    data = replace(
        data, valid=training_set(spark, inputs[:8], inputs[:8, :1]).valid, valid_rows=8
    )

    def measure_driver_bytes(num_epochs):
        network = replace(
            FeedForward(hidden=(2,), **FIVE_SYNC_ROUNDS), max_epochs=num_epochs
        )
        with costs(spark) as metrics:
            network.fit(
                replace(data, epochs=Snapshots(spark, tmp_path / str(num_epochs)))
            )
        return metrics.driver_bytes

    assert 0 < (measure_driver_bytes(2) - measure_driver_bytes(1)) / num_shards < 3500


def count_trained_epochs(spark, checkpoint_dir, network):
    """Fit the network and return the number of passes made over the training data."""
    inputs = np.random.default_rng(0).normal(size=(40, 2))
    calls = []

    def train_spy(shards, rounds, train_fn, state):
        calls.append(rounds)
        return train_in_turns(shards, rounds, train_fn, state)

    with patch("zonewatt.models.epochs.train_in_turns", train_spy):
        network.fit(
            training_set(
                spark, inputs, inputs[:, :1], epochs=Snapshots(spark, checkpoint_dir)
            )
        )
    return len(calls)


@pytest.mark.parametrize(
    "stop",
    [{"max_epochs": 3}, {"patience": 2, "min_gain": 100}],
    ids=["limit", "patience"],
)
def test_no_extra_epoch_runs_after_stopping_criterion_is_met(spark, tmp_path, stop):
    assert count_trained_epochs(spark, tmp_path, FeedForward(hidden=(2,), **stop)) == 3
    assert Snapshots(spark, tmp_path).latest() == 3


def test_resuming_completed_fit_trains_no_epochs(spark, tmp_path):
    network = FeedForward(hidden=(2,), max_epochs=2)
    count_trained_epochs(spark, tmp_path, network)
    checkpoint_info = Snapshots(spark, tmp_path).info()
    assert count_trained_epochs(spark, tmp_path, network) == 0
    assert Snapshots(spark, tmp_path).info() == checkpoint_info
