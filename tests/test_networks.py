"""Tests for neural network numerics, early stopping and checkpoint recovery."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import Stopped, stop_before_publishing, training_set
from zonewatt.models.epochs import get_best_epoch, compute_loss_and_gradient
from zonewatt.models.layers import ForwardPass
from zonewatt.models.networks import Attention, FeedForward, positional_encoding
from zonewatt.models.shards import sharded
from zonewatt.operators.sequences import build_sliding_windows
from zonewatt.sources.files import Snapshots

SMALL_ATTENTION = Attention(window=4, width=6, heads=2, feed_forward=5)


@pytest.mark.parametrize(
    "network, levels",
    [
        (FeedForward(hidden=(5, 4)), ()),
        (FeedForward(hidden=(5,)), (0.1, 0.9)),
        (SMALL_ATTENTION, ()),
    ],
    ids=["squared error", "pinball", "attention"],
)
def test_gradients_match_finite_differences_with_dropout_on(network, levels):
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(7, 12))
    targets = rng.normal(size=(7, 2))
    weights = network.initial_weights(rng, 12, 2 * max(len(levels), 1))

    def run_forward_backward():
        forward_pass = ForwardPass(weights, network.dropout, np.random.default_rng(1))
        outputs, backward = network.forward(forward_pass, inputs)
        loss, gradient = compute_loss_and_gradient(outputs, targets, levels)
        backward(gradient)
        return loss, forward_pass.gradients

    loss, gradients = run_forward_backward()
    for name, weight in weights.items():
        for index in np.ndindex(weight.shape):
            weight[index] += 1e-7
            assert gradients[name][index] == approx(
                (run_forward_backward()[0] - loss) / 1e-7, abs=1e-5
            ), name
            weight[index] -= 1e-7


def test_last_step_attention_matches_full_encoder_layer():
    rng = np.random.default_rng(2)
    weights = SMALL_ATTENTION.initial_weights(rng, 12, 2)
    sequence = rng.normal(size=(4, 3))

    def dense(name, x):
        return x @ weights[name] + weights[f"{name}_bias"]

    def layer_norm(x):
        return (x - x.mean(axis=1, keepdims=True)) / np.sqrt(
            x.var(axis=1, keepdims=True) + 1e-5
        )

    embeddings = dense("embed", sequence) + positional_encoding(4, 6)
    heads = []
    for head, queries in enumerate(np.hsplit(dense("query", embeddings), 2)):
        exp_scores = np.exp(
            queries @ (embeddings @ weights["key"][head].T).T / np.sqrt(3)
        )
        heads.append(
            exp_scores
            / exp_scores.sum(axis=1, keepdims=True)
            @ (embeddings @ weights["value"][head])
        )
    attended = layer_norm(embeddings + dense("merge", np.hstack(heads)))
    encoded = layer_norm(
        attended + dense("narrow", np.maximum(dense("widen", attended), 0))
    )
    assert SMALL_ATTENTION.predict(weights, sequence.reshape(1, -1))[0] == approx(
        dense("head", encoded)[-1]
    )


def test_positional_encoding_alternates_sine_and_cosine_with_decreasing_frequency():
    assert positional_encoding(3, 4)[2] == approx(
        [np.sin(2), np.cos(2), np.sin(0.02), np.cos(0.02)]
    )


def test_joint_loss_sums_mean_pinball_loss_over_quantiles():
    loss, _ = compute_loss_and_gradient(
        np.array([[12.0, 10.0, 8.0, 10.0]]), np.array([[10.0, 10.0]]), (0.1, 0.9)
    )
    assert loss == approx(1.8 / 2 + 1.8 / 2)


def test_improvement_below_threshold_does_not_reset_patience():
    network = FeedForward(patience=2)
    history = []
    finished = []
    for loss in (1.0, 0.5, 0.49995, 0.6):
        history.append(network.next_epoch(history, 0.0, loss))
        finished.append(network.is_finished(history))
    assert (
        finished == [False, False, False, True] and get_best_epoch(history).epoch == 2
    )
    assert FeedForward(max_epochs=2).is_finished(history[:2])


def test_resumed_fit_matches_uninterrupted_fit_and_restores_best_weights(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    inputs = rng.normal(size=(600, 3))
    baseline_checkpoints = Snapshots(spark, tmp_path / "unbroken")
    resumed_checkpoints = Snapshots(spark, tmp_path / "resumed")
    # The validation targets have half the training slope, so validation loss reaches a minimum and then rises.
    validation_df = training_set(spark, inputs, inputs[:, :1] / 2).train
    data = replace(
        training_set(spark, inputs, inputs[:, :1], epochs=baseline_checkpoints),
        valid=validation_df,
    )
    network = FeedForward(hidden=(8,), batch_size=32, learning_rate=0.005, patience=2)
    weights = network.fit(data)

    with stop_before_publishing(".json", after=2), pytest.raises(Stopped):
        network.fit(replace(data, epochs=resumed_checkpoints))
    assert resumed_checkpoints.latest() == 2
    resumed_weights = network.fit(
        replace(data, train=data.train.repartition(3), epochs=resumed_checkpoints)
    )
    history = baseline_checkpoints.info()["history"]
    assert resumed_checkpoints.info()["history"] == history
    assert all((weights[name] == resumed_weights[name]).all() for name in weights)

    assert [epoch["improved"] for epoch in history[-3:]] == [True, False, False]
    restored_loss, _ = compute_loss_and_gradient(
        network.predict(weights, inputs), inputs[:, :1] / 2, ()
    )
    assert restored_loss == approx(history[-3]["valid_loss"], rel=1e-4)


def test_optimizer_steps_per_epoch_scale_with_row_count(spark, tmp_path):
    network = FeedForward(
        hidden=(4,), batch_size=10, replicas=2, sync_batches=20, max_epochs=1
    )
    for num_rows in (400, 1600):
        inputs = np.random.default_rng(num_rows).normal(size=(num_rows, 2))
        checkpoints = Snapshots(spark, tmp_path / str(num_rows))
        network.fit(training_set(spark, inputs, inputs[:, :1], epochs=checkpoints))
        assert checkpoints.load()[1]["steps"] == approx(
            num_rows / network.replicas / network.batch_size, rel=0.1
        )


def test_sharded_windows_match_sliding_windows_with_less_storage(spark):
    value = F.col("id").cast("double")
    df = spark.range(300).select(
        F.when(value < 4, "short")
        .when(value % 3 == 0, "AA")
        .otherwise("BB")
        .alias("country_code"),
        F.timestamp_seconds(F.col("id") * F.col("id") * 3600).alias("hourly"),
        F.array(value, -value).alias("inputs"),
        F.array(value).alias("targets"),
    )
    with sharded(df, count=5, seed=1, window=5) as shards_rdd:
        shards = shards_rdd.collect()
    actual = [
        pair
        for shard in shards
        for pair in zip(shard.targets.tolist(), shard.inputs[:].tolist())
    ]
    expected = (
        build_sliding_windows(df, F.col("inputs"), 5)
        .select("targets", F.flatten("feature_window"))
        .collect()
    )
    assert sorted(actual) == sorted(map(tuple, expected)) and len(actual) == 286
    assert sum(len(shard.inputs.steps) for shard in shards) <= 1.25 * 300
