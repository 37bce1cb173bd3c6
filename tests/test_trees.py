"""Test the distributed random forest and gradient boosting against in-memory brute-force reference trees."""

from dataclasses import replace
from itertools import count

import numpy as np
import pytest
from pytest import approx

from tests.support import training_set
from zonewatt.models import trees
from zonewatt.models.boosting import Boosting, BoosterSpec, select_booster
from zonewatt.models.forest import RandomForest
from zonewatt.models.shards import compute_shard_count, sum_over


@pytest.fixture(scope="module")
def matrices():
    rng = np.random.default_rng(5)
    size = 6000
    # One feature of each kind: continuous, low-cardinality, heavily tied and constant.
    features = [
        rng.normal(size=size),
        rng.integers(0, 4, size),
        rng.normal(size=size).clip(0),
        np.ones(size),
    ]
    inputs = np.column_stack(features)
    signal = np.column_stack(
        [np.sin(2 * inputs[:, 0]) + inputs[:, 1] / 2, inputs[:, 2] * inputs[:, 1]]
    )
    return inputs.astype(np.float32), (
        signal + rng.normal(0, 0.3, signal.shape)
    ).astype(np.float32)


@pytest.fixture(scope="module")
def data(spark, matrices):
    return training_set(spark, *matrices)


def brute_force_leaves(bins, targets, weights, depth, min_rows, rows=None):
    """Yield the row indices of each leaf, trying every feature and split threshold at every node."""
    rows = np.arange(len(targets)) if rows is None else rows

    def squared_error(indices):
        centered = targets[indices] - np.average(
            targets[indices], axis=0, weights=weights[indices]
        )
        return (weights[indices, None] * centered**2).sum()

    splits = [
        (rows[column[rows] <= cut], rows[column[rows] > cut])
        for column in bins
        for cut in np.unique(column)
    ]
    valid_splits = [
        split
        for split in splits
        if all(np.count_nonzero(weights[child]) >= min_rows for child in split)
    ]
    if not (depth and valid_splits):
        yield rows
        return
    for child in min(
        valid_splits, key=lambda split: round(sum(map(squared_error, split)), 9)
    ):
        yield from brute_force_leaves(
            bins, targets, weights, depth - 1, min_rows, child
        )


def brute_force_tree(bins, targets, weights, depth, min_rows):
    fitted = np.empty(targets.shape)
    for rows in brute_force_leaves(bins, targets, weights, depth, min_rows):
        fitted[rows] = np.average(targets[rows], axis=0, weights=weights[rows])
    return fitted


def predict(parameters, inputs):
    return trees.ensemble_predictor(parameters)(inputs)


@pytest.mark.parametrize("rows_per_shard", [200, 65_536])
def test_forest_matches_mean_of_reference_trees_on_bootstrap_samples(
    data, rows_per_shard
):
    forest = RandomForest(
        trees=3,
        max_depth=7,
        min_leaf_rows=25,
        max_bins=8,
        rows_per_shard=rows_per_shard,
    )
    parameters = forest.fit(data)
    with forest.shards(data) as rdd:
        shards = rdd.collect()
    inputs, targets = (
        np.concatenate([shard[field] for shard in shards]) for field in (1, 2)
    )
    assert (
        len(inputs) == data.train_rows
        and max(len(shard.inputs) for shard in shards) < 1.3 * rows_per_shard
    )
    bins = trees.to_bins(inputs, parameters["edges"])
    bootstraps = [
        np.concatenate([forest.bootstrap(tree, shard) for shard in shards]).astype(
            float
        )
        for tree in range(3)
    ]
    expected = np.mean(
        [
            brute_force_tree(bins, targets.astype(float), weights, 7, 25)
            for weights in bootstraps
        ],
        axis=0,
    )
    assert predict(parameters, inputs) == approx(expected, abs=1e-5)


def test_forest_is_independent_of_input_partitioning(data):
    forest = RandomForest(trees=2, max_depth=4)
    assert (
        forest.fit(data)["nodes"]
        == forest.fit(replace(data, train=data.train.repartition(7)))["nodes"]
    ).all()


def test_forest_is_independent_of_tree_group_size(data, monkeypatch):
    forest = RandomForest(trees=3, max_depth=4)
    expected_nodes = forest.fit(data)["nodes"]
    monkeypatch.setattr("zonewatt.models.forest._GROUP_NODES", 64)
    assert (forest.fit(data)["nodes"] == expected_nodes).all()


def test_boosting_matches_reference_implementation(data, matrices):
    inputs, targets = matrices
    parameters = Boosting(trees=4, max_depth=3, learning_rate=0.3, max_bins=8).fit(data)
    bins = trees.to_bins(inputs, parameters["edges"])
    expected = np.tile(targets.mean(axis=0, dtype=float), (len(inputs), 1))
    for _ in range(4):
        for target in ([0], [1]):
            residuals = targets[:, target] - expected[:, target]
            expected[:, target] += 0.3 * brute_force_tree(
                bins, residuals, np.ones(len(inputs)), 3, 10
            )
    assert predict(parameters, inputs) == approx(expected, abs=1e-4)


def test_each_boosting_stage_respects_hyperparameters_and_reduces_loss(data, matrices):
    inputs, targets = matrices
    parameters = Boosting(trees=25, max_depth=3, min_leaf_rows=40).fit(data)
    nodes = parameters["nodes"]
    stage = trees.get_tree_ids(parameters["nodes"]) // 2
    assert (
        set(stage) == set(range(25))
        and nodes["rows"].min() >= 40
        and np.bincount(trees.get_tree_ids(nodes)).max() == 15
    )
    errors = [
        targets - predict({**parameters, "nodes": nodes[stage <= last]}, inputs)
        for last in range(25)
    ]
    assert (np.diff(np.square(errors).mean(axis=1), axis=0) < 0).all()


def test_boosting_is_unaffected_by_cache_eviction(spark, data, monkeypatch):
    boosting = Boosting(trees=22, max_depth=1)
    baseline = boosting.fit(data)
    pass_counter = count()

    def sum_with_cache_eviction(shards, map_func):
        if next(pass_counter) in (3, 21):
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
        return sum_over(shards, map_func)

    monkeypatch.setattr("zonewatt.models.boosting.sum_over", sum_with_cache_eviction)
    assert (boosting.fit(data)["nodes"] == baseline["nodes"]).all() and next(
        pass_counter
    ) == 22


def test_jointly_trained_boosters_match_standalone_boosters(data, matrices):
    boosting = Boosting(trees=3)
    specs = [BoosterSpec(0, None, 1, 0.5), BoosterSpec(1, 0.7, 2, 0.1)]
    joint_model = boosting.fit_lanes(data, specs)
    for index, spec in enumerate(specs):
        standalone_model = boosting.fit_lanes(data, [spec])
        assert predict(select_booster(joint_model, index), matrices[0]) == approx(
            predict(standalone_model, matrices[0])
        )


def test_quantile_leaf_values_match_residual_quantiles(data, matrices):
    inputs, targets = matrices
    parameters = Boosting(trees=1).fit_lanes(data, [BoosterSpec(0, 0.8, 2, 1.0)])
    nodes = parameters["nodes"]
    residuals = targets[:, 0] - parameters["base"][0]
    leaves = trees.TreeRouter(nodes).leaves(
        trees.to_bins(inputs, parameters["edges"]), 0
    )
    assert len(set(leaves)) > 2
    for leaf in set(leaves):
        expected = np.quantile(residuals[leaves == leaf], 0.8, method="inverted_cdf")
        assert nodes["value"][leaf, 0] == approx(
            expected, rel=Boosting.quantile_precision, abs=1e-6
        )


def test_bin_edges_and_base_quantiles_are_exact_for_any_shard_size(data, matrices):
    inputs, targets = matrices
    for rows_per_shard in (400, 65_536):
        boosting = Boosting(
            trees=1, max_depth=1, max_bins=8, rows_per_shard=rows_per_shard
        )
        parameters = boosting.fit(replace(data, levels=(0.5,)))
        assert (
            parameters["edges"]
            == np.quantile(inputs, np.arange(1, 8) / 8, axis=0, method="lower").T
        ).all()
        assert (
            parameters["base"] == np.quantile(targets, 0.5, axis=0, method="lower")
        ).all()


def test_low_quantile_converges_on_zero_inflated_target(spark):
    is_day = np.arange(400) % 2 == 0
    targets = is_day * np.random.default_rng(0).uniform(1, 2, 400)
    data = training_set(spark, is_day[:, None] * 1.0, targets[:, None], levels=(0.1,))
    night, day = predict(
        Boosting(trees=8, max_depth=1, learning_rate=0.5).fit(data),
        np.array([[0.0], [1.0]]),
    )[:, 0]
    assert -1e-4 < night <= 0 and day == approx(1.1, abs=0.1)


@pytest.mark.parametrize(
    "family", [RandomForest(trees=20), Boosting(trees=2)], ids=["forest", "boosting"]
)
@pytest.mark.parametrize("row_count", [1, 3])
def test_predicts_constant_when_too_few_rows_to_split(spark, family, row_count):
    inputs = np.arange(row_count, dtype=float)[:, None]
    assert predict(
        family.fit(training_set(spark, inputs, np.full((row_count, 1), 2.5))), inputs
    ) == approx(2.5)


def test_tree_reduction_sums_many_partitions(spark):
    numbers = spark.sparkContext.parallelize(range(70), 35)
    assert sum_over(numbers, lambda number: {"total": np.array([number, 1])})[
        "total"
    ].tolist() == [2415, 70]
    assert [
        compute_shard_count(row_count, 100) for row_count in (1, 400, 401, 10**6)
    ] == [4, 4, 8, 16_384]
