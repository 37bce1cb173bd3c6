"""Tests that random forest training avoids redundant work across tree levels."""

import numpy as np
from pytest import approx

from tests.support import training_set
from zonewatt.models import trees
from zonewatt.models.forest import RandomForest, _WeightedRows


def test_bootstrap_processes_each_row_once_per_tree(spark):
    bootstrapped_rows = spark.sparkContext.accumulator(0)

    class CountingForest(RandomForest):
        def bootstrap(self, tree, shard):
            bootstrapped_rows.add(len(shard.inputs))
            return super().bootstrap(tree, shard)

    inputs = np.random.default_rng(0).normal(size=(2000, 2))
    CountingForest(trees=2, max_depth=4).fit(training_set(spark, inputs, inputs))
    assert bootstrapped_rows.value == 2 * 2000


def test_paired_feature_histograms_match_reference_histograms():
    rng = np.random.default_rng(1)
    node_index = np.repeat([0, 2, 3], [40_000, 20, 500])
    bins = rng.integers(8, size=(len(node_index), 3), dtype=np.uint8)
    rows = _WeightedRows(
        bins,
        rng.integers(1, 4, len(node_index), np.uint8),
        rng.random((len(node_index), 2), np.float32),
    )
    actual = RandomForest(max_bins=8)._histograms(
        rows, [np.flatnonzero(node_index == node) for node in range(4)]
    )
    assert actual == approx(
        trees.histograms(bins.T, node_index, 4, 8, rows.weighted()), rel=1e-12
    )
