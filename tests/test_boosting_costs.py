"""Tests that the size of boosting results sent to the driver is independent of row and task counts."""

import numpy as np
import pytest

from tests.costs import costs
from zonewatt.models.boosting import Boosting, BoosterSpec, _ShardState


@pytest.fixture
def stage_bytes(spark):
    """Return a function that measures the bytes one boosting stage sends to the driver from eight tasks."""

    def measure_driver_bytes(booster_specs, features, bins):
        rng = np.random.default_rng(0)
        rows_per_shard = 20_000
        shards = [
            _ShardState(
                rng.integers(bins, size=(features, rows_per_shard), dtype=np.uint8),
                rng.normal(size=(len(booster_specs), rows_per_shard)),
            )
            for _ in range(8)
        ]
        with costs(spark) as metrics:
            Boosting(max_bins=bins)._stage(
                spark.sparkContext.parallelize(shards, 8), booster_specs, 0
            )
        return metrics.driver_bytes

    return measure_driver_bytes


def test_residual_counts_stay_on_executors(stage_bytes):
    assert (
        0
        < stage_bytes(
            [BoosterSpec(0, level, 2, 0.1) for level in (0.1, 0.5, 0.9)],
            features=2,
            bins=4,
        )
        < 200_000
    )


def test_hyperparameter_candidates_return_one_histogram_per_evaluated_node(stage_bytes):
    booster_specs = [
        BoosterSpec(0, None, depth, learning_rate)
        for depth in (1, 2)
        for learning_rate in (0.05, 0.1)
    ]
    histogram_bytes = 2 * 12 * 256 * 8
    assert 6 < stage_bytes(booster_specs, features=12, bins=256) / histogram_bytes < 12


def test_task_histograms_are_merged_before_reaching_driver(stage_bytes):
    booster_specs = [BoosterSpec(target, None, 1, 0.05) for target in range(4)]
    histogram_bytes = 2 * 12 * 256 * 8
    assert 4 < stage_bytes(booster_specs, features=12, bins=256) / histogram_bytes < 8
