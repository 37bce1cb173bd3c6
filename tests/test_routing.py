"""Tests that the large-batch fast path for small trees reaches the same leaves as path traversal."""

from unittest import mock

import numpy as np

from zonewatt.models import trees


def test_small_tree_sweep_matches_path_traversal():
    rng = np.random.default_rng(0)
    positions = np.array([1, 2, 3, 6, 7, 12, 13])
    nodes = trees.create_leaves(
        (trees.root_keys(np.arange(50))[:, None] + positions - 1).ravel(), 1
    )
    is_internal = np.tile(np.isin(positions, [1, 3, 6]), 50)
    nodes["feature"], nodes["cut"][is_internal] = rng.integers(
        3, size=len(nodes)
    ), rng.integers(7, size=150)
    router = trees.TreeRouter(nodes)
    bins = rng.integers(8, size=(3, 1000), dtype=np.uint8)
    with mock.patch.object(router, "_sweep", wraps=router._sweep) as sweep_spy:
        expected_leaves = [
            np.concatenate(
                [router.leaves(batch, root) for batch in np.hsplit(bins, 10)]
            )
            for root in router.roots
        ]
        assert not sweep_spy.called
        assert (
            np.array_equal(
                [router.leaves(bins, root) for root in router.roots], expected_leaves
            )
            and sweep_spy.called
        )
