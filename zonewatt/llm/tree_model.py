"""A binary conditional random field (CRF) on a forest, with exact inference by sum-product message passing."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from zonewatt.llm.batches import group_indices_by_label

_SATURATED_LOG_ODDS = 60.0


class Nodes(NamedTuple):
    """The nodes of a forest. Roots have depth 0; ``kind`` selects the potentials between a node and its parent."""

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    features: np.ndarray


def levels(depth: np.ndarray) -> list[np.ndarray]:
    """Group non-root node indices by depth, so each level of the forest is processed in one vectorized step."""
    return group_indices_by_label(depth)[1][1:]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


@dataclass(frozen=True)
class TreeModel:
    """CRF with node scores ``features @ weights`` for state 1 and edge scores ``coupling[kind, parent state, child state]``."""

    weights: np.ndarray
    coupling: np.ndarray

    def marginals(self, nodes: Nodes) -> np.ndarray:
        """Return each node's marginal probability of state 1."""
        return self._beliefs(nodes, levels(nodes.depth), 0)[0]

    def _beliefs(
        self, nodes: Nodes, node_levels: list[np.ndarray], evidence: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals and each node's probability of state 1 conditional on each parent state."""
        edge_scores = self.coupling[nodes.kind]
        inside_log_odds = nodes.features @ self.weights + evidence
        for level in reversed(node_levels):
            message = np.logaddexp(
                edge_scores[level, :, 0],
                edge_scores[level, :, 1] + inside_log_odds[level, None],
            )
            np.add.at(
                inside_log_odds, nodes.parent[level], message[:, 1] - message[:, 0]
            )
        conditionals = _sigmoid(
            inside_log_odds[:, None] + edge_scores[:, :, 1] - edge_scores[:, :, 0]
        )
        marginals = _sigmoid(inside_log_odds)
        for level in node_levels:
            parent_probs = marginals[nodes.parent[level]]
            marginals[level] = (1 - parent_probs) * conditionals[
                level, 0
            ] + parent_probs * conditionals[level, 1]
        return marginals, conditionals

    def _expected_counts(
        self, nodes: Nodes, node_levels: list[np.ndarray], evidence: np.ndarray | int
    ) -> np.ndarray:
        marginals, conditionals = self._beliefs(nodes, node_levels, evidence)
        parent_probs = marginals[nodes.parent]
        joint_probs = np.stack([1 - parent_probs, parent_probs], axis=1)[
            :, :, None
        ] * np.stack([1 - conditionals, conditionals], axis=2)
        kind_mask = (nodes.kind == np.arange(len(self.coupling))[:, None]) & (
            nodes.depth > 0
        )
        return np.concatenate(
            [
                marginals @ nodes.features,
                (kind_mask @ joint_probs.reshape(-1, 4)).ravel(),
            ]
        )

    def gradient(self, nodes: Nodes, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient. Labels are 1 for state 1, -1 for state 0, and 0 to marginalize a node."""
        node_levels = levels(nodes.depth)
        return self._expected_counts(
            nodes, node_levels, _SATURATED_LOG_ODDS * labels
        ) - self._expected_counts(nodes, node_levels, 0)

    def _moved(self, delta: np.ndarray) -> TreeModel:
        weights_delta, coupling_delta = np.split(delta, [len(self.weights)])
        return TreeModel(
            self.weights + weights_delta,
            self.coupling + coupling_delta.reshape(self.coupling.shape),
        )

    def fit(
        self,
        nodes: Nodes,
        labels: np.ndarray,
        steps: int = 120,
        learning_rate: float = 0.1,
        prior_precision: float = 1,
    ) -> TreeModel:
        """Maximize the likelihood with Adam, under a Gaussian prior centered on this model's parameters."""
        delta, first_moment, second_moment = np.zeros(
            (3, self.weights.size + self.coupling.size)
        )
        for step in range(1, steps + 1):
            gradient = (
                self._moved(delta).gradient(nodes, labels) - prior_precision * delta
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            delta = delta + learning_rate * first_moment / (1 - 0.9**step) / (
                np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            )
        return self._moved(delta)
