"""The few network layers that tasks need. Each returns its output, and a function that back-propagates."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np

# Takes the gradient of a layer's output and gives that of its input; a first layer may give none.
Backward = Callable[[np.ndarray], np.ndarray | None]
LayerOutput = tuple[np.ndarray, Backward]


def init_dense_weights(
    rng: np.random.Generator, name: str, fan_in: int, fan_out: int
) -> dict[str, np.ndarray]:
    bound = fan_in**-0.5
    return {
        name: rng.uniform(-bound, bound, (fan_in, fan_out)),
        f"{name}_bias": rng.uniform(-bound, bound, fan_out),
    }


def apply_layers(
    x: np.ndarray, layers: Sequence[Callable[[np.ndarray], LayerOutput]]
) -> LayerOutput:
    """Apply ``layers`` one after the other."""
    backwards = []
    for layer in layers:
        x, backward = layer(x)
        backwards.append(backward)

    def through_all(gradient: np.ndarray) -> np.ndarray:
        for backward in reversed(backwards):
            gradient = backward(gradient)
        return gradient

    return x, through_all


def relu(x: np.ndarray) -> LayerOutput:
    return np.maximum(x, 0), lambda gradient: gradient * (x > 0)


def softmax(x: np.ndarray) -> LayerOutput:
    shares = np.exp(x - x.max(axis=-1, keepdims=True))
    shares /= shares.sum(axis=-1, keepdims=True)
    return shares, lambda gradient: shares * (
        gradient - (gradient * shares).sum(axis=-1, keepdims=True)
    )


class ForwardPass:
    """One batch's trip through a network. Without ``rng`` it is for prediction, and nothing is dropped."""

    def __init__(
        self,
        weights: dict[str, np.ndarray],
        dropout: float = 0.0,
        rng: np.random.Generator | None = None,
    ):
        self.weights = weights
        self.gradients: dict[str, np.ndarray] = {}
        self._dropout, self._rng = dropout, rng

    def dense(self, name: str, x: np.ndarray) -> LayerOutput:
        def backward(gradient: np.ndarray) -> np.ndarray:
            self.gradients[name], self.gradients[f"{name}_bias"] = (
                x.T @ gradient,
                gradient.sum(axis=0),
            )
            return gradient @ self.weights[name].T

        result = x @ self.weights[name]
        result += self.weights[f"{name}_bias"]
        return result, backward

    def dropout(self, x: np.ndarray) -> LayerOutput:
        if self._rng is None or not self._dropout:
            return x, lambda gradient: gradient
        # Sixteen random bits per unit are plenty, and come four to a draw.
        draws = (
            self._rng.bit_generator.random_raw(x.size // 4 + 1)
            .view(np.uint16)[: x.size]
            .reshape(x.shape)
        )
        kept = (draws >= int(self._dropout * 2**16)).astype(x.dtype)
        kept *= 1 / (1 - self._dropout)
        return x * kept, lambda gradient: gradient * kept

    def layer_norm(self, name: str, x: np.ndarray) -> LayerOutput:
        spread = np.sqrt(x.var(axis=1, keepdims=True) + 1e-5)
        unit = (x - x.mean(axis=1, keepdims=True)) / spread

        def backward(gradient: np.ndarray) -> np.ndarray:
            self.gradients[name], self.gradients[f"{name}_bias"] = (
                gradient * unit
            ).sum(axis=0), gradient.sum(axis=0)
            gradient = gradient * self.weights[name]
            along_unit = unit * (gradient * unit).mean(axis=1, keepdims=True)
            return (
                gradient - gradient.mean(axis=1, keepdims=True) - along_unit
            ) / spread

        return unit * self.weights[name] + self.weights[f"{name}_bias"], backward

    def per_head(self, name: str, x: np.ndarray) -> LayerOutput:
        """Multiply [row, head, i] by a weight [head, i, j]."""
        weight = self.weights[name]

        def backward(gradient: np.ndarray) -> np.ndarray:
            self.gradients[name] = x.transpose(1, 2, 0) @ gradient.swapaxes(0, 1)
            return (gradient.swapaxes(0, 1) @ weight.mT).swapaxes(0, 1)

        return (x.swapaxes(0, 1) @ weight).swapaxes(0, 1), backward

    def attend_from_last(self, codes: np.ndarray, sequences: np.ndarray) -> LayerOutput:
        """Embed [row, step, feature], add the position ``codes``, and give the last step plus its self-attention.

        There is one query per head, and embedding is linear. So it is cheaper to carry the query back to the raw
        features, and the mixed features forward, than to embed and project every step. Key and value biases are
        left out: the softmax cancels the one, and the bias of the merge absorbs the other.
        """
        embed = self.weights["embed"]
        offsets = codes + self.weights["embed_bias"]
        heads, head_width, width = self.weights["key"].shape

        def dot_with_steps(vectors: np.ndarray) -> np.ndarray:
            return np.tensordot(vectors, embed.T, 1) @ sequences.mT + np.tensordot(
                vectors, offsets.T, 1
            )

        def sum_of_steps(shares: np.ndarray) -> np.ndarray:
            return np.tensordot(shares @ sequences, embed, 1) + np.tensordot(
                shares, offsets, 1
            )

        last = sequences[:, -1] @ embed + offsets[-1]
        query, query_back = self.dense("query", last)
        probe, probe_back = self.per_head(
            "key", query.reshape(-1, heads, head_width) * head_width**-0.5
        )
        shares, shares_back = apply_layers(
            dot_with_steps(probe), [softmax, self.dropout]
        )
        values, values_back = self.per_head("value", sum_of_steps(shares))
        change, change_back = apply_layers(
            values.reshape(-1, width), [partial(self.dense, "merge"), self.dropout]
        )

        def backward(gradient: np.ndarray) -> None:
            of_mix = values_back(change_back(gradient).reshape(values.shape))
            of_scores = shares_back(dot_with_steps(of_mix))
            of_query = (
                probe_back(sum_of_steps(of_scores)).reshape(-1, width)
                * head_width**-0.5
            )
            of_last = gradient + query_back(of_query)
            by_step = np.hstack([shares, of_scores])
            by_width = np.hstack([of_mix, probe]).reshape(-1, width)
            by_feature = (by_step @ sequences).reshape(len(by_width), -1)
            self.gradients["embed"] = (
                by_feature.T @ by_width + sequences[:, -1].T @ of_last
            )
            self.gradients["embed_bias"] = by_step.sum(
                axis=2
            ).ravel() @ by_width + of_last.sum(axis=0)

        return last + change, backward
