"""Neural network models: a feed-forward network over hourly features and a self-attention network over sequences."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np

from zonewatt.models.epochs import Network
from zonewatt.models.layers import (
    ForwardPass,
    LayerOutput,
    apply_layers,
    init_dense_weights,
    relu,
)
from zonewatt.models.shards import Arrays


@dataclass(frozen=True)
class FeedForward(Network):
    """Multilayer perceptron with ReLU and dropout. All quantile heads share the hidden layers."""

    hidden: tuple[int, ...] = (64, 128, 64)

    supports_levels = True

    def initial_weights(
        self, rng: np.random.Generator, input_count: int, output_count: int
    ) -> Arrays:
        weights: Arrays = {}
        for index, shape in enumerate(
            pairwise([input_count, *self.hidden, output_count])
        ):
            weights |= init_dense_weights(rng, f"layer{index}", *shape)
        return weights

    def forward(self, net: ForwardPass, inputs: np.ndarray) -> LayerOutput:
        *hidden, heads = (
            partial(net.dense, f"layer{index}") for index in range(len(self.hidden) + 1)
        )
        return apply_layers(
            inputs,
            [
                *(layer for dense in hidden for layer in (dense, relu, net.dropout)),
                heads,
            ],
        )


def positional_encoding(length: int, width: int) -> np.ndarray:
    """Return sinusoidal positional encodings (Vaswani et al., 2017): sines in even columns, cosines in odd ones."""
    dims = np.arange(width)
    angles = np.outer(np.arange(length), 10_000.0 ** -((dims - dims % 2) / width))
    return np.where(dims % 2, np.cos(angles), np.sin(angles))


@dataclass(frozen=True)
class Attention(Network):
    """A single post-norm Transformer encoder layer over the features of the preceding ``window`` rows.

    Only the last time step's output is used, so outputs for the other steps are not computed.
    """

    window: int = 24
    width: int = 64
    heads: int = 1
    feed_forward: int = 256

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.window < 1 or self.heads < 1 or self.width % self.heads:
            raise ValueError(
                "the window must be positive, and the width a multiple of the number of heads"
            )

    def initial_weights(
        self, rng: np.random.Generator, input_count: int, output_count: int
    ) -> Arrays:
        width = self.width
        head_width = self.width // self.heads
        bound = (1.5 / self.width) ** 0.5
        weights = {
            **init_dense_weights(rng, "embed", input_count // self.window, width),
            **init_dense_weights(rng, "query", width, width),
            "key": rng.uniform(-bound, bound, (self.heads, head_width, width)),
            "value": rng.uniform(-bound, bound, (self.heads, width, head_width)),
            **init_dense_weights(rng, "merge", width, width),
            **init_dense_weights(rng, "widen", width, self.feed_forward),
            **init_dense_weights(rng, "narrow", self.feed_forward, width),
            **init_dense_weights(rng, "head", width, output_count),
        }
        for norm in ("attention_norm", "feed_forward_norm"):
            weights |= {norm: np.ones(width), f"{norm}_bias": np.zeros(width)}
        return weights

    def forward(self, net: ForwardPass, inputs: np.ndarray) -> LayerOutput:
        def feed_forward(x: np.ndarray) -> LayerOutput:
            layers = [
                partial(net.dense, "widen"),
                relu,
                net.dropout,
                partial(net.dense, "narrow"),
                net.dropout,
            ]
            residual, backward = apply_layers(x, layers)
            return x + residual, lambda gradient: gradient + backward(gradient)

        attend = partial(
            net.attend_from_last,
            positional_encoding(self.window, self.width).astype(inputs.dtype),
        )
        first_norm, second_norm = (
            partial(net.layer_norm, name)
            for name in ("attention_norm", "feed_forward_norm")
        )
        sequences = inputs.reshape(len(inputs), self.window, -1)
        return apply_layers(
            sequences,
            [attend, first_norm, feed_forward, second_norm, partial(net.dense, "head")],
        )
