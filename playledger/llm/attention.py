"""NumPy implementation of a small causal self-attention network over batches of context windows.

One attention head with a residual connection takes token and position embeddings and predicts the
*class* of the next token (Goodman, "Classes for Fast Maximum Entropy Training", 2001). With one
head, the query and key projections can be fused into a single matrix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_LOGIT = 30.0


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. The defaults train at about two million tokens per second per core."""

    window: int = 16
    width: int = 8
    classes: int = 32
    embeddings: int = 4096


class Weights(NamedTuple):
    """Named views into a flat parameter vector."""

    embedding: np.ndarray
    position: np.ndarray
    query: np.ndarray
    value: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class ContextWindows(NamedTuple):
    """Context windows over a flat token array, each with its document's index and end offset."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def over(
        cls, doc_offsets: np.ndarray, size: int, overlap: int
    ) -> dict[int, ContextWindows]:
        """Build sliding windows that score each token once, keyed by context-only token count.

        A document's first window has no context-only tokens; later ones overlap by `overlap` tokens.
        """
        stride = size - overlap
        window_counts = np.maximum(1, -(-(np.diff(doc_offsets) - overlap) // stride))
        doc_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        window_idx = np.arange(len(doc_idx)) - np.repeat(
            np.cumsum(window_counts) - window_counts, window_counts
        )
        windows = cls(
            doc_idx,
            doc_offsets[doc_idx] + window_idx * stride,
            doc_offsets[doc_idx + 1],
        )
        if not overlap:
            return {0: windows}
        return {0: windows.pick(window_idx == 0), overlap: windows.pick(window_idx > 0)}

    def pick(self, index: np.ndarray | slice) -> ContextWindows:
        """Select or reorder windows by `index`."""
        return ContextWindows(*(field[index] for field in self))

    def batches(self, size: int) -> Iterator[ContextWindows]:
        """Iterate over the windows in batches of `size`."""
        return (
            self.pick(slice(offset, offset + size))
            for offset in range(0, len(self.text), size)
        )

    def tokens(self, ids: np.ndarray, size: int) -> np.ndarray:
        """Return each window's tokens, prefixed with the preceding token. Indices wrap around."""
        return ids.take(self.start[:, None] + np.arange(-1, size), mode="wrap")

    def inside(self, size: int) -> np.ndarray:
        """Return a mask of the positions in each window that fall within its document."""
        return np.arange(size) < (self.end - self.start)[:, None]


class AttentionNetwork:
    """Forward and backward passes of the network. Inputs and targets have one row per window."""

    def __init__(self, config: NetworkConfig, parameters: np.ndarray):
        self.shape = config
        self.parameters = np.array(parameters, np.float32)
        self._weights = _unflatten_weights(config, self.parameters)
        self._gradient = np.zeros_like(self.parameters)
        self._slopes = _unflatten_weights(config, self._gradient)
        self._causal = np.tri(config.window, dtype=np.float32)
        self._embedding_cells = np.arange(self._weights.embedding.size).reshape(
            -1, config.width
        )

    def log10_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each position's target class given the inputs up to it.

        If there are fewer targets than inputs, the leading positions are used only as context.
        """
        *_, exp_logits = self._forward(
            inputs, context=inputs.shape[1] - targets.shape[1]
        )
        return np.log10(
            exp_logits.take(_flat_target_indices(targets)) / _column_sums(exp_logits)
        ).reshape(targets.shape)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the mean cross-entropy gradient over `loss_mask`. The next call overwrites it."""
        weights = self._weights
        grads = self._slopes
        width = self.shape.width
        states, queries, attention, attn_output, hidden, d_logits = self._forward(
            inputs
        )

        loss_weights = loss_mask.ravel() / np.float32(np.count_nonzero(loss_mask))
        d_logits *= loss_weights / _column_sums(d_logits)
        np.subtract.at(d_logits.ravel(), _flat_target_indices(targets), loss_weights)
        grads.output[:] = d_logits @ hidden
        grads.bias[:, 0] = _column_sums(d_logits.T)

        d_hidden = d_logits.T @ weights.output
        grads.value[:] = attn_output.T @ d_hidden
        d_attn_output = (d_hidden @ weights.value.T).reshape(states.shape)
        d_scores = d_attn_output @ states.mT
        d_scores *= attention
        d_scores -= attention * _row_sums(d_scores)
        d_queries = (d_scores @ states).reshape(-1, width)
        grads.query[:] = states.reshape(-1, width).T @ d_queries

        d_states = (d_hidden + d_queries @ weights.query.T).reshape(states.shape)
        d_states += attention.mT @ d_attn_output
        d_states += d_scores.mT @ queries
        grads.position[:] = d_states.sum(axis=0)
        embedding_indices = self._embedding_cells.take(inputs, axis=0)
        grads.embedding.fill(0)
        np.add.at(grads.embedding.ravel(), embedding_indices.ravel(), d_states.ravel())
        return self._gradient

    def _forward(self, inputs: np.ndarray, context: int = 0) -> tuple[np.ndarray, ...]:
        weights, width = self._weights, self.shape.width
        states = weights.embedding.take(inputs, axis=0)
        states += weights.position
        query_states = states[:, context:].reshape(-1, width)
        queries = (query_states @ weights.query).reshape(len(states), -1, width)
        attention = exponential(queries @ states.mT)
        attention *= self._causal[context:]
        attention *= 1 / _row_sums(attention)
        attn_output = (attention @ states).reshape(-1, width)
        hidden = attn_output @ weights.value
        hidden += query_states
        logits = weights.output @ hidden.T
        logits += weights.bias
        return states, queries, attention, attn_output, hidden, exponential(logits)


def init_parameters(
    config: NetworkConfig, class_priors: np.ndarray, seed: int
) -> np.ndarray:
    """Initialize random parameters whose predictions approximately match the class priors."""
    size = sum(map(math.prod, _parameter_shapes(config)))
    parameters = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
    _unflatten_weights(config, parameters).bias[:, 0] = np.log(
        np.maximum(class_priors, 1e-12)
    )
    return parameters


def exponential(logits: np.ndarray) -> np.ndarray:
    """Approximate `exp` to within 6% at a fifth of the cost, overwriting `logits` (Schraudolph, 1999).

    The scaled argument is written into the exponent bits of a float. The results are positive and
    are always normalized by their sum, so the model's probabilities still sum to one.
    """
    np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
    logits *= 2**23 / math.log(2)
    logits += 127 * 2**23
    return logits.astype(np.int32).view(np.float32)


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    """Return the index of each position's target in a flattened (classes, positions) array."""
    return targets.ravel() * targets.size + np.arange(targets.size)


def _row_sums(scores: np.ndarray) -> np.ndarray:
    # For short rows, multiplying by a vector of ones is much faster than NumPy's sum.
    num_windows, num_rows, size = scores.shape
    return (scores.reshape(-1, size) @ np.ones(size, np.float32)).reshape(
        num_windows, num_rows, 1
    )


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    return np.ones(len(matrix), np.float32) @ matrix


def _parameter_shapes(config: NetworkConfig) -> list[tuple[int, int]]:
    row_counts = (
        config.embeddings,
        config.window,
        config.width,
        config.width,
        config.classes,
    )
    return [*((count, config.width) for count in row_counts), (config.classes, 1)]


def _unflatten_weights(config: NetworkConfig, flat_params: np.ndarray) -> Weights:
    shapes = _parameter_shapes(config)
    parts = np.split(
        flat_params, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
    )
    return Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))
