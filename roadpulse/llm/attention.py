"""A small causal self-attention language model with backpropagation, in NumPy.

The model has one attention layer with a learned relative position bias, one feed-forward layer,
and a two-level hierarchical softmax (Goodman, 2001) that predicts the next token's frequency
class, then the token within that class.

Text is split into blocks of ``context`` tokens. A window is a block plus the preceding one, so
windows overlap by half, and only the second block is predicted. A band mask lets each position
attend to itself and the previous ``context`` tokens, regardless of its offset in the window.

Logits and scores use base-2 logarithms because ``exp2`` is the cheapest exponential to compute.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from roadpulse.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

# Sparse gradient: the indices of the weight rows used by a batch, and their gradient.
Gradient = tuple[slice | np.ndarray, np.ndarray]

_ALL = slice(None)
_DENSE_LAYERS = ("query", "value", "up", "down")
_MAX_EXP_SUM = 2.0**40
_ONES = np.ones(1 << 16, np.float32)
# Chunk sizes that keep the working set in the CPU cache. They do not affect results.
_LOGITS_PER_CHUNK = 60_000
_BLOCKS_PER_CHUNK = 64
_UNSEEN_PSEUDOCOUNT = 0.05
_UNSEEN_PER_CLASS = 1 << 14


@dataclass(frozen=True)
class TransformerConfig:
    context: int = 16
    width: int = 16
    hidden: int = 32
    classes: int = 28


class Transformer:
    """Language model initialised from per-token training ``counts``. The last id is BOS and EOS."""

    def __init__(
        self,
        counts: np.ndarray,
        config: TransformerConfig = TransformerConfig(),
        seed: int = 0,
    ):
        self.shape = config
        # Distance from each query back to each key in a window. Masked pairs get context + 1.
        lags = (
            config.context
            + np.arange(config.context)[:, None]
            - np.arange(2 * config.context)
        )
        self.distances = np.where(
            (lags < 0) | (lags > config.context), config.context + 1, lags
        )
        by_count = np.argsort(-counts, kind="stable")
        # Index tokens by frequency rank internally so that each class is a contiguous row range.
        self.ranks = np.argsort(by_count).astype(np.min_scalar_type(len(counts)))
        smoothed = counts[by_count] + _UNSEEN_PSEUDOCOUNT
        # Binning by sqrt(count) minimises the expected class size. Unseen ids get separate classes.
        sqrt_counts = np.sqrt(counts[by_count])
        is_start = run_start_mask(
            (np.cumsum(sqrt_counts) - sqrt_counts)
            * config.classes
            // (sqrt_counts.sum() + 1)
        )
        is_start |= run_start_mask(
            np.where(
                sqrt_counts == 0, np.arange(len(sqrt_counts)) // _UNSEEN_PER_CLASS, -1
            )
        )
        self.class_of = (np.cumsum(is_start) - 1).astype(
            np.min_scalar_type(is_start.sum())
        )
        self.borders = np.append(np.flatnonzero(is_start), len(counts))

        normal = np.random.default_rng(seed).normal
        width = config.width
        hidden = config.hidden
        class_counts = np.add.reduceat(smoothed, self.borders[:-1])
        weights = {
            "embedding": normal(0, 0.2, (len(counts), width)),
            "query": normal(0, 0.5 / width, (width, width)),
            "distance": -np.log1p(np.arange(config.context + 1.0)),
            "value": normal(0, width**-0.5, (width, width)),
            "up": normal(0, width**-0.5, (width, hidden)),
            "down": normal(0, hidden**-0.5, (hidden, width)),
            "classes": np.zeros((len(class_counts), width)),
            "tokens": np.zeros((len(counts), width)),
        }
        # The final state's last unit is a constant 1 (bias), so training starts as a unigram model.
        weights["classes"][:, -1] = np.log2(class_counts / class_counts.sum())
        weights["tokens"][:, -1] = np.log2(smoothed / class_counts[self.class_of])
        self.weights = {
            name: weight.astype(np.float32) for name, weight in weights.items()
        }

    def lay_out(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts as one padded stream, and the positions that predict a token or EOS."""
        block_size = self.shape.context
        lengths = np.diff(offsets)
        starts = lengths_to_offsets((lengths // block_size + 2) * block_size)
        stream = np.full(starts[-1] + 1, self.ranks[-1])
        stream[concat_ranges(starts[:-1] + block_size + 1, lengths)] = self.ranks[ids]
        return stream, concat_ranges(starts[:-1] + block_size, lengths + 1)

    def batches(
        self, stream: np.ndarray, positions: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield stream slices with one leading context block, and their relative positions."""
        block_size = self.shape.context
        step = max(size // block_size, 1) * block_size
        starts = np.arange(block_size, len(stream) + step, step)
        bounds = np.searchsorted(positions, starts)
        for start, first, last in zip(starts, bounds, bounds[1:]):
            if first < last:
                yield stream[start - block_size : start + step + 1], positions[
                    first:last
                ] - start

    def evaluate(
        self, stream: np.ndarray, positions: np.ndarray, learn: bool = False
    ) -> tuple[np.ndarray, dict[str, Gradient]]:
        """Return the next-token log2 probability at each position of a batch.

        If ``learn`` is set, also compute the gradients of the total negative log2 likelihood.
        """
        block_size = self.shape.context
        chunk_size = _BLOCKS_PER_CHUNK * self.shape.context
        states = np.empty(
            (len(stream) - block_size - 1, self.shape.width), self.weights["up"].dtype
        )
        layers = _TransformerBlock(self, len(states))
        starts = range(0, len(states), chunk_size)
        caches = []
        for start in starts:
            cache = layers.forward(
                stream[:-1][start : start + block_size + chunk_size],
                states[start : start + chunk_size],
            )
            if learn:
                caches.append(cache)

        targets = stream[block_size + 1 :].take(positions)
        classes = self.class_of.take(targets)
        order = np.argsort(classes, kind="stable")
        positions = positions.take(order)
        scores = np.empty(len(order), states.dtype)
        softmax = _HierarchicalSoftmax(
            self, states.take(positions, axis=0), np.bincount(classes), learn
        )
        scores[order] = softmax.scores(targets.take(order))
        if not learn:
            return scores, {}

        # Padding positions map to the trailing zero row of the state gradients.
        grad_index = np.full(len(states), len(positions))
        grad_index[positions] = np.arange(len(positions))
        grad_embeddings = np.zeros((len(stream) - 1, self.shape.width), states.dtype)
        for start in reversed(starts):
            grad_states = softmax.state_gradients.take(
                grad_index[start : start + chunk_size], axis=0
            )
            layers.backward(
                caches.pop(),
                grad_states,
                grad_embeddings[start : start + block_size + chunk_size],
            )
        sparse_grads = {"embedding": _sums_by_token(grad_embeddings, stream[:-1])}
        return scores, layers.gradients() | softmax.gradients | sparse_grads


class _TransformerBlock:
    """Masked attention and feed-forward layers, vectorised over all windows in a chunk."""

    def __init__(self, model: Transformer, num_positions: int):
        self._weights = model.weights
        self._distances = model.distances
        self._block = model.shape.context
        self._blocked = (-1, self._block, model.shape.width)
        self._sums = {
            name: np.zeros_like(self._weights[name]) for name in _DENSE_LAYERS
        }
        self._turned = {name: self._weights[name].T.copy() for name in _DENSE_LAYERS}
        band = np.pad(np.exp2(self._weights["distance"]), (0, 1))[model.distances]
        # NumPy is much faster with full-size operands than with broadcasting.
        self._band = np.tile(
            band, (min(_BLOCKS_PER_CHUNK, num_positions // self._block), 1)
        )
        self._zeros = np.zeros((len(self._band), model.shape.hidden), band.dtype)
        self._of_band = np.zeros(band.size)

    def forward(self, tokens: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, ...]:
        """Write ``states`` for all but the first block and return activations for ``backward``."""
        weights, block_size = self._weights, self._block
        embeddings = weights["embedding"].take(tokens, axis=0)
        inputs = embeddings[block_size:]
        # Values and keys are the same windows, each in the fastest memory layout for its matmul.
        values = _sliding_windows(embeddings, block_size)
        keys = _sliding_windows(np.asfortranarray(embeddings), block_size).mT
        queries = (inputs @ weights["query"]).reshape(self._blocked)
        attention = queries @ keys
        scales = _exponentiate_in_place(
            attention.reshape(len(inputs), -1), self._band[: len(inputs)]
        )
        scale = scales.repeat(inputs.shape[1]).reshape(inputs.shape)
        context = (attention @ values).reshape(inputs.shape)
        context *= scale
        attn_output = context @ weights["value"]
        attn_output += inputs
        hidden = attn_output @ weights["up"]
        np.maximum(hidden, self._zeros[: len(hidden)], out=hidden)
        np.matmul(hidden, weights["down"], out=states)
        states += attn_output
        states[:, -1] = 1
        return (
            inputs,
            values,
            keys,
            queries,
            attention,
            scale,
            context,
            attn_output,
            hidden,
        )

    def backward(
        self, cache: tuple, grad_states: np.ndarray, grad_embeddings: np.ndarray
    ) -> None:
        """Backpropagate a chunk's state gradients, accumulating into ``grad_embeddings``."""
        (
            inputs,
            values,
            keys,
            queries,
            attention,
            scale,
            context,
            attn_output,
            hidden,
        ) = cache
        weights_t = self._turned
        weight_grads = self._sums
        block_size = self._block
        grad_states[:, -1] = 0
        weight_grads["down"] += hidden.T @ grad_states
        grad_hidden = grad_states @ weights_t["down"]
        grad_hidden *= hidden > 0
        weight_grads["up"] += attn_output.T @ grad_hidden
        grad_states += grad_hidden @ weights_t["up"]
        weight_grads["value"] += context.T @ grad_states
        grad_context = grad_states @ weights_t["value"]
        grad_context *= scale
        grad_windows = attention.mT @ grad_context.reshape(self._blocked)

        grad_context *= math.log(2)
        context *= grad_context
        grad_logits = grad_context.reshape(self._blocked) @ keys
        grad_logits -= _row_sums(context).reshape(-1, block_size, 1)
        grad_logits *= attention
        self._of_band += _row_sums(grad_logits.reshape(len(grad_logits), -1).T)
        grad_windows += grad_logits.mT @ queries
        grad_queries = (grad_logits @ values).reshape(inputs.shape)
        weight_grads["query"] += inputs.T @ grad_queries
        grad_states += grad_queries @ weights_t["query"]
        grad_embeddings[block_size:] += grad_states
        grad_blocks = grad_embeddings.reshape(self._blocked)
        grad_blocks[:-1] += grad_windows[:, :block_size]
        grad_blocks[1:] += grad_windows[:, block_size:]

    def gradients(self) -> dict[str, Gradient]:
        grad_distance = np.bincount(self._distances.ravel(), self._of_band)[:-1]
        weight_grads = self._sums | {"distance": grad_distance}
        return {name: (_ALL, gradient) for name, gradient in weight_grads.items()}


class _HierarchicalSoftmax:
    """Two-level softmax over states sorted by target class, with ``class_counts`` per class."""

    def __init__(
        self,
        model: Transformer,
        states: np.ndarray,
        class_counts: np.ndarray,
        learn: bool,
    ):
        self._model = model
        self._states = states
        self._members = class_counts
        self._learn = learn
        if learn:
            # Classes are rank ranges, so a batch only uses rows up to the end of its highest class.
            active_rows = {
                "classes": _ALL,
                "tokens": slice(model.borders[len(class_counts)]),
            }
            self.state_gradients = np.zeros(
                (len(states) + 1, states.shape[1]), states.dtype
            )
            self.gradients = {
                name: (rows, np.zeros_like(model.weights[name][rows]))
                for name, rows in active_rows.items()
            }

    def scores(self, targets: np.ndarray) -> np.ndarray:
        """Return target log2 probabilities. Class and in-class token logits share one matmul."""
        class_weights = self._model.weights["classes"]
        token_weights = self._model.weights["tokens"]
        probs = np.empty((2, len(targets)), token_weights.dtype)
        for class_id, (first, last) in enumerate(
            pairwise(lengths_to_offsets(self._members).tolist())
        ):
            low, high = self._model.borders[class_id : class_id + 2].tolist()
            step = max(1, _LOGITS_PER_CHUNK // (len(class_weights) + high - low))
            for start in range(first, last, step):
                chunk = slice(start, min(start + step, last))
                weights = np.concatenate([class_weights, token_weights[low:high]])
                target_rows = targets[chunk].astype(np.int64) + (
                    len(class_weights) - low
                )
                grad_logits = self._choose(
                    weights, chunk, class_id, target_rows, probs[:, chunk]
                )
                if self._learn:
                    np.matmul(grad_logits.T, weights, out=self.state_gradients[chunk])
                    gradient = grad_logits @ self._states[chunk]
                    self.gradients["classes"][1][:] += gradient[: len(class_weights)]
                    self.gradients["tokens"][1][low:high] += gradient[
                        len(class_weights) :
                    ]
        return np.log2(np.maximum(probs, np.finfo(np.float32).tiny)).sum(axis=0)

    def _choose(
        self,
        weights: np.ndarray,
        chunk: slice,
        class_id: int,
        target_rows: np.ndarray,
        probs: np.ndarray,
    ) -> np.ndarray:
        """Write the target class and token ``probs``. Return the logit gradients when training."""
        logits = weights @ self._states[chunk].T.copy()
        num_classes = len(self._model.borders) - 1
        levels = logits[:num_classes], logits[num_classes:]
        scales = [_exponentiate_in_place(level.T) for level in levels]
        flat_indices = target_rows * len(target_rows) + np.arange(len(target_rows))
        np.multiply(logits[class_id], scales[0], out=probs[0])
        np.multiply(logits.take(flat_indices), scales[1], out=probs[1])
        if self._learn:
            for level, scale in zip(levels, scales):
                level *= scale
            logits[class_id] -= 1
            logits.ravel()[flat_indices] = probs[1] - 1
        return logits


class SparseRMSProp:
    """RMSProp optimiser that updates only the rows used by a batch."""

    _MEMORY = 0.98
    _FLOOR = 2e-6

    def __init__(self, model: Transformer):
        self._weights = model.weights
        self._squares = {
            name: np.ones_like(weight) for name, weight in model.weights.items()
        }

    def step(self, gradients: dict[str, Gradient], rate: float) -> None:
        for name, (rows, gradient) in gradients.items():
            mean_square = (
                self._MEMORY * self._squares[name][rows]
                + (1 - self._MEMORY) * gradient**2
            )
            mean_square += self._FLOOR
            self._squares[name][rows] = mean_square
            self._weights[name][rows] -= rate * np.clip(
                gradient / np.sqrt(mean_square), -2, 2
            )


def _sliding_windows(rows: np.ndarray, block_size: int) -> np.ndarray:
    """Return a zero-copy view of every pair of adjacent row blocks."""
    shape = (len(rows) // block_size - 1, 2 * block_size, rows.shape[1])
    strides = (block_size * rows.strides[0], *rows.strides)
    return np.ndarray(shape, rows.dtype, rows.ravel("K"), strides=strides)


def _exponentiate_in_place(
    logits: np.ndarray, factors: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``exp2(logits) * factors`` in place and return the reciprocal of each row sum.

    Skips the usual max subtraction. Values are clipped only if a row sum is outside the safe range.
    """
    np.exp2(logits, out=logits)
    if factors is not None:
        logits *= factors
    totals = _row_sums(logits)
    scales = np.reciprocal(totals)
    if totals.dot(totals) + scales.dot(scales) < _MAX_EXP_SUM**2:
        return scales
    np.fmin(np.fmax(logits, _MAX_EXP_SUM**-2), _MAX_EXP_SUM, out=logits)
    if factors is not None:
        logits *= factors > 0
    return np.reciprocal(_row_sums(logits))


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row with a matmul, which is several times faster than ``sum`` for short rows."""
    return matrix @ _ONES[: matrix.shape[1]]


def _sums_by_token(rows: np.ndarray, tokens: np.ndarray) -> Gradient:
    order = np.argsort(tokens, kind="stable")
    sorted_tokens = tokens.take(order)
    run_starts = np.flatnonzero(run_start_mask(sorted_tokens))
    return sorted_tokens[run_starts], np.add.reduceat(
        rows.take(order, axis=0), run_starts
    )
