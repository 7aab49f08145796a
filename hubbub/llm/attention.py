"""A single-block causal self-attention network in NumPy, with backpropagation and an Adam optimizer.

Token embeddings feed one masked attention head with a learned relative position bias, then a
feed-forward layer, both with residual connections. The output layer is a hierarchical softmax. With a
single head, the key projection is absorbed into the query projection, and the value projection can be
applied after the weighted average.
All weights are stored in one flat vector, so Spark can average them without knowing their layout.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace as Arrays

import numpy as np

from hubbub.llm.arrays import counts_to_offsets, expand
from hubbub.llm.softmax_tree import BRANCHING_FACTOR, SoftmaxTree

# Used both for left padding and as the end-of-sequence symbol.
BOUNDARY_SYMBOL = 0

# Logits are clipped to this magnitude, so softmax is stable without subtracting the maximum.
_LOGIT_LIMIT = 30.0
_MANTISSA_BITS, _EXPONENT_BIAS = 23, 127
# Index of the final-state feature that is fixed at 1, so its weights act as the softmax biases.
_CONSTANT = 0
_WINDOWS_IN_CACHE = 128


@dataclass(frozen=True)
class ModelConfig:
    """Model sizes. A window predicts the last ``stride`` of ``context`` tokens; the rest overlap the previous one."""

    width: int = 16
    hidden: int = 32
    context: int = 32
    stride: int = 24

    def __post_init__(self):
        if not 0 < self.stride <= self.context:
            raise ValueError(
                "the stride must be positive and no longer than the context"
            )
        if self.width % 2:
            raise ValueError("the width must be even")

    def windows(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into sliding windows that predict each symbol, including end-of-sequence, exactly once.

        Returns the windows (``context + 1`` symbols each), their loss mask, and each window's text index.
        """
        lengths = np.diff(offsets)
        left_pad = self.context - self.stride + 1
        window_counts = lengths // self.stride + 1
        padded_offsets = counts_to_offsets(window_counts * self.stride + left_pad)
        padded = np.full(padded_offsets[-1], BOUNDARY_SYMBOL, symbols.dtype)
        for dest, start, end in zip(
            (padded_offsets + left_pad).tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            padded[dest : dest + end - start] = symbols[start:end]
        text_idx, window_idx = expand(window_counts)
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.context + 1)
        loss_mask = (
            np.arange(self.stride)
            <= (lengths[text_idx] - window_idx * self.stride)[:, None]
        )
        return (
            windows[padded_offsets[text_idx] + window_idx * self.stride],
            loss_mask,
            text_idx,
        )


class AttentionNetwork:
    """Attention network over a vocabulary with the given training counts. Weights are passed in, not stored."""

    def __init__(self, config: ModelConfig, counts: np.ndarray):
        self.shape = config
        self._tree = SoftmaxTree(counts)
        width, hidden = config.width, config.hidden
        self._layout = {
            "embedding": (len(counts), width),
            "query": (width, width),
            "value": (width, width),
            "distance": (config.context,),
            "expand": (width, hidden),
            "contract": (hidden, width),
            "choice": (self._tree.nodes, width, BRANCHING_FACTOR),
        }
        self._offsets = counts_to_offsets(
            [math.prod(dims) for dims in self._layout.values()]
        ).tolist()
        # Relative distance (query position minus key position); negative for future tokens.
        self._distances = np.arange(config.context - config.stride, config.context)[
            :, None
        ] - np.arange(config.context)

    def initial_weights(self, seed: int = 0) -> np.ndarray:
        """Return initial weights that bias attention toward recent tokens and predict the unigram distribution."""
        weights = (
            np.random.default_rng(seed)
            .normal(0, self.shape.width**-0.5, self._offsets[-1])
            .astype(np.float32)
        )
        params = self._parts(weights)
        params.query *= 0.1
        params.distance[:] = -2 * np.log1p(np.abs(np.arange(self.shape.context) - 1))
        params.choice[:] = 0
        params.choice[:, _CONSTANT] = self._tree.frequency_logits
        return weights

    def log_probabilities(self, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probabilities of the last ``stride`` symbols in each window."""
        params = self._parts(weights)
        split_points = range(_WINDOWS_IN_CACHE, len(windows), _WINDOWS_IN_CACHE)
        state = np.concatenate(
            [
                self._encode(params, batch).state
                for batch in np.split(windows, split_points)
            ]
        )
        log_probs = np.zeros(len(state), state.dtype)
        indices = np.arange(len(state))
        for level in self._choose(params, state, windows):
            indices = indices.take(level.rows)
            np.add.at(
                log_probs,
                indices,
                np.log(level.odds.take(level.taken) / _row_sums(level.odds)),
            )
        return log_probs.reshape(len(windows), -1)

    def gradient(
        self, weights: np.ndarray, windows: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood of the predictions selected by ``loss_mask``."""
        gradient = np.zeros_like(weights)
        params = self._parts(weights)
        grads = self._parts(gradient)
        cache = self._encode(params, windows)
        d_state = self._choose_backward(
            params, grads, list(self._choose(params, cache.state, windows)), loss_mask
        )
        self._encode_backward(params, grads, cache, d_state, windows)
        return gradient

    def train(
        self,
        weights: np.ndarray,
        windows: np.ndarray,
        loss_mask: np.ndarray,
        batch_size: int,
        lr: float,
    ) -> np.ndarray:
        """Return the weights after one Adam epoch over shuffled windows, with the learning rate decaying to zero."""
        weights, moment1, moment2 = (
            weights.copy(),
            np.zeros_like(weights),
            np.zeros_like(weights),
        )
        order = np.random.default_rng(len(windows)).permutation(len(windows))
        for step, start in enumerate(range(0, len(order), batch_size), 1):
            batch_idx = order[start : start + batch_size]
            gradient = self.gradient(
                weights,
                windows.take(batch_idx, axis=0),
                loss_mask.take(batch_idx, axis=0),
            )
            _adam_step(
                weights,
                gradient,
                moment1,
                moment2,
                step,
                lr * min(step / 10, 1 - start / len(order)),
            )
        return weights

    def _parts(self, vector: np.ndarray) -> Arrays:
        segments = zip(self._layout.items(), self._offsets, self._offsets[1:])
        return Arrays(
            **{
                name: vector[start:end].reshape(dims)
                for (name, dims), start, end in segments
            }
        )

    def _encode(self, params: Arrays, windows: np.ndarray) -> Arrays:
        """Return the hidden ``state`` at each query position and the activations needed for backpropagation."""
        width = self.shape.width
        batch_shape = (len(windows), -1, self.shape.width)
        inputs = params.embedding.take(windows[:, :-1], axis=0)
        query_inputs = inputs[:, -self.shape.stride :].reshape(-1, width)
        queries = (query_inputs @ params.query).reshape(batch_shape)

        attention = _fast_exp(queries @ inputs.mT)
        attention *= np.exp(params.distance)[self._distances] * (self._distances >= 0)
        attention *= (1 / _row_sums(attention))[..., None]
        attended = (attention @ inputs).reshape(-1, width)

        ffn_input = attended @ params.value
        ffn_input += query_inputs
        ffn_hidden = ffn_input @ params.expand
        relu_mask = (ffn_hidden > 0).astype(ffn_hidden.dtype)
        ffn_hidden *= relu_mask
        state = ffn_hidden @ params.contract
        state += ffn_input
        state[:, _CONSTANT] = 1
        return Arrays(
            state=state,
            head=(inputs, query_inputs, queries, attention, attended),
            layer=(ffn_input, relu_mask, ffn_hidden),
        )

    def _encode_backward(
        self,
        params: Arrays,
        grads: Arrays,
        cache: Arrays,
        d_state: np.ndarray,
        windows: np.ndarray,
    ) -> None:
        ffn_input, relu_mask, ffn_hidden = cache.layer
        d_state[:, _CONSTANT] = 0
        grads.contract[:] = ffn_hidden.T @ d_state
        d_ffn_hidden = d_state @ params.contract.T
        d_ffn_hidden *= relu_mask
        grads.expand[:] = ffn_input.T @ d_ffn_hidden
        d_residual = d_ffn_hidden @ params.expand.T
        d_residual += d_state

        inputs, query_inputs, queries, attention, attended = cache.head
        grads.value[:] = attended.T @ d_residual
        d_attended = (d_residual @ params.value.T).reshape(queries.shape)
        d_scores = d_attended @ inputs.mT
        d_scores -= _row_sums(d_attended * attended.reshape(queries.shape))[..., None]
        d_scores *= attention
        grads.distance[:] = np.bincount(
            np.maximum(self._distances, 0).ravel(), d_scores.sum(axis=0).ravel()
        )
        d_queries = (d_scores @ inputs).reshape(query_inputs.shape)
        grads.query[:] = query_inputs.T @ d_queries
        d_residual += d_queries @ params.query.T

        d_inputs = attention.mT @ d_attended
        d_inputs += d_scores.mT @ queries
        d_inputs[:, -self.shape.stride :] += d_residual.reshape(queries.shape)
        _scatter_add_rows(
            grads.embedding,
            windows[:, :-1].ravel(),
            d_inputs.reshape(-1, self.shape.width),
        )

    def _choose(
        self, params: Arrays, states: np.ndarray, windows: np.ndarray
    ) -> Iterator[Arrays]:
        """Yield the unnormalized branch probabilities (``odds``) at each tree level on the path to each target."""
        for rows, branches, nodes in self._tree.choices(
            windows[:, -self.shape.stride :].ravel()
        ):
            states = states.take(rows, axis=0)
            logits = np.empty((len(states), BRANCHING_FACTOR), states.dtype)
            for node, node_rows in nodes:
                states[node_rows].dot(params.choice[node], logits[node_rows])
            target_idx = np.arange(0, logits.size, BRANCHING_FACTOR) + branches
            yield Arrays(
                odds=_fast_exp(logits),
                taken=target_idx,
                rows=rows,
                states=states,
                nodes=nodes,
            )

    def _choose_backward(
        self, params: Arrays, grads: Arrays, levels: list[Arrays], loss_mask: np.ndarray
    ) -> np.ndarray:
        loss_weights = loss_mask.ravel().astype(params.choice.dtype)
        d_states_by_level = []
        for level in levels:
            loss_weights = loss_weights.take(level.rows)
            d_logits = level.odds
            d_logits *= (loss_weights / _row_sums(d_logits))[:, None]
            d_logits.ravel()[level.taken] -= loss_weights
            # The extra last row is a zero sentinel for paths that reached a leaf at the previous level.
            d_states = np.zeros(
                (len(loss_weights) + 1, self.shape.width), loss_weights.dtype
            )
            for node, node_rows in level.nodes:
                level.states[node_rows].T.dot(d_logits[node_rows], grads.choice[node])
                d_logits[node_rows].dot(params.choice[node].T, d_states[node_rows])
            d_states_by_level.append(d_states)
        for depth in range(len(levels) - 1, 0, -1):
            child_rows = np.full(len(d_states_by_level[depth - 1]), -1)
            child_rows[levels[depth].rows] = np.arange(len(levels[depth].rows))
            d_states_by_level[depth - 1] += d_states_by_level[depth].take(
                child_rows, axis=0
            )
        return d_states_by_level[0][:-1]


def _adam_step(
    weights: np.ndarray,
    gradient: np.ndarray,
    moment1: np.ndarray,
    moment2: np.ndarray,
    step: int,
    lr: float,
) -> None:
    """Apply an Adam update in place, overwriting ``gradient``. Moments are decayed sums whose scale factors cancel."""
    # The epsilon keeps the moments of zero-gradient weights from decaying into slow subnormal floats.
    gradient += 1e-12
    moment1 *= 0.9
    moment1 += gradient
    moment2 *= 0.99
    moment2 += np.square(gradient, out=gradient)
    np.sqrt(moment2, out=gradient)
    gradient += 0.1
    np.divide(moment1, gradient, out=gradient)
    gradient *= lr * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
    weights -= gradient


def _fast_exp(logits: np.ndarray) -> np.ndarray:
    """Exponentiate clipped logits, using Schraudolph's exponent-bit approximation for float32.

    The approximation is within 3% of ``exp``, up to a constant factor. Softmax normalizes by the sum
    of the same approximate values, so its probabilities still sum to one.
    """
    if logits.max() > _LOGIT_LIMIT or logits.min() < -_LOGIT_LIMIT:
        np.clip(logits, -_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    if logits.dtype != np.float32:
        return np.exp(logits, out=logits)
    logits *= (1 << _MANTISSA_BITS) / math.log(2)
    logits += _EXPONENT_BIAS << _MANTISSA_BITS
    return logits.astype(np.int32).view(np.float32)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis. For short rows, a dot product with ones is several times faster than ``sum``."""
    return (
        values.reshape(-1, values.shape[-1]) @ np.ones(values.shape[-1], values.dtype)
    ).reshape(values.shape[:-1])


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Apply ``table[indices] += rows``, accumulating duplicate indices. A complex view adds two columns at a time."""
    complex_dtype = np.result_type(rows.dtype, np.complex64)
    indices = indices.astype(np.intp)
    for target, column in zip(table.view(complex_dtype).T, rows.view(complex_dtype).T):
        np.add.at(target, indices, column)
