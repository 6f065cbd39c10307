"""NumPy implementation of a small causal self-attention language model over subword tokens, with backpropagation.

A single attention head with a learned relative position bias attends over the context embeddings, with a
residual connection from the last token. A softmax then predicts the next token's frequency class.
Within a class, probability is proportional to corpus frequency (Goodman, "Classes for Fast Maximum
Entropy Training"). This gives a normalized distribution over the vocabulary at a cost independent of
vocabulary size, making the model cheap enough to train on every token in a corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from basketcast.llm.batches import segment_indices

# Clipping exponents to this bound avoids float32 overflow without subtracting each row's maximum.
_MAX_EXPONENT = 43.0
_LOG2_E = math.log2(math.e)
_SMOOTHING = 0.1


@dataclass(frozen=True)
class ModelShape:
    """Model hyperparameters.

    Each window holds `context` tokens and predicts the next token at its last `stride` positions.
    Consecutive windows start `stride` tokens apart.
    """

    width: int = 8
    context: int = 16
    stride: int = 12
    classes: int = 48
    windows_per_step: int = 384
    learning_rate: float = 0.2

    def __post_init__(self):
        if not 1 <= self.stride <= self.context:
            raise ValueError("stride should be from 1 to context")

    @property
    def dense_shapes(self) -> list[tuple[int, ...]]:
        """Shapes of the query and value projections, relative position bias and output projection (bias last)."""
        proj_shape = (self.width, self.width)
        return [proj_shape, proj_shape, (self.context,), (self.classes, self.width + 1)]


class Windows(NamedTuple):
    """A batch of windows: document indices, input tokens, next-token targets and a non-padding mask (`real`)."""

    documents: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray


class _Activations(NamedTuple):
    """Intermediate results of the forward pass.

    `hidden` and `odds` have one column per target, in blocks small enough for BLAS to multiply without packing.
    """

    embedded: np.ndarray
    keys: np.ndarray
    latest: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    total_odds: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Attention model with all parameters in one `weights` matrix: token embeddings, then dense parameters.

    `squares` holds Adagrad's sum of squared gradients for each row. The last token id is the
    end-of-document token, which also pads the context before the start of a document.
    """

    shape: ModelShape
    class_of: np.ndarray
    log_share: np.ndarray
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(
        cls, token_counts: np.ndarray, shape: ModelShape, seed: int = 0
    ) -> "AttentionModel":
        """Initialize a model that predicts the smoothed unigram distribution of `token_counts` in any context."""
        unigram_probs = (token_counts + _SMOOTHING) / (token_counts + _SMOOTHING).sum()
        class_of = _frequency_classes(unigram_probs, shape.classes)
        class_probs = np.bincount(class_of, unigram_probs)
        n_rows = len(unigram_probs) + math.ceil(
            sum(map(math.prod, shape.dense_shapes)) / shape.width
        )
        weights = (
            np.random.default_rng(seed)
            .normal(0, 0.1, (n_rows, shape.width))
            .astype(np.float32)
        )
        model = cls(
            shape,
            class_of,
            np.log(unigram_probs / class_probs[class_of]),
            weights,
            np.ones(n_rows, np.float32),
        )
        *_, output_proj = model._dense
        output_proj[:, :-1], output_proj[:, -1] = 0, np.log(class_probs)
        return model

    @property
    def end_id(self) -> int:
        return len(self.class_of) - 1

    def copy(self) -> "AttentionModel":
        return replace(self, weights=self.weights.copy(), squares=self.squares.copy())

    def windows(
        self, token_ids: np.ndarray, offsets: np.ndarray, shuffled: bool = False
    ) -> Iterator[Windows]:
        """Yield batches of sliding windows in which each token, including end-of-document, is a target exactly once."""
        context = self.shape.context
        stride = self.shape.stride
        batch_size = self.shape.windows_per_step
        padded = np.insert(token_ids, np.repeat(offsets, context + 1), self.end_id)
        spans = np.lib.stride_tricks.sliding_window_view(padded, context + 1)
        n_targets = np.diff(offsets) + 1
        doc_idx, window_idx = segment_indices(-(-n_targets // stride))
        starts = offsets[doc_idx] + doc_idx * (context + 1) + (window_idx + 1) * stride
        remaining = n_targets[doc_idx] - window_idx * stride
        order = (
            np.random.default_rng(len(token_ids)).permutation(len(starts))
            if shuffled
            else np.arange(len(starts))
        )
        for batch_start in range(0, len(order), batch_size):
            indices = order[batch_start : batch_start + batch_size]
            batch = spans[starts[indices]]
            mask = np.arange(stride) < remaining[indices, None]
            yield Windows(
                doc_idx[indices],
                batch[:, :-1].astype(np.intp),
                batch[:, -stride:].astype(np.intp),
                mask,
            )

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log probability of each target given its context, or 0 for padding."""
        activations = self._forward(windows.inputs)
        class_probs = (
            activations.odds.take(self._class_cells(windows.targets))
            / activations.total_odds
        )
        return (
            np.log(class_probs).reshape(windows.real.shape)
            + self.log_share.take(windows.targets)
        ) * windows.real

    def score(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each document. `offsets` marks document boundaries in `token_ids`."""
        scores = np.zeros(len(offsets) - 1)
        for windows in self.windows(token_ids, offsets):
            np.add.at(
                scores, windows.documents, self.log_probabilities(windows).sum(axis=1)
            )
        return scores / math.log(10)

    def learn(self, token_ids: np.ndarray, offsets: np.ndarray) -> None:
        """Train in place with Adagrad for one pass over the given documents."""
        for windows in self.windows(token_ids, offsets, shuffled=True):
            rows, gradient = self.gradient(windows)
            squares = (
                self.squares.take(rows)
                + np.einsum("ij,ij->i", gradient, gradient) / self.shape.width
            )
            gradient *= (self.shape.learning_rate / np.sqrt(squares))[:, None]
            self.squares[rows], self.weights[rows] = (
                squares,
                self.weights.take(rows, axis=0) - gradient,
            )

    def gradient(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the negative log-likelihood as (row indices in `weights`, row gradients)."""
        width = self.shape.width
        context = self.shape.context
        stride = self.shape.stride
        query_proj, value_proj, _, output_proj = (
            param.T.copy() for param in self._dense
        )
        (
            embedded,
            keys,
            residual,
            queries,
            attention,
            attended,
            hidden,
            errors,
            normalizer,
        ) = self._forward(windows.inputs)
        target_idx = self._class_cells(windows.targets)
        scale = (windows.real.reshape(stride, -1) / normalizer)[:, None]
        errors.put(target_idx, errors.take(target_idx) - normalizer)
        d_output = ((hidden * scale) @ errors.mT).sum(axis=0).T
        d_hidden = (output_proj[:-1] @ errors * scale).mT.reshape(-1, width)

        d_attended = (d_hidden @ value_proj).reshape(queries.shape)
        d_scores = d_attended @ keys * attention
        d_scores -= _row_sums(d_scores) * attention
        d_queries = (d_scores @ embedded).reshape(-1, width)
        d_embedded = d_scores.mT @ queries + attention.mT @ d_attended
        d_embedded[:, -stride:] += (d_hidden + d_queries @ query_proj).reshape(
            queries.shape
        )

        d_position_bias = np.bincount(
            np.maximum(self._distances, 0).ravel(),
            d_scores.sum(axis=0).ravel(),
            context,
        )
        d_dense = np.concatenate(
            [residual.T @ d_queries, attended.T @ d_hidden, d_position_bias, d_output],
            axis=None,
        )

        row_mask = np.zeros(len(self.weights), bool)
        row_mask[windows.inputs.ravel()] = row_mask[self.end_id + 1 :] = True
        rows = np.flatnonzero(row_mask)
        row_to_grad_idx = np.empty(len(row_mask), np.intp)
        row_to_grad_idx[rows] = np.arange(len(rows))
        grad_idx = row_to_grad_idx.take(windows.inputs.ravel())
        sums = [
            np.bincount(grad_idx, column, len(rows))
            for column in d_embedded.reshape(-1, width).T
        ]
        gradient = np.stack(sums, axis=1, dtype=hidden.dtype)
        gradient[row_to_grad_idx[self.end_id + 1] :].flat[: len(d_dense)] = d_dense
        return rows, gradient

    def _forward(self, inputs: np.ndarray) -> _Activations:
        width = self.shape.width
        stride = self.shape.stride
        query_proj, value_proj, position_bias, output_proj = self._dense
        embedded = self.weights.take(inputs, axis=0)
        keys = embedded.mT.copy()
        residual = embedded[:, -stride:].reshape(-1, width)
        queries = (residual @ query_proj).reshape(-1, stride, width)

        attention = _clipped_exp2(queries * _LOG2_E @ keys)
        attention *= _clipped_exp2(position_bias[self._distances] * _LOG2_E) * (
            self._distances >= 0
        )
        attention /= _row_sums(attention)
        attended = (attention @ embedded).reshape(-1, width)

        hidden = np.ones((stride, width + 1, len(inputs)), embedded.dtype)
        hidden[:, :-1] = (
            (residual + attended @ value_proj).reshape(stride, -1, width).mT
        )
        exp_logits = _clipped_exp2(output_proj * _LOG2_E @ hidden)
        normalizer = np.ones(len(output_proj), exp_logits.dtype) @ exp_logits
        return _Activations(
            embedded,
            keys,
            residual,
            queries,
            attention,
            attended,
            hidden,
            exp_logits,
            normalizer,
        )

    def _class_cells(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each target's class in the flattened `_Activations.odds` array."""
        n_cols, n_blocks = targets.shape
        rows = (
            self.class_of.take(targets).reshape(n_blocks, n_cols)
            + self.shape.classes * np.arange(n_blocks)[:, None]
        )
        return rows * n_cols + np.arange(n_cols)

    @cached_property
    def _dense(self) -> list[np.ndarray]:
        shapes = self.shape.dense_shapes
        params = np.split(
            self.weights[self.end_id + 1 :].ravel(),
            np.cumsum([math.prod(shape) for shape in shapes]),
        )
        return [param.reshape(shape) for param, shape in zip(params, shapes)]

    @cached_property
    def _distances(self) -> np.ndarray:
        """Query position minus key position. Negative distances are future tokens and are masked."""
        positions = np.arange(self.shape.context)
        return positions[-self.shape.stride :, None] - positions


def _clipped_exp2(values: np.ndarray) -> np.ndarray:
    """Clip `values` and apply exp2 in place.

    Clips without checking first because a trained model exceeds the bound in most batches.
    """
    return np.exp2(values.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=values), out=values)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Return row sums expanded to the input shape. For rows this short, matmul is much faster than broadcasting."""
    n_windows, stride, length = values.shape
    return (
        values.reshape(stride, n_windows, length)
        @ np.ones((length, length), values.dtype)
    ).reshape(values.shape)


def _frequency_classes(unigram_probs: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin tokens by descending frequency, giving each class an equal share of the remaining probability mass."""
    order = np.argsort(-unigram_probs, kind="stable")
    cumulative = np.concatenate([[0], np.cumsum(unigram_probs[order])])
    class_of = np.full(len(unigram_probs), n_classes - 1)
    start = 0
    for class_id in range(n_classes - 1):
        target = cumulative[start] + (1 - cumulative[start]) / (n_classes - class_id)
        end = max(np.searchsorted(cumulative, target, side="right") - 1, start + 1)
        class_of[order[start:end]], start = class_id, end
    return class_of
