"""A small causal self-attention language model over subword ids, implemented in NumPy.

One attention layer with a residual connection predicts the next token's frequency class, and corpus counts give
the token's probability within that class (Goodman, 2001), avoiding a softmax over the full vocabulary. Attention
decays with distance instead of using position embeddings (ALiBi; Press, Smith and Lewis, 2022).
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillstream.llm.arrays import enumerate_rows, sizes_to_offsets

_WINDOW_BATCH_SIZE = 512
# Clipping prevents float32 overflow in the exponentials and is cheaper than finding each row's maximum.
_MAX_LOGIT = 30
_DECAY_PER_TOKEN = 0.25


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    Each window of ``context`` tokens scores its last ``stride`` tokens; the rest overlap the previous window.
    """

    width: int = 8
    classes: int = 24
    context: int = 16
    stride: int = 12


class Weights(NamedTuple):
    """Model weights. With one head, the query and key matrices only occur as a product, stored as ``query``."""

    query: np.ndarray
    value: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    embedding: np.ndarray


class Windows:
    """Sliding windows over texts that score every token, plus one EOS token per text, exactly once."""

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        eos_id: int,
        architecture: Architecture,
    ):
        stride = architecture.stride
        left_pad = architecture.context - architecture.stride + 1
        lengths = np.diff(offsets)
        window_counts = lengths // stride + 1
        starts = sizes_to_offsets(left_pad + window_counts * stride)
        padded = np.full(starts[-1], eos_id, np.int32)
        padded[
            np.arange(len(ids))
            + np.repeat(starts[:-1] + left_pad - offsets[:-1], lengths)
        ] = ids
        self.text, index = enumerate_rows(window_counts)
        self._rows, self._starts = (
            sliding_window_view(padded, left_pad + stride),
            starts[self.text] + index * stride,
        )
        self._scored = (
            np.arange(stride) <= (lengths[self.text] - index * stride)[:, None]
        )

    def batches(self, order: np.ndarray) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of token ids, each with a mask of the non-padding ids among a row's last ``stride``."""
        for start in range(0, len(order), _WINDOW_BATCH_SIZE):
            batch_idx = order[start : start + _WINDOW_BATCH_SIZE]
            yield self._rows[self._starts[batch_idx]], self._scored[batch_idx]


def _matmul(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (values.reshape(-1, values.shape[-1]) @ matrix).reshape(
        *values.shape[:-1], -1
    )


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])


def _sum_last_axis(values: np.ndarray) -> np.ndarray:
    return _matmul(values, np.ones((values.shape[-1], 1), values.dtype))


def _softmax_numerators(logits: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Compute the unnormalised softmax weighted by ``prior``, overwriting ``logits``."""
    exp_logits = np.exp(
        np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
    )
    return np.multiply(exp_logits, prior, out=exp_logits)


class AttentionModel:
    """Language model initialised to the add-one unigram model of ``counts``. The last count is the EOS token's."""

    def __init__(self, counts: np.ndarray, architecture: Architecture = Architecture()):
        self.architecture = architecture
        self.marker = len(counts) - 1
        probs = (counts + 1) / (counts + 1).sum()
        by_frequency = np.argsort(-probs, kind="stable")
        self._classes = np.empty(len(counts), np.int64)
        self._classes[by_frequency] = (
            np.cumsum(probs[by_frequency]) - probs[by_frequency]
        ) * architecture.classes
        _, self._classes = np.unique(self._classes, return_inverse=True)
        class_probs = np.bincount(self._classes, probs)
        self._log_within_class = np.log(probs / class_probs[self._classes])

        distances = np.arange(architecture.context)[
            -architecture.stride :, None
        ] - np.arange(architecture.context)
        self._causal_mask = np.where(
            distances >= 0, np.exp(-_DECAY_PER_TOKEN * distances), 0
        ).astype(np.float32)

        width = architecture.width
        num_classes = len(class_probs)
        self._shapes = [
            (width, width),
            (width, width),
            (num_classes, width),
            (num_classes,),
            (len(counts), width),
        ]
        self._ends = np.cumsum([math.prod(shape) for shape in self._shapes])
        self.parameters = (
            np.random.default_rng(0).normal(0, 0.1, self._ends[-1]).astype(np.float32)
        )
        initial_weights = self.weights(self.parameters)
        initial_weights.output[:], initial_weights.bias[:] = 0, np.log(class_probs)

    def weights(self, parameters: np.ndarray) -> Weights:
        """Return named views into a flat parameter vector."""
        return Weights(
            *(
                part.reshape(shape)
                for part, shape in zip(np.split(parameters, self._ends), self._shapes)
            )
        )

    def windows(self, ids: np.ndarray, offsets: np.ndarray) -> Windows:
        return Windows(ids, offsets, self.marker, self.architecture)

    def _forward(self, weights: Weights, batch: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the class probabilities, one column per scored position, and the activations for backpropagation."""
        inputs = weights.embedding.take(batch[:, :-1], axis=0)
        query_inputs = np.ascontiguousarray(inputs[:, -self.architecture.stride :])
        queries = _matmul(query_inputs, weights.query)
        attention = _softmax_numerators(queries @ inputs.mT, self._causal_mask)
        attention *= 1 / _sum_last_axis(attention)
        attended = attention @ inputs
        states = (query_inputs + _matmul(attended, weights.value)).reshape(
            -1, self.architecture.width
        )
        class_probs = _softmax_numerators(
            weights.output @ states.T, np.exp(weights.bias)[:, None]
        )
        class_probs *= 1 / class_probs.sum(axis=0)
        return class_probs, inputs, query_inputs, queries, attention, attended, states

    def _true_classes(self, batch: np.ndarray) -> np.ndarray:
        """Return the flat index of each target token's class in the class probability matrix."""
        classes = self._classes.take(batch[:, -self.architecture.stride :]).ravel()
        return classes * len(classes) + np.arange(len(classes))

    def log10_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the base-10 log probability of each text, including its EOS token."""
        weights = self.weights(self.parameters)
        window_log_probs = []
        for batch, loss_mask in windows.batches(np.arange(len(windows.text))):
            class_probs, *_ = self._forward(weights, batch)
            class_log_probs = np.log(
                class_probs.take(self._true_classes(batch))
            ).reshape(loss_mask.shape)
            within_class_log_probs = self._log_within_class.take(
                batch[:, -self.architecture.stride :]
            )
            window_log_probs.append(
                _sum_last_axis(
                    (class_log_probs + within_class_log_probs) * loss_mask
                ).ravel()
            )
        return np.bincount(windows.text, np.concatenate(window_log_probs)) / math.log(
            10
        )

    def gradients(
        self, weights: Weights, batch: np.ndarray, loss_mask: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the summed negative log likelihood, and the distinct input token ids.

        The embedding gradient is sparse: it has rows only for the returned ids.
        """
        error, inputs, query_inputs, queries, attention, attended, states = (
            self._forward(weights, batch)
        )
        error.ravel()[self._true_classes(batch)] -= 1
        error[:, np.flatnonzero(~loss_mask)] = 0

        grad_states = (error.T @ weights.output).reshape(query_inputs.shape)
        grad_attended = _matmul(grad_states, weights.value.T)
        grad_logits = attention * (
            grad_attended @ inputs.mT - _sum_last_axis(grad_attended * attended)
        )
        grad_queries = grad_logits @ inputs
        grad_inputs = grad_logits.mT @ queries + attention.mT @ grad_attended
        grad_inputs[:, -self.architecture.stride :] += grad_states + _matmul(
            grad_queries, weights.query.T
        )

        ids = np.flatnonzero(np.bincount(batch[:, :-1].ravel()) > 0)
        width = self.architecture.width
        indices = np.empty(len(weights.embedding), np.int64)
        indices[ids] = np.arange(len(ids))
        indices = indices.take(batch[:, :-1]).ravel()
        grads = Weights(
            query=_outer_sum(query_inputs, grad_queries),
            value=_outer_sum(attended, grad_states),
            output=error @ states,
            bias=error.sum(axis=1),
            embedding=np.stack(
                [
                    np.bincount(indices, column)
                    for column in grad_inputs.reshape(-1, width).T
                ],
                axis=1,
            ),
        )
        return grads, ids

    def descend(
        self, slices: Iterable[Windows], learning_rate: float
    ) -> tuple[np.ndarray, int]:
        """Run one AdaGrad epoch on a copy of the parameters. Returns the parameter delta and the window count."""
        parameters = self.parameters.copy()
        num_windows = 0
        weights = self.weights(parameters)
        accumulators = self.weights(np.ones_like(parameters))
        for windows in slices:
            num_windows += len(windows.text)
            for batch, loss_mask in windows.batches(
                np.random.default_rng(num_windows).permutation(len(windows.text))
            ):
                grads, ids = self.gradients(weights, batch, loss_mask)
                for weight, accumulator, grad in zip(weights, accumulators, grads):
                    index = ids if weight is weights.embedding else slice(None)
                    accumulator[index] = sum_squares = accumulator[index] + grad**2
                    weight[index] -= learning_rate * grad / np.sqrt(sum_squares)
        return parameters - self.parameters, num_windows
