"""A small byte-level convolutional neural network, with training and inference in NumPy.

The model consists of a byte embedding, convolution filters of several widths, max pooling over each
window, and a softmax layer that outputs class probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tabulark.llm.batches import lengths_to_offsets, concat_ranges

WINDOW_BYTES = 96
FILTER_WIDTHS = (2, 3, 5)

_FILTERS_PER_WIDTH = 24
_EMBEDDING_DIM = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Use the minimum window overlap that lets every filter cover every position in a text.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
_INFERENCE_BATCH_SIZE = 32
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


class ByteNetwork(NamedTuple):
    """Model parameters. Narrower filters are right-padded with zeros to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def random(cls, num_classes: int, rng: np.random.Generator) -> ByteNetwork:
        mask = _filter_mask()
        params = (
            rng.normal(size=(256, _EMBEDDING_DIM)),
            rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            np.zeros(mask.shape[1]),
            np.zeros((mask.shape[1], num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return, for each text, the softmax of the length-weighted mean of all its window logits."""
        data, offsets = _concat_texts(texts)
        num_windows = -(-np.diff(offsets) // _STRIDE)
        starts = np.repeat(offsets[:-1], num_windows) + _STRIDE * concat_ranges(
            np.zeros_like(num_windows), num_windows
        )
        ends = np.repeat(offsets[1:], num_windows)
        logits = np.empty((len(starts), len(self.biases)))
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            feature_maps = (
                self._patches(_extract_byte_ngrams(data, starts[batch], ends[batch]))
                @ self.filters
            )
            pooled = feature_maps.reshape(_STRIDE, -1, feature_maps.shape[1]).max(
                axis=0
            )
            logits[batch] = (
                np.maximum(pooled + self.filter_biases, 0) @ self.weights + self.biases
            )
        logits *= np.minimum(ends - starts, _STRIDE)[:, None]
        return _softmax(
            np.add.reduceat(logits, lengths_to_offsets(num_windows)[:-1])
            / np.diff(offsets)[:, None]
        )

    def loss_and_gradients(
        self, ngrams: np.ndarray, labels: np.ndarray
    ) -> tuple[float, tuple]:
        """Compute the mean cross-entropy loss and parameter gradients for labelled windows."""
        window_indices = np.arange(len(labels))
        patches = self._patches(ngrams)
        feature_maps = (patches @ self.filters).reshape(_STRIDE, len(labels), -1)
        max_indices = feature_maps.argmax(axis=0), window_indices[:, None]
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_biases, 0)
        # Holds probabilities at first, then is converted in place to the gradient of the logits.
        grad_logits = _softmax(hidden @ self.weights + self.biases)
        loss = -np.log(np.maximum(grad_logits[window_indices, labels], 1e-30)).mean()
        grad_logits[window_indices, labels] -= 1
        grad_logits /= len(labels)

        # Max pooling backpropagates only through each filter's argmax position.
        grad_pooled = (grad_logits @ self.weights.T) * (hidden > 0)
        max_patches = patches.reshape(_STRIDE, len(labels), -1)[max_indices]
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        byte_ids = ngrams[max_indices].ravel()
        return loss, (
            np.column_stack(
                [np.bincount(byte_ids, grad, 256) for grad in grad_embedded.T]
            ),
            np.einsum("wfp,wf->pf", max_patches, grad_pooled) * _filter_mask(),
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _patches(self, ngrams: np.ndarray) -> np.ndarray:
        return self.embedding.take(ngrams, axis=0).reshape(
            -1, _MAX_FILTER_WIDTH * _EMBEDDING_DIM
        )


def train_network(
    texts: Sequence[bytes],
    labels: np.ndarray,
    num_classes: int,
    num_steps: int,
    seed: int,
) -> ByteNetwork:
    """Train with Adam on random windows, truncating some so the model also handles short texts."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(num_classes, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    data, offsets = _concat_texts(texts)
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(texts), size=_TRAINING_BATCH_SIZE)
        lengths = np.minimum(
            rng.integers(_MAX_FILTER_WIDTH * 2, WINDOW_BYTES * 2, _TRAINING_BATCH_SIZE),
            WINDOW_BYTES,
        )
        text_starts = offsets[batch_indices]
        text_ends = offsets[batch_indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_ends - lengths, text_starts), endpoint=True
        )
        ngrams = _extract_byte_ngrams(
            data, starts, np.minimum(starts + lengths, text_ends)
        )
        _, grads = network.loss_and_gradients(ngrams, labels[batch_indices])
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _concat_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate space-padded, ASCII-lowercased texts and return the buffer and their offsets."""
    data = b"".join(b" %b " % text for text in texts).lower() + bytes(WINDOW_BYTES)
    return np.frombuffer(data, np.uint8), lengths_to_offsets(
        [len(text) + 2 for text in texts]
    )


def _extract_byte_ngrams(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract max-filter-width n-grams from zero-padded windows, indexed by position and window."""
    positions = np.arange(WINDOW_BYTES)[:, None] + starts
    windows = np.where(positions < ends, data[positions], 0).astype(np.intp)
    return sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=0)


def _filter_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None] < widths * _EMBEDDING_DIM
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
