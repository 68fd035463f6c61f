"""Feature extraction and per-view classifiers for document quality.

The *content* view describes the text itself: word stems, character classes and repetition. The
*page* view covers only its metadata columns, size and layout. Each view consists of a vector of
dense features (``measures``) and a set of hashed tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabulark.llm.batches import (
    as_bytes,
    flat_values,
    to_list_array,
    lengths_to_offsets,
)
from tabulark.llm.sparse_logistic import TrainingExamples, sigmoid
from tabulark.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, Words

VIEWS = ("content", "page")
VIEW_TYPE = "struct<measures: array<float>, tokens: array<int>>"
TOKEN_BITS = 22

_STEM_BYTES = (5, 8)
# Critical value of the G statistic (twice the log-likelihood ratio), for a p-value of about 1e-5.
_G_TEST_THRESHOLD = 19.5
_MAX_NEWTON_STEPS = 50
_CONVERGENCE_TOLERANCE = 1e-3
_ROW_BATCH_SIZE = 1024

_PROSE_PUNCTUATION = b".,;:'\"()-"
_CHARACTER_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    bytes(range(ord("0"), ord("9") + 1)),
    bytes(range(128, 256)),
    _PROSE_PUNCTUATION,
    NOT_ALPHANUMERIC.translate(None, WHITE_SPACE + _PROSE_PUNCTUATION),
)


class Features(NamedTuple):
    """One view of a batch of documents: a dense feature matrix and flat tokens with offsets."""

    measures: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, view: pa.Array | pa.ChunkedArray) -> Features:
        (measures, _), (tokens, counts) = map(flat_values, view.flatten())
        return cls(
            measures.reshape(len(view), -1).astype(float),
            tokens,
            lengths_to_offsets(counts),
        )

    def restricted_to(self, vocabulary: np.ndarray) -> pa.Array:
        """Convert the view back to Arrow, keeping only tokens in the sorted ``vocabulary``."""
        row_indices, token_indices = _find_token_occurrences(self, vocabulary)
        counts = np.bincount(row_indices, minlength=len(self.measures))
        return _build_view_array(
            list(self.measures.T), to_list_array(vocabulary[token_indices], counts)
        )


class ViewClassifier(NamedTuple):
    """Logistic regression on a view's dense features and significant tokens.

    Each token is scaled by its log-count ratio (Wang and Manning, ACL 2012), so a rare,
    class-specific token is regularised less than one that is common in both classes.
    """

    tokens: np.ndarray
    token_weights: np.ndarray
    measure_weights: np.ndarray
    intercept: float

    def log_odds(self, features: Features) -> np.ndarray:
        row_indices, token_indices = _find_token_occurrences(features, self.tokens)
        token_scores = np.bincount(
            row_indices, self.token_weights[token_indices], len(features.measures)
        )
        return (
            token_scores
            + (features.measures * self.measure_weights).sum(axis=1)
            + self.intercept
        )

    def rescaled(self, slope: float, shift: float) -> ViewClassifier:
        """Return a classifier with log-odds multiplied by ``slope`` and offset by ``shift``."""
        return self._replace(
            token_weights=slope * self.token_weights,
            measure_weights=slope * self.measure_weights,
            intercept=slope * self.intercept + shift,
        )


class FeatureBasis(NamedTuple):
    """A regression's sorted tokens, their log-count ratios, and standardisation statistics."""

    tokens: np.ndarray
    ratios: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(
        cls, tokens: np.ndarray, ratios: np.ndarray, measures: np.ndarray
    ) -> FeatureBasis:
        return cls(
            tokens,
            ratios,
            measures.mean(axis=0),
            np.maximum(measures.std(axis=0), 0.01),
        )

    def examples(
        self, features: Features, labels: np.ndarray, weights: np.ndarray
    ) -> TrainingExamples:
        standardised = (features.measures - self.centre) / self.spread
        dense = np.column_stack([standardised, np.ones(len(labels))])
        return TrainingExamples(
            *_find_token_occurrences(features, self.tokens),
            self.ratios,
            dense,
            labels,
            weights,
        )

    def classifier(self, coefficients: np.ndarray) -> ViewClassifier:
        token_weights = coefficients[: len(self.tokens)] * self.ratios
        measure_weights = coefficients[len(self.tokens) : -1] / self.spread
        return ViewClassifier(
            self.tokens,
            token_weights,
            measure_weights,
            coefficients[-1] - measure_weights @ self.centre,
        )


def extract_views(
    texts: pa.Array, metadata_tokens: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """Extract both views from each full text, in ``VIEWS`` order."""
    encoded_texts = as_bytes(texts)
    words = Words(encoded_texts, NOT_ALPHANUMERIC, lower=True)
    return (
        _build_view_array(
            _content_features(encoded_texts, words), _extract_stems(words)
        ),
        _build_view_array(_page_features(encoded_texts, words), metadata_tokens),
    )


def token_evidence(
    token_counts: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of tokens overrepresented in positive rows (G-test), and log-count ratios.

    Args:
        token_counts: Weighted document frequencies of shape ``(2, n_tokens)``, positives first.
        totals: Weighted document counts per class, of shape ``(2, 1)`` and in the same order.
    """
    observed = np.maximum([token_counts, totals - token_counts], 1e-9)
    expected = observed.sum(axis=1, keepdims=True) * totals / totals.sum()
    g_statistic = 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))
    is_significant = (
        (token_counts[0] > 1)
        & (observed[0, 0] > expected[0, 0])
        & (g_statistic > _G_TEST_THRESHOLD)
    )
    smoothed_rates = token_counts / totals + 1 / totals.sum()
    return is_significant, np.log(smoothed_rates[0] / smoothed_rates[1])


def logistic_regression(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised coefficients and an intercept by Newton's method with step halving."""
    batches = [
        slice(start, start + _ROW_BATCH_SIZE)
        for start in range(0, len(features), _ROW_BATCH_SIZE)
    ]

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, gradient and Hessian."""
        gradient = penalty * coefficients
        hessian = penalty * np.eye(len(coefficients))
        loss = gradient @ coefficients / 2
        for batch in batches:
            rows = np.column_stack([features[batch], np.ones(len(features[batch]))])
            scores = rows @ coefficients
            probabilities = sigmoid(scores)
            loss += weights[batch] @ (np.logaddexp(0, scores) - targets[batch] * scores)
            gradient += rows.T @ (weights[batch] * (probabilities - targets[batch]))
            rows *= np.sqrt(weights[batch] * probabilities * (1 - probabilities))[
                :, None
            ]
            hessian += rows.T @ rows
        return loss, gradient, hessian

    solution = np.zeros(features.shape[1] + 1)
    loss, gradient, hessian = objective(solution)
    for _ in range(_MAX_NEWTON_STEPS):
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            break
        while (trial := objective(solution - step))[0] > loss:
            step /= 2
        solution, (loss, gradient, hessian) = solution - step, trial
    return solution[:-1], solution[-1]


def _build_view_array(measures: Sequence[np.ndarray], tokens: pa.Array) -> pa.Array:
    matrix = np.column_stack(measures).astype(np.float32)
    rows = to_list_array(matrix.ravel(), np.full(len(matrix), len(measures)))
    return pa.StructArray.from_arrays([rows, tokens], ["measures", "tokens"])


def _content_features(texts: list[bytes], words: Words) -> list[np.ndarray]:
    """Return the square roots of the character-class and repeated-word fractions."""
    class_by_byte = bytes(
        next(
            (
                class_id
                for class_id, members in enumerate(_CHARACTER_CLASSES)
                if code in members
            ),
            255,
        )
        for code in range(256)
    )
    unclassified_bytes = bytes(
        code for code in range(256) if class_by_byte[code] == 255
    )
    class_sequences = [
        text.translate(class_by_byte, unclassified_bytes) for text in texts
    ]
    sizes = np.maximum([len(text) for text in texts], 1)
    class_ids = range(len(_CHARACTER_CLASSES))
    fractions = [
        [sequence.count(class_id) for sequence in class_sequences] / sizes
        for class_id in class_ids
    ]

    text_indices = words.owners()
    word_counts = np.maximum(words.counts, 1)
    keys = (text_indices << 40) | (words.hashes() >> np.uint64(24)).view(np.int64)
    for ordered_keys in (keys, np.sort(keys)):
        repeat_text_indices = text_indices[1:][ordered_keys[1:] == ordered_keys[:-1]]
        fractions.append(
            np.bincount(repeat_text_indices, minlength=len(texts)) / word_counts
        )
    return [np.sqrt(fraction) for fraction in fractions]


def _extract_stems(words: Words) -> pa.Array:
    """Return each text's distinct hashed stems, both short (to match inflections) and long."""
    hashes = np.array([words.stem_hashes(length) for length in _STEM_BYTES])
    stems = (hashes >> np.uint64(64 - TOKEN_BITS)).view(np.int64)
    keys = np.sort((words.owners() << TOKEN_BITS) | stems, axis=None)
    text_indices, stems = np.divmod(keys[np.diff(keys, prepend=-1) > 0], 2**TOKEN_BITS)
    return to_list_array(
        stems.astype(np.int32), np.bincount(text_indices, minlength=len(words.counts))
    )


def _page_features(texts: list[bytes], words: Words) -> list[np.ndarray]:
    """Compute size, line count, bytes per word, non-word fraction and compression features."""
    codec = pa.Codec("lz4_raw")
    sizes, line_counts, compressed_sizes = 1.0 + np.transpose(
        [(len(text), text.count(b"\n"), len(codec.compress(text))) for text in texts]
    )
    word_bytes = np.bincount(words.owners(), words.ends - words.starts, len(texts))
    # Additive smoothing avoids extreme ratios for very short texts.
    smoothing = 32
    return [
        np.log(sizes),
        np.log(line_counts),
        np.log(sizes / (words.counts + 1)),
        (sizes - word_bytes) / (sizes + smoothing),
        np.log((compressed_sizes + smoothing) / (sizes + smoothing)),
    ]


def _find_token_occurrences(
    features: Features, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and token index of each occurrence of a token in the sorted ``vocabulary``."""
    in_vocabulary = np.zeros(2**TOKEN_BITS, bool)
    in_vocabulary[vocabulary] = True
    match_indices = np.flatnonzero(in_vocabulary[features.tokens])
    row_indices = np.searchsorted(features.offsets, match_indices, "right") - 1
    return row_indices, np.searchsorted(vocabulary, features.tokens[match_indices])
