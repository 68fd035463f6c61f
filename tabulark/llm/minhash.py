"""Shingle sets, MinHash signatures, and pairwise similarity tests for both."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tabulark.llm.words import Words, window_hashes

BYTES_PER_MINHASH = 2

_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 2048
_MAX_ROWS_PER_BAND = 5
_MAX_HASHES = 256


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and the MinHash signature scheme derived from them.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two shingle sets to be linked.
        miss_chance: Maximum false negative probability for a pair at the threshold, applied
            separately to banding and signature verification. It drops quickly as similarity rises.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def banding(self) -> tuple[int, int]:
        """The LSH band count and rows per band, using the longest bands within the hash budget."""
        for rows in range(_MAX_ROWS_PER_BAND, 0, -1):
            band_miss_prob = max(1 - self.threshold**rows, self.miss_chance)
            bands = math.ceil(math.log(self.miss_chance, band_miss_prob))
            if bands * rows <= _MAX_HASHES:
                break
        return bands, rows

    @property
    def least_agreement(self) -> int:
        """The matching hash count that a pair at the threshold reaches with high probability."""
        num_hashes = math.prod(self.banding)
        match_prob = self.threshold
        cumulative_prob = 0.0
        for matches in range(num_hashes):
            cumulative_prob += (
                math.comb(num_hashes, matches)
                * match_prob**matches
                * (1 - match_prob) ** (num_hashes - matches)
            )
            if cumulative_prob > self.miss_chance:
                return matches
        return num_hashes

    def shingle_sets(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles.

        Words are split on ASCII whitespace, and only A to Z are lowercased. A text with at least
        one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = Words(texts, lower=True)
        padding = self.shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        shingles = window_hashes(padded, self.shingle_words)
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        counts = np.maximum(words.counts - padding, words.counts > 0)
        for start, count in zip(starts.tolist(), counts.tolist()):
            ordered = np.sort(shingles[start : start + count])
            yield np.concatenate(
                [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
            )

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> Iterator[bytes]:
        """Yield each set's signature: the low 16 bits of each multiply-add-shift hash's minimum."""
        num_hashes = math.prod(self.banding)
        multipliers, increments = np.random.PCG64(self.seed).random_raw((2, num_hashes))
        for shingles in shingle_sets:
            keys = (shingles >> np.uint64(32))[:, None]
            min_hashes = np.full(num_hashes, 2**64 - 1, np.uint64)
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                hashed = keys[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                hashed += increments
                np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
            yield (min_hashes >> np.uint64(32)).astype("<u2").tobytes()


def agreeing(
    least: int, payloads: list[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a left-by-right mask of signature pairs with ``least`` or more matching hashes."""
    signatures = np.frombuffer(b"".join(payloads), "<u2").reshape(len(payloads), -1)
    right_signatures = signatures[right]
    match_counts = [
        (right_signatures == signature).sum(axis=1, dtype=np.uint16)
        for signature in signatures[left]
    ]
    return np.array(match_counts) >= least


def overlapping(
    threshold: Fraction, payloads: list[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a left-by-right mask of set pairs with exact Jaccard similarity >= ``threshold``."""
    sizes = np.array([len(payload) // 8 for payload in payloads])
    shingles = np.frombuffer(b"".join(payloads), np.uint64)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]

    # Only shingles that occur in at least two sets need a column in the incidence matrix.
    is_run_start = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    columns = np.cumsum(is_run_start[is_shared]) - 1
    set_ids = set_ids[is_shared]
    width = columns.max(initial=-1) + 1
    intersection = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, width, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sizes), min(_COLUMN_BATCH_SIZE, width - start)), np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    union = sizes[left, None] + sizes[right] - intersection
    return intersection * threshold.denominator >= union * threshold.numerator
