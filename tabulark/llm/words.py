"""Tokenize a batch of texts into NumPy arrays of word offsets, hashes and spans."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabulark.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class Spans(NamedTuple):
    """Sorted word spans, each with a text index and a half-open ``[start, end)`` word range."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Words:
    """A tokenized batch of texts, with words indexed from 0 across the whole batch.

    Attributes:
        data: Concatenated bytes of all texts, each surrounded by spaces.
        text_starts: Byte offset of each text in ``data``.
        starts, ends: Start and end byte offsets of each word in ``data``.
        bounds: Index of each text's first word, followed by the total word count.
        counts: Number of words in each text.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITE_SPACE,
        *,
        lower: bool = False,
    ) -> None:
        joined = b" ".join([b"", *texts, b" " * 8])
        joined = joined.lower() if lower else joined
        is_word_byte = bytes(code not in separators for code in range(256))
        self.data = np.frombuffer(joined, np.uint8)
        self._inside = np.frombuffer(joined.translate(is_word_byte), bool)
        word_boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_bounds = lengths_to_offsets(chunk_counts)
        offsets = np.repeat(self.starts - 8 * chunk_bounds[:-1], chunk_counts)
        offsets += np.arange(0, 8 * chunk_bounds[-1], 8)
        remaining = np.repeat(self.ends, chunk_counts) - offsets
        values = mix_hashes(
            self._read(offsets, np.minimum(remaining, 8))
        ) + remaining.view(np.uint64)
        prefix_sums = np.cumsum(mix_hashes(values))[chunk_bounds[1:] - 1]
        return np.diff(prefix_sums, prepend=np.uint64(0))

    def stem_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``length`` bytes. Requires ``length <= 8``."""
        return mix_hashes(
            self._read(self.starts, np.minimum(self.ends - self.starts, length))
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def cover(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Merge overlapping or adjacent word spans within each text."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        text_indices = np.searchsorted(self.bounds, starts, "right") - 1
        is_start = np.ones(len(starts), bool)
        is_start[1:] = (starts[1:] > max_ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return Spans(
            text_indices[is_start], starts[is_start], max_ends[np.roll(is_start, -1)]
        )

    def spans_by_text(self, spans: Spans) -> pa.Array:
        """Group spans by text, with zero-based word indices relative to that text."""
        base_indices = self.bounds[spans.texts]
        pairs = pa.StructArray.from_arrays(
            [spans.starts - base_indices, spans.ends - base_indices], ["start", "end"]
        )
        return to_list_array(
            pairs, np.bincount(spans.texts, minlength=len(self.counts))
        )

    def _read(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read one to eight bytes at each offset into a uint64."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[offsets] << (64 - 8 * lengths).view(np.uint64)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place, so each output bit depends on every input bit."""
    values ^= values >> np.uint64(30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``length`` hashes by combining the hashes of its halves."""
    multiplier = np.uint64(_GOLDEN_RATIO_64 * (2 * seed + 1) % 2**64)
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = mix_hashes(hashes[:-step] * multiplier + hashes[step:])
        window_size += step
    return hashes
