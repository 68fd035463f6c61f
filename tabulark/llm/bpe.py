"""Byte-level BPE encoding and decoding by tree reduction.

Encodings form a monoid: the encoding of two concatenated byte strings is the ``join`` of their
encodings. Each pre-token (a match of the split pattern) is therefore encoded by recursively halving
it down to single bytes and joining the results. Between pre-tokens, and when decoding, the join is
plain concatenation.

Why a join can terminate early: two tokens are *compatible* if re-encoding their bytes yields the
same two tokens. A sequence is the encoding of its bytes if and only if all adjacent pairs are
compatible, because the first merge across any token boundary would also occur for that pair alone.
Both halves and a re-encoded window are internally compatible, so once the pairs at both window
boundaries are also compatible, no token outside the window can change.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import struct
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabulark.filesystem import PathLike
from tabulark.functions.columns import column
from tabulark.llm.batches import (
    as_bytes,
    flat_values,
    to_list_array,
    lengths_to_offsets,
    with_computed_columns,
)
from tabulark.llm.pieces import character_classes, split

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Capacity per cache, measured as total key length plus a fixed per-entry overhead: about 50 MB.
_CACHE_SIZE = 2**23
_CACHE_ENTRY_OVERHEAD = 20
_DECODE_LEAF_SIZE = 512

Tokens = tuple[int, ...]


class Tokenizer:
    """Byte-level BPE tokenizer that uses merge ranks as token ids and has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._classes = character_classes()

    @classmethod
    def from_file(cls, path: PathLike | None = None) -> Tokenizer:
        """Load a file with one Base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    "Name a file of ranks, or set TOKENIZER_DIR to its folder"
                )
            path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        entries = [
            line.split() for line in Path(path).read_bytes().splitlines() if line
        ]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def __getstate__(self) -> dict:
        """Exclude caches from serialization; each task builds its own."""
        return {"_ranks": self._ranks, "_classes": self._classes}

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text as an array of little-endian uint32 token ids."""
        pretokens, text_offsets = split(texts, self._classes)
        dict_encoded = pretokens.dictionary_encode()
        packed_ids = list(
            map(self._pieces.__getitem__, dict_encoded.dictionary.to_pylist())
        )
        lengths = np.fromiter(map(len, packed_ids), np.int64) // 4
        unique_encodings = to_list_array(
            np.frombuffer(b"".join(packed_ids), "<u4"), lengths
        )
        ids, token_counts = flat_values(unique_encodings.take(dict_encoded.indices))
        return np.split(ids, lengths_to_offsets(token_counts)[text_offsets])[1:-1]

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, raising ``KeyError`` for out-of-vocabulary ids."""
        if len(ids) <= _DECODE_LEAF_SIZE:
            return b"".join(map(self._spellings.__getitem__, ids.tolist()))
        mid = len(ids) // 2
        return self.decode(ids[:mid]) + self.decode(ids[mid:])

    def encode_bytes(self, data: bytes) -> Tokens:
        """Encode bytes without pre-tokenization by recursively encoding and joining both halves."""
        if len(data) <= 1:
            return (self._ranks[data],) if data else ()
        mid = len(data) // 2
        return self.join(self._halves[data[:mid]], self._halves[data[mid:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings, re-encoding a window that doubles until its boundaries are stable."""
        if not left or not right:
            return left + right
        window_cache = self._windows
        left_size = right_size = 1
        while True:
            window = window_cache[left[-left_size:] + right[:right_size]]
            if (
                left_size < len(left)
                and window_cache[boundary := (left[-left_size - 1], window[0])]
                != boundary
            ):
                left_size *= 2
            elif (
                right_size < len(right)
                and window_cache[boundary := (window[-1], right[right_size])]
                != boundary
            ):
                right_size *= 2
            else:
                return left[:-left_size] + window + right[right_size:]

    @cached_property
    def _spellings(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self._ranks.items()}

    @cached_property
    def _pieces(self) -> _BoundedCache:
        return _BoundedCache(self._encode_piece)

    @cached_property
    def _halves(self) -> _BoundedCache:
        return _BoundedCache(self.encode_bytes)

    @cached_property
    def _windows(self) -> _BoundedCache:
        return _BoundedCache(self._reencode)

    def _encode_piece(self, data: bytes) -> bytes:
        tokens = (
            (self._ranks[data],) if data in self._ranks else self.encode_bytes(data)
        )
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _reencode(self, window: Tokens) -> Tokens:
        """Run BPE on a window's bytes, merging the lowest-ranked pair first (leftmost on ties)."""
        data = b"".join(map(self._spellings.__getitem__, window))
        size, get_rank = len(data), self._ranks.get
        # Both lists are indexed by token start offset. A token's end is set to None when it is
        # merged into its predecessor.
        ends: list[int | None] = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            mid = ends[start]
            if mid is None or ends[mid] != end:
                continue
            ends[start], ends[mid], prev_starts[end] = end, None, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, ends[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends[:size]) if end]
        )


class _BoundedCache(dict):
    """Memoization cache that evicts all entries when it reaches capacity."""

    def __init__(self, func: Callable) -> None:
        self._function = func
        self._room = _CACHE_SIZE

    def __missing__(self, key):
        result = self._function(key)
        if self._room <= 0:
            self.clear()
            self._room = _CACHE_SIZE
        self._room -= len(key) + _CACHE_ENTRY_OVERHEAD
        self[key] = result
        return result


def with_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Tokenize a text column. Null text produces no tokens, and invalid UTF-8 is read as U+FFFD.

    Each row, including duplicates, is encoded independently and without truncation. Output columns
    overwrite existing columns of the same name.

    Returns:
        The documents with ``token_ids`` and their checksum ``ids_sha256``, computed over
        little-endian 32-bit integers. If ``decode`` is set, a ``decoded`` column holds the bytes
        decoded from those ids in the same pass, for round-trip verification.
    """

    def encode_batch(texts: pa.Array) -> list:
        encoded = tokenizer.encode(
            [text.decode(errors="replace") for text in as_bytes(texts)]
        )
        ids = to_list_array(
            np.concatenate(encoded).astype(np.int32), [len(row) for row in encoded]
        )
        columns = [ids, [hashlib.sha256(row).hexdigest() for row in encoded]]
        return (
            [*columns, [tokenizer.decode(row) for row in encoded]]
            if decode
            else columns
        )

    output_ddl = "token_ids array<int>, ids_sha256 string" + (
        ", decoded binary" if decode else ""
    )
    return with_computed_columns(docs, [column(text_col)], encode_batch, output_ddl)


def with_decoded_bytes(
    df: DataFrame, tokenizer: Tokenizer, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token id arrays into a binary ``decoded`` column. Null arrays yield empty bytes.

    The output is binary because a slice of an encoding may end partway through a character.
    """

    def decode_batch(id_lists: pa.Array) -> list:
        ids, lengths = flat_values(id_lists)
        return [
            [
                tokenizer.decode(row)
                for row in np.split(ids, lengths_to_offsets(lengths)[1:-1])
            ]
        ]

    return with_computed_columns(df, [column(ids_col)], decode_batch, "decoded binary")
