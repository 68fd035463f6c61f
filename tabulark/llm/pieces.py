"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

The pieces are the matches of ``SPLIT_PATTERN``. Their boundaries are computed in batches from the
classes of adjacent characters, which is several times faster than running the regex.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import tiktoken

from tabulark.llm.batches import to_binary_array, lengths_to_offsets

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class, as tiktoken's regex defines them.

    Regex engines follow different Unicode versions and disagree on thousands of letters, so the
    classes come from the engine that the vocabularies are built for. An encoding with only
    single-byte tokens returns exactly the bytes that its pattern matches.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([code]): code for code in range(256)}
    class_lookup = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_WHITE, r"\s"),
    ):
        encoding = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
        class_lookup[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return class_lookup


def split(
    texts: Sequence[str], class_lookup: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 pieces and offsets: each text's first piece index, then the total count."""
    joined = "".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    classes = class_lookup[code_points]
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True

    # A piece is a run of one character class. The last whitespace character before another run is
    # split off, and is prepended to that run if it is a plain space.
    is_last_whitespace = (
        (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_text_start[1:-1]
    )
    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= (classes[:-1] != classes[1:]) & (
        code_points[:-1] != ord(" ")
    )
    is_piece_start[:-2] |= is_last_whitespace

    apostrophes = np.flatnonzero(is_piece_start[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_piece_start[matches + 1], is_piece_start[matches + len(contraction)] = (
            False,
            True,
        )

    data = np.frombuffer(joined.encode() + b" ", np.uint8)
    byte_offsets = np.flatnonzero(data >> 6 != 0b10)
    piece_starts = np.flatnonzero(is_piece_start)
    pieces = to_binary_array(data, byte_offsets[piece_starts])
    return pieces, np.searchsorted(piece_starts, text_offsets)
