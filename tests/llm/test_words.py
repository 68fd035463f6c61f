import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulark.llm.batches import iter_chunk_slices
from tabulark.llm.words import NOT_ALPHANUMERIC, Words, window_hashes
from tests.llm.brute_force import (
    WORD_PATTERN,
    WHITESPACE_TOKEN_PATTERN,
    ascii_lower,
    ngrams,
)

texts = st.lists(st.text("aaaB é\x00\n\x0b_ ", max_size=40), max_size=6)


@settings(deadline=None)
@given(texts)
def test_tokenization_matches_reference_regex(texts):
    encoded_texts = [text.encode() for text in texts]
    for words, expected in (
        (
            Words(encoded_texts),
            [WHITESPACE_TOKEN_PATTERN.findall(text) for text in texts],
        ),
        (
            Words(encoded_texts, NOT_ALPHANUMERIC, lower=True),
            [WORD_PATTERN.findall(ascii_lower(t)) for t in texts],
        ),
    ):
        assert words.counts.tolist() == [len(tokens) for tokens in expected]
        assert words.to_arrow().to_pylist() == [
            token.encode() for tokens in expected for token in tokens
        ]


@settings(deadline=None)
@given(texts, st.integers(1, 5))
def test_window_hashes_are_equal_iff_ngrams_are_equal(texts, length):
    words = Words([text.encode() for text in texts])
    word_ngrams = ngrams(words.to_arrow().to_pylist(), length)
    hashes = window_hashes(words.hashes(), length).tolist()
    assert (
        len(set(zip(word_ngrams, hashes, strict=True)))
        == len(set(word_ngrams))
        == len(set(hashes))
    )


def test_long_words_are_hashed_without_truncation():
    first, second = b"a" * 8, b"b" * 8
    words = [
        first + second,
        second + first,
        first * 500,
        first * 250 + second + first * 249,
    ]
    assert len(np.unique(Words(words).hashes())) == 4


def test_chunks_are_bounded_and_cover_every_row():
    values = pa.array(["a" * 100, None, "b" * 5000, "", "c" * 100, "d" * 100])
    assert list(iter_chunk_slices(values, 300)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
