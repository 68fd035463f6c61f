import random
import sys

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulark.llm.bpe import Tokenizer, with_decoded_bytes, with_tokens
from tabulark.llm.pieces import SPLIT_PATTERN, character_classes, split
from tabulark.sources.literal import from_rows
from tests.llm.brute_force import build_tiktoken_encoding, sha256
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_texts_df,
    with_conflicting_columns,
)

CHARACTER_CLASSES = character_classes()

texts = st.lists(
    st.text("  \n\t'''stvrelmdS1²!é \x1c\x85漢😀", max_size=16), max_size=8
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@settings(deadline=None, max_examples=500)
@given(texts)
def test_pretokenization_matches_split_pattern(texts):
    pieces, offsets = split(texts, CHARACTER_CLASSES)
    actual = [pieces[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        [m.encode() for m in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]


@settings(deadline=None)
@given(texts)
def test_token_ids_match_tiktoken_and_round_trip(tokenizer, encoding, texts):
    for text, ids in zip(texts, tokenizer.encode(texts), strict=True):
        assert ids.tolist() == encoding.encode_ordinary(text)
        assert tokenizer.decode(ids) == text.encode()


def test_tokenization_matches_tiktoken_across_unicode_planes(tokenizer, encoding):
    # The contraction is a single token after a letter or number, but not after any other symbol.
    code_points = [
        code for code in range(0, sys.maxunicode, 17) if not 0xD800 <= code < 0xE000
    ]
    text = "".join(f"{chr(code)}'s " for code in code_points)
    assert np.array_equal(tokenizer.encode([text])[0], encoding.encode_ordinary(text))


@settings(deadline=None)
@given(st.lists(st.text("aeinrst", max_size=20), min_size=3, max_size=3))
def test_join_is_associative_and_matches_encoding_concatenated_text(tokenizer, parts):
    first, second, third = (tokenizer.encode_bytes(part.encode()) for part in parts)
    join = tokenizer.join
    expected = tokenizer.encode_bytes("".join(parts).encode())
    assert (
        join(join(first, second), third) == join(first, join(second, third)) == expected
    )


@pytest.mark.parametrize("seed", range(8))
def test_window_expansion_handles_arbitrary_merge_order(seed):
    rng = random.Random(seed)
    merges = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*map(bytes, zip(range(256))), *merges])
    }
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 300))) for _ in range(100)]
    texts += ["a" * 999, "b" + "ab" * 500]
    expected = build_tiktoken_encoding(ranks).encode_ordinary_batch(texts)
    assert [ids.tolist() for ids in Tokenizer(ranks).encode(texts)] == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark, tokenizer, encoding):
    documents_df = with_conflicting_columns(
        make_texts_df(spark, [*EDGE_CASE_ROWS, (8, "<|endoftext|>")]), "token_ids"
    )
    rows = with_decoded_bytes(with_tokens(documents_df, tokenizer), tokenizer).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert row.token_ids == encoding.encode_ordinary(row.text or "")
        assert row.ids_sha256 == sha256(np.array(row.token_ids, "<u4"))
        assert row.decoded == (row.text or "").encode()


def test_null_array_decodes_to_empty_bytes(spark, tokenizer):
    null_df = from_rows(spark, [(None,)], "token_ids array<int>")
    assert with_decoded_bytes(null_df, tokenizer).first().decoded == b""


def test_vocabulary_must_contain_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})
