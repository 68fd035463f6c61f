from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import create_map, lit

from tabulark.llm import substrings
from tabulark.llm.substrings import count_repeats_by_length, with_repeats_removed
from tests.llm.brute_force import (
    WHITESPACE_TOKEN_PATTERN,
    ngrams,
    remove_repeated_ngrams,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def assert_matches_brute_force(actual_rows, input_rows, window):
    expected = remove_repeated_ngrams([text for _, text in input_rows], window)
    assert_same_rows(
        [
            (
                row.doc_id,
                row.n_words,
                WHITESPACE_TOKEN_PATTERN.findall(row.kept_text or ""),
            )
            for row in actual_rows
        ],
        [(doc_id, *result) for (doc_id, _), result in zip(input_rows, expected)],
    )
    for row in actual_rows:
        removed_count = sum(end - start for start, end in row.removed_spans)
        assert row.n_words - removed_count == len(
            WHITESPACE_TOKEN_PATTERN.findall(row.kept_text or "")
        )


@pytest.mark.parametrize("window", [1, 17, 35])
def test_removes_repeats_within_and_across_blocks(spark, window):
    rows = list(enumerate(generate_text(seed, 150, vocabulary=2) for seed in range(30)))
    for length in (16, 17, 34, 35, 36, 90):
        passage = generate_text(f"shared {length}", length)
        rows += [
            (len(rows), passage),
            (len(rows) + 1, f"{generate_text(length, 9)}\n{passage}  end"),
        ]
    rows.append((99, "la " * 36))
    result_df = with_repeats_removed(
        make_texts_df(spark, rows).repartition(3), window, block_bytes=900
    )
    assert_matches_brute_force(result_df.collect(), rows, window)


def test_preserves_whitespace_and_windows_whose_halves_only_repeat_separately(spark):
    first = generate_text(1, 15)
    second = generate_text(2, 15)
    shared = generate_text(3, 16)
    texts = [f"{first} {second}", first, second, f" a\t{shared}\n\nb ", shared]
    result_df = with_repeats_removed(
        make_texts_df(spark, enumerate(texts)), 16
    ).orderBy("doc_id")
    assert [row.kept_text for row in result_df.collect()] == [*texts[:3], " a\tb ", ""]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    documents_df = with_conflicting_columns(
        make_texts_df(spark, EDGE_CASE_ROWS), "n_words", "size", "place"
    )
    result_df = with_repeats_removed(
        documents_df.withColumn("tags", create_map(lit(1), "text")), 35
    )
    rows = result_df.collect()
    assert_matches_brute_force(rows, EDGE_CASE_ROWS, 35)
    assert_conflicting_columns_preserved(rows)
    assert all((row.kept_text is None) == (row.text is None) for row in rows)


def test_window_length_doubles_until_no_repeats_remain(spark):
    texts = [
        generate_text(1, 45),
        generate_text(1, 45) + " " + generate_text(2, 12),
        generate_text(2, 12),
    ]
    counts_by_length = {
        n: Counter(w for t in texts for w in ngrams(t.split(), n)) for n in (10, 20, 40)
    }
    expected = [
        (n, sum(c for c in counts.values() if c > 1))
        for n, counts in counts_by_length.items()
    ]
    assert (
        sorted(
            collect_rows(
                count_repeats_by_length(make_texts_df(spark, enumerate(texts)), 10)
            )
        )
        == expected
    )


def test_window_lengths_include_target_and_at_most_double_each_step():
    for window in range(1, 300):
        lengths = [
            length
            for length, _ in zip(substrings._iter_window_lengths(window), range(9))
        ]
        assert window in lengths
        assert all(
            previous < current <= 2 * previous
            for previous, current in zip(lengths, lengths[1:])
        )


def test_bucket_streams_responses_for_hot_fingerprint_with_bounded_buffering(
    monkeypatch,
):
    monkeypatch.setattr(substrings, "_ROWS_BETWEEN_ANSWERS", 8)
    block_fingerprints = [[7] for _ in range(500)]
    (
        block_fingerprints[0],
        block_fingerprints[1],
        block_fingerprints[250],
        block_fingerprints[-1],
    ) = ([1, 2, 7], [3], [3, 4], [2, 3, 5])
    responses, pending_counts = [], []

    def iter_requests():
        for block, fingerprints in enumerate(block_fingerprints):
            pending_counts.append(block - len(responses))
            payload = np.array(fingerprints, np.uint32).tobytes()
            yield pa.record_batch(
                {"block": [block], "bucket": [0], "payload": [payload]}
            )

    for batch in substrings._iter_bucket_responses(iter_requests(), np.uint32):
        responses += [(row["block"], list(row["payload"])) for row in batch.to_pylist()]
    counts = Counter(fingerprint for row in block_fingerprints for fingerprint in row)
    assert sorted(responses) == list(
        enumerate([counts[f] > 1 for f in row] for row in block_fingerprints)
    )
    assert max(pending_counts) < 20
