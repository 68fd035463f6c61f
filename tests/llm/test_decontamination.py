import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulark.llm.decontamination import (
    find_longest_matches,
    with_contamination,
    drop_contaminated,
)
from tabulark.llm.inputs import BENCHMARK
from tabulark.llm.suffix_arrays import sort_suffixes
from tabulark.sources.literal import from_rows
from tests.llm.brute_force import benchmark_hits, common_runs
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows

BENCHMARK_ITEMS = [
    *(
        (number, generate_text(f"item {number}", number, vocabulary=3))
        for number in range(3, 13)
    ),
    (20, "Where, oh WHERE, is É?"),
    (20, "a second text of one item"),
    (None, "an item without an id"),
    (21, "la " * 9),
    (22, "?!"),
    (23, None),
    (24, "nowhere"),
]
ROWS = [
    *enumerate(generate_text(seed, 25, vocabulary=4) for seed in range(25)),
    (30, "so... where-oh-where is É"),
    (31, "where oh where is é"),
    (32, "An item without an ID."),
    (33, "a second text"),
    (34, "of one item"),
    (35, "la " * 30),
]


def extract_hits(rows):
    return [
        (
            row.doc_id,
            row.n_words,
            [n for span in row.hit_spans for n in range(*span)],
            row.item_ids,
        )
        for row in rows
    ]


def expected_hits(rows, items, ngram_size):
    hits = benchmark_hits([text for _, text in rows], items, ngram_size)
    return [
        (doc_id, num_words, sorted(positions), ids)
        for (doc_id, _), (num_words, positions, ids) in zip(rows, hits)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert sort_suffixes(np.array(symbols)).tolist() == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 400, "part_bytes": 500}])
def test_finds_all_shared_ngrams_regardless_of_sharding(spark, sizes):
    benchmark_df = from_rows(spark, BENCHMARK_ITEMS, BENCHMARK.schema)
    result_df = with_contamination(
        make_texts_df(spark, ROWS).coalesce(2), benchmark_df, 5, **sizes
    )
    assert "Exchange" not in get_query_plan(result_df)
    rows = result_df.collect()
    assert_same_rows(extract_hits(rows), expected_hits(ROWS, BENCHMARK_ITEMS, 5))
    for row in rows:
        match_lengths = [
            run[0] for _, item in BENCHMARK_ITEMS for run in common_runs(item, row.text)
        ]
        assert row.longest_match == max(match_lengths, default=0)


def test_finds_first_occurrence_of_longest_match_per_item(spark):
    expected = {}
    for item_id, item in BENCHMARK_ITEMS:
        for doc_id, text in ROWS:
            for length, item_start, text_start in common_runs(item, text):
                match = (-length, item_start, doc_id, text_start)
                expected[item_id] = min(match, expected.get(item_id, match))
    benchmark_df = from_rows(spark, BENCHMARK_ITEMS, BENCHMARK.schema)
    result_df = find_longest_matches(
        make_texts_df(spark, ROWS[::-1]), benchmark_df, shard_bytes=400, part_bytes=900
    )
    assert_same_rows(
        collect_rows(result_df), [(key, -m[0], *m[1:]) for key, m in expected.items()]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    items = [
        (1, "ONE"),
        (2, generate_text(1, 30)),
        (3, generate_text(4, 3000)),
        (4, "x" * 99_999),
    ]
    documents_df = with_conflicting_columns(
        make_texts_df(spark, EDGE_CASE_ROWS), "hit_spans", "item_ids"
    )
    benchmark_df = with_conflicting_columns(from_rows(spark, items, BENCHMARK.schema))
    rows = with_contamination(documents_df, benchmark_df, 10).collect()
    assert_same_rows(extract_hits(rows), expected_hits(EDGE_CASE_ROWS, items, 10))
    assert_conflicting_columns_preserved(rows)

    clean_df = drop_contaminated(documents_df, benchmark_df, 10)
    assert clean_df.dtypes == documents_df.dtypes
    assert_same_rows(
        collect_rows(clean_df["doc_id", "text"]),
        [r[:2] for r in rows if not r.hit_spans],
    )
    assert drop_contaminated(documents_df, benchmark_df.limit(0), 10).count() == len(
        EDGE_CASE_ROWS
    )
