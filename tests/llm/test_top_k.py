import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tabulark.llm import top_k
from tabulark.llm.top_k import quantize_vector, top_inner_products
from tabulark.sources.literal import from_rows
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, evaluate_column_function, collect_rows

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query_vector in queries:
        scores = [
            (-sum(a * b for a, b in zip(query_vector, candidate_vector)), candidate_id)
            for candidate_id, candidate_vector in candidates
            if candidate_id != query_id
        ]
        for rank, (negated_score, candidate_id) in enumerate(
            sorted(scores)[:k], start=1
        ):
            yield query_id, rank, candidate_id, -negated_score


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("block_cells", [2**19, 160])
def test_search_is_exact_with_ties_duplicates_and_widely_varying_norms(
    spark, block_cells
):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (700, 4)) * rng.choice([1, 1, 3, 10**8 + 7], (700, 1))
    vectors[::3], vectors[14] = vectors[1], 0
    rows = list(enumerate(vectors.tolist()))
    queries_df, candidates_df = (
        from_rows(spark, subset, SCHEMA) for subset in (rows[::7], rows)
    )
    result_df = top_inner_products(
        queries_df, candidates_df, 5, block_cells=block_cells
    )
    assert_same_rows(collect_rows(result_df), brute_force_top_k(rows[::7], rows, 5))


def test_prunes_most_pairs_before_exact_scoring(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(8000, 32)) * 900 / np.arange(1, 33)).astype(np.int64)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    columns = {
        "id": range(8000),
        "vector": list(vectors),
        "length": np.linalg.norm(vectors, axis=1),
    }
    table = pa.table(columns)
    directions = np.eye(32)[:, :8]
    queries, candidates = (
        top_k._SketchedVectors.of(rows, directions) for rows in (table[::80], table)
    )

    pair_counts = []
    exact_products = top_k._exact_products

    def spy_exact_products(left, left_indices, right, right_indices):
        pair_counts.append(len(left_indices))
        return exact_products(left, left_indices, right, right_indices)

    monkeypatch.setattr(top_k, "_exact_products", spy_exact_products)
    result = top_k._scan_candidates(queries, np.full(100, -np.inf), candidates, 1)
    scores = np.where(
        queries.ids[:, None] == candidates.ids, -(2**62), queries.values @ vectors.T
    )
    assert result["score"].to_pylist() == scores.max(axis=1).tolist()
    assert sum(pair_counts) < 0.1 * scores.size


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [(1, [1, 2]), (2, []), (3, [-5]), (-4, [0, 0, 9])]
    edge_case_rows = [
        (1, [1, 2]),
        (None, [9, 9]),
        (5, None),
        (6, [7, None]),
        (7, [2**40]),
    ]
    vectors_df = with_conflicting_columns(
        from_rows(spark, valid_rows + edge_case_rows, SCHEMA),
        "rank",
        "score",
        "id",
        "length",
    )
    result_df = top_inner_products(vectors_df, vectors_df, 5)
    assert_same_rows(
        collect_rows(result_df), brute_force_top_k(valid_rows, valid_rows, 5)
    )


def test_quantize_vector_floors_components_and_nulls_invalid_values(spark):
    vectors = [[0.5, -0.001, float("inf"), float("nan"), None, 3e38], None]
    actual = evaluate_column_function(
        spark, lambda name: quantize_vector(col(name), 256), "array<float>", vectors
    )
    assert actual == [[128, -1, None, None, None, None], None]
