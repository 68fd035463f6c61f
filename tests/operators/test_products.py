"""Test distributed dot products and nearest-neighbour search against a NumPy reference."""

import logging

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tabulark.operators import dense_products, kernels, sparse_products
from tabulark.operators.dense_products import top_k_dense_products
from tabulark.operators.neighbours import (
    DEFAULT_SEARCH_DEPTH,
    approximate_neighbours,
    nearest_neighbours,
    normalize_vectors,
)
from tabulark.operators.sparse_products import (
    top_k_sparse_products,
    compute_pair_dot_products,
)
from tabulark.sources.literal import from_rows
from tests.support import (
    assert_same_rows,
    top_k_per_row,
    cosine_similarities,
    collect_rows,
)

LARGE_ID_OFFSET = 2**40


def sparse_matrix(seed, ids=70, dims=40, density=0.12):
    """Generate a matrix of integer weights to produce many ties. NaN marks a missing entry."""
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-2, 3, (ids, dims)).astype(float)
    missing = rng.random(matrix.shape) > density
    missing[0] = missing[:, 0] = False
    missing[::2, 1] = False
    return np.where(missing, np.nan, matrix)


def entries_of(spark, matrix):
    indices = zip(*np.nonzero(~np.isnan(matrix)))
    entries = [
        (int(row), int(dim) + LARGE_ID_OFFSET, float(matrix[row, dim]))
        for row, dim in indices
    ]
    return from_rows(spark, entries, "id bigint, dim bigint, weight double")


def count_shared_dimensions(matrix):
    present = (~np.isnan(matrix)).astype(int)
    return present @ present.T


def make_vectors_df(spark, matrix):
    return from_rows(
        spark, enumerate(matrix.tolist()), "id bigint, vector array<double>"
    )


@pytest.mark.parametrize("entries_per_block", [2**23, 1024, 64])
def test_sparse_products_are_exact_for_any_block_size(spark, entries_per_block):
    matrix = sparse_matrix(1)
    entries_df = entries_of(spark, matrix)
    dots = np.nan_to_num(matrix) @ np.nan_to_num(matrix).T
    shared_dims = count_shared_dimensions(matrix)

    def collect_products(k):
        return collect_rows(
            top_k_sparse_products(
                entries_df,
                entries_df,
                k,
                decimals=6,
                entries_per_block=entries_per_block,
            )
        )

    overlapping_pairs = [(i, j) for i, j in np.argwhere(shared_dims).tolist() if i != j]
    all_products = [
        (i, j, float(dots[i, j]), int(shared_dims[i, j])) for i, j in overlapping_pairs
    ]
    assert_same_rows(collect_products(0), all_products)
    np.fill_diagonal(dots, -np.inf)
    top_k = {(i, j, dot, shared_dims[i, j]) for i, j, dot, _ in top_k_per_row(dots, 3)}
    assert top_k <= set(collect_products(3)) <= set(all_products)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "entries_per_block", [2**23, 80], ids=["all packed", "some too long"]
)
def test_computes_dot_products_for_requested_pairs(spark, entries_per_block):
    matrix = sparse_matrix(2)[:, 1:]
    dots = np.nan_to_num(matrix) @ np.nan_to_num(matrix).T
    shared_dims = count_shared_dimensions(matrix)
    pairs = [(i, j) for i in range(70) for j in range(70) if (i + j) % 3 == 0]
    pairs_df = from_rows(spark, [*pairs, (1, 999)], "id bigint, other bigint")
    expected = [(i, j, float(dots[i, j])) for i, j in pairs if shared_dims[i, j]]
    entries_df = entries_of(spark, matrix)
    result_df = compute_pair_dot_products(
        pairs_df, entries_df, entries_per_block=entries_per_block
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_vectors_are_not_replicated_per_pair(spark, monkeypatch):
    replica_counts = []
    on_each_block = sparse_products._on_each_block

    def spy(kernel, packed_df, *args):
        replica_counts.extend(
            row["count"] for row in packed_df.groupBy("id").count().collect()
        )
        return on_each_block(kernel, packed_df, *args)

    monkeypatch.setattr(sparse_products, "_on_each_block", spy)
    entries_df = entries_of(spark, np.ones((120, 60)))
    pairs_df = spark.range(120).crossJoin(spark.range(120).toDF("other"))
    result_df = compute_pair_dot_products(pairs_df, entries_df, entries_per_block=2**12)
    assert result_df.filter("dot = 60").count() == 120**2
    assert len(replica_counts) == 120 and max(replica_counts) <= 20


@pytest.mark.parametrize(
    "entries_per_block, full_dimensions", [(2**22, 0), (2**11, 70)]
)
def test_nearest_neighbours_are_exact(spark, entries_per_block, full_dimensions):
    hot_dim_only_rows = np.full((30, 40), np.nan)
    hot_dim_only_rows[:, 0] = [-1, 2, 1] * 10
    matrix = np.vstack([sparse_matrix(3), hot_dim_only_rows, np.zeros((1, 40))])
    dense_columns = np.random.default_rng(6).integers(
        -2, 3, (len(matrix), full_dimensions)
    )
    matrix = np.hstack([matrix, dense_columns])
    vectors_df = normalize_vectors(entries_of(spark, matrix))
    result_df = nearest_neighbours(vectors_df, 5, entries_per_block=entries_per_block)
    shared_dims = count_shared_dimensions(matrix)
    expected = [
        (i, j, similarity, int(shared_dims[i, j]), rank)
        for i, j, similarity, rank in top_k_per_row(
            cosine_similarities(matrix), 5, above=1e-6
        )
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_hot_dimension_tiles_emit_only_top_k_candidates(spark):
    entries_df = entries_of(spark, np.random.default_rng(7).normal(size=(1000, 1)))
    products_df = top_k_sparse_products(
        entries_df, entries_df, 2, decimals=6, entries_per_block=256
    )
    assert products_df.count() == 1000 * 2 * 4


def test_approximate_search_meets_quality_target_when_postings_exceed_default_depth(
    spark,
):
    matrix = sparse_matrix(8, ids=5 * DEFAULT_SEARCH_DEPTH, dims=30, density=0.3)[1:]
    result_df = approximate_neighbours(normalize_vectors(entries_of(spark, matrix)), 10)
    exact_top_k = top_k_per_row(cosine_similarities(matrix), 10, above=1e-6)
    assert result_df.agg(F.sum("similarity")).first()[0] >= 0.8 * sum(
        row[2] for row in exact_top_k
    )


def test_approximate_search_increases_depth_until_quality_check_passes(spark, caplog):
    matrix = sparse_matrix(4, ids=300, dims=12, density=0.8)
    similarities = cosine_similarities(matrix)
    with caplog.at_level(logging.INFO, "tabulark"):
        actual = collect_rows(
            approximate_neighbours(
                normalize_vectors(entries_of(spark, matrix)), 5, depth=2
            )
        )
    assert "At depth 2 " not in caplog.text
    assert all(
        similarity == pytest.approx(similarities[i, j])
        for i, j, similarity, _ in actual
    )
    exact_top_k = top_k_per_row(similarities, 5, above=1e-6)
    assert sum(row[2] for row in actual) >= 0.8 * sum(row[2] for row in exact_top_k)


@pytest.mark.parametrize("vectors_per_block", [4096, 8])
def test_dense_products_are_exact_with_ties_and_exclusions(spark, vectors_per_block):
    rng = np.random.default_rng(5)
    queries, targets = (rng.integers(-3, 4, (n, 3)).astype(float) for n in (60, 50))
    queries[1] = 0
    excluded = rng.random((60, 50)) < 0.3
    excluded[2], excluded[3, 2:] = True, True
    result_df = top_k_dense_products(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, targets),
        from_rows(spark, np.argwhere(excluded).tolist(), "id bigint, other bigint"),
        4,
        vectors_per_block=vectors_per_block,
    )
    expected = top_k_per_row(np.where(excluded, -np.inf, queries @ targets.T), 4)
    assert_same_rows(collect_rows(result_df), expected)


def test_low_norm_targets_are_pruned(spark, monkeypatch):
    target_counts = []
    search_blocks = dense_products._search_blocks

    def spy(queries_df, targets_df, *args):
        target_counts.append(targets_df.count())
        return search_blocks(queries_df, targets_df, *args)

    monkeypatch.setattr(dense_products, "_search_blocks", spy)
    targets_df = spark.range(1, 1001).withColumn("vector", array(1 / col("id")))
    no_exclusions_df = from_rows(spark, [], "id bigint, other bigint")
    queries_df = make_vectors_df(spark, np.ones((5, 1)))
    result_df = top_k_dense_products(
        queries_df, targets_df, no_exclusions_df, 2, vectors_per_block=10
    )
    assert {row.other for row in result_df.collect()} == {1, 2}
    assert target_counts == [10]


def test_query_replica_is_shared_across_target_blocks(spark):
    targets_df = spark.range(64).selectExpr(
        "id", "array(1D) AS vector", "int(31 + id / 2) AS block"
    )
    queries_df = make_vectors_df(spark, np.ones((5, 1))).withColumn("bar", lit(0.0))
    no_exclusions_df = from_rows(spark, [], "id bigint, other bigint")

    def count_targets(left, right):
        ones = np.ones(len(left), np.int64)
        return pa.table(
            {"id": left["id"], "other": ones * len(right), "dot": ones * 0.0}
        )

    replicas_df = dense_products._search_blocks(
        queries_df, targets_df, no_exclusions_df, range(31, 63), 1, count_targets
    )
    assert_same_rows(
        collect_rows(replicas_df), [(query_id, 32, 0.0) for query_id in range(5)] * 2
    )


def test_multi_block_kernel_returns_top_k_per_block_after_exclusions():
    thresholds = pa.nulls(1, pa.float64())
    query = pa.table({"id": [7], "vector": [[1.0]], "bar": thresholds})
    exclusions = pa.table({"id": [7], "skip": [3], "block": [1]})
    left = pa.concat_tables([query, exclusions], promote_options="default")
    vectors = [[1.0], [2.0], [3.0], [4.0]]
    right = pa.table({"id": range(4), "vector": vectors, "block": [0, 0, 1, 1]})
    assert kernels.dense_multi_block_top_k(left, right, 1, 6)["other"].to_pylist() == [
        1,
        2,
    ]


def expected_block_top_k(queries, targets, excluded, k):
    rows, columns = np.nonzero(excluded)
    ids = np.arange(len(queries))
    thresholds = pa.nulls(len(queries), pa.float64())
    vectors = pa.table({"id": ids, "vector": list(queries), "bar": thresholds})
    exclusions = pa.table({"id": rows, "skip": columns})
    left = pa.concat_tables([vectors, exclusions], promote_options="default")
    right = pa.table({"id": np.arange(len(targets)), "vector": list(targets)})
    result = kernels.dense_block_top_k(left, right, k, 6)
    scores = np.full(excluded.shape, -np.inf)
    scores[result["id"], result["other"]] = result["dot"]
    return top_k_per_row(scores, k)


@pytest.mark.parametrize("dimensions", [1, 2, 6])
@pytest.mark.parametrize("offset", [0, 3])
def test_angle_pruning_preserves_top_k_and_ties(dimensions, offset):
    rng = np.random.default_rng(dimensions)
    base_queries, targets = (
        rng.integers(-3, 4, (n, dimensions)).astype(float) for n in (200, 300)
    )
    queries = np.concatenate([base_queries, -base_queries]) + offset
    excluded = rng.random((400, 300)) < rng.random((400, 1))
    for shifted_targets in (targets, targets - 4):
        expected = top_k_per_row(
            np.where(excluded, -np.inf, queries @ shifted_targets.T), 5
        )
        assert expected_block_top_k(queries, shifted_targets, excluded, 5) == expected


def test_equal_norm_targets_are_pruned_by_angle(monkeypatch):
    score_counts = []
    largest_cells = kernels._largest_cells

    def spy(scores, *args):
        score_counts.append(scores.size)
        return largest_cells(scores, *args)

    monkeypatch.setattr(kernels, "_largest_cells", spy)
    rng = np.random.default_rng(2)
    queries = rng.normal(1, 0.2, (500, 4))
    targets = rng.normal(size=(2000, 4))
    targets /= np.linalg.norm(targets, axis=1, keepdims=True)
    actual = expected_block_top_k(queries, targets, np.zeros((500, 2000), bool), 3)
    assert_same_rows(actual, top_k_per_row(queries @ targets.T, 3))
    assert sum(score_counts) < 500 * 2000 / 4
