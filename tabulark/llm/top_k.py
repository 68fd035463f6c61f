"""Exact top-k inner product search over integer vectors.

Candidates are scanned by descending L2 norm. By the Cauchy-Schwarz inequality, a query can stop
once its norm times the candidate norm falls below its k-th best score. Until then, pairs are pruned
using an upper bound: their partial inner product along the top singular vectors plus the product
of their residual norms. Only the remaining pairs are scored exactly, using integer arithmetic.

Each query is first scored against the highest-norm candidates to obtain a score threshold, then
routed only to the candidate bands whose upper bound meets it. Each task holds one candidate band
and one query block in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tabulark.functions.columns import column
from tabulark.llm.batches import flat_values
from tabulark.operators.ordering import top_per_group, with_row_number
from tabulark.session import get_shuffle_partitions
from tabulark.storage import materialize, drop_scratch_tables

_FIRST_BAND_SIZE = 256
_NUM_NORM_SAMPLES = 256
_LEADING_ENERGY_FRACTION = 0.85
_SCAN_BATCH_SIZE = 256
_CELLS_PER_BATCH = 2**20
# Relative tolerance that covers floating-point error in the upper bounds.
_BOUND_TOLERANCE = 1e-9
# Up to this norm, inner products and their partial sums cannot overflow int64.
_MAX_NORM = 2.0**31

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


class _SketchedVectors(NamedTuple):
    """Vectors and their sketches (projected coordinates followed by the residual norm)."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    sketches: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, basis: np.ndarray) -> _SketchedVectors:
        values = _to_matrix(rows["vector"], len(basis))
        norms = np.asarray(rows["length"])
        coords = values.astype(float) @ basis
        residual_sq = (
            np.maximum(norms**2 - (coords**2).sum(axis=1), 0)
            + _BOUND_TOLERANCE * norms**2
        )
        sketches = np.column_stack([coords, np.sqrt(residual_sq)])
        return cls(np.asarray(rows["id"]), values, norms, sketches)


def quantize_vector(vector: Column, scale: int) -> Column:
    """Map components to ``floor(scale * x)``. Null, non-finite or out-of-range values give null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) <= _MAX_NORM, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "vector",
    block_cells: int = 2**19,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, excluding its own id.

    Ties are broken by ascending id. Rows are dropped if the id, the vector or any component is
    null, or if the norm exceeds 2**31, since scores could overflow. Vectors with fewer dimensions
    are zero-padded. Rows are deduplicated, and queries with the same id share one ranking.

    Args:
        block_cells: Number of vector components per candidate band or query block.

    Returns:
        A DataFrame with ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    queries = materialize(_filter_valid_vectors(queries, key, vector))
    # Keep the k + 1 smallest ids per distinct vector: they win ties, and one may be a self-match.
    pruned_df = top_per_group(
        _filter_valid_vectors(candidates, key, vector), ["vector"], ["id"], k + 1
    )
    pruned_df = materialize(pruned_df.drop("rank"))
    (query_count, query_dims), (candidate_count, candidate_dims) = (
        df.agg(F.count("*"), F.max(size("vector"))).first()
        for df in (queries, pruned_df)
    )
    dimensions = max(query_dims or 1, candidate_dims or 1)
    basis = _top_singular_vectors(pruned_df, dimensions)

    rows_per_block = max(block_cells // dimensions, 1)
    block_count = query_count // rows_per_block + 1
    first_band_size = max(min(_FIRST_BAND_SIZE, rows_per_block), k + 1)
    # Size bands to fit in task memory and give every task a tile (one block-band pair).
    rows_per_task = (
        candidate_count * block_count // get_shuffle_partitions(queries.sparkSession)
    )
    band_size = max(min(rows_per_block, rows_per_task), first_band_size)
    ordered_df = with_row_number(
        pruned_df, [desc("length"), "id", "vector"], "place", start=0
    )
    drop_scratch_tables(pruned_df)
    band = greatest(floor((col("place") - first_band_size) / band_size) + 1, lit(0))
    bands = ordered_df.select("id", "vector", "length", band.alias("band"))
    band_count = 1 + math.ceil(max(candidate_count - first_band_size, 0) / band_size)
    blocks = queries.withColumn("block", pmod(xxhash64("id"), block_count))

    block_ids = explode(sequence(lit(0).cast("bigint"), lit(block_count - 1)))
    first_band = bands.filter(col("band") == 0).withColumn("block", block_ids)
    initial_queries = blocks.withColumns(
        {"floor": lit(-math.inf), "band": lit(0).cast("bigint")}
    )
    initial_matches = materialize(
        _select_top_k(_search_bands(initial_queries, first_band, basis, k), k)
    )
    thresholds = initial_matches.filter(col("rank") == k).select(
        col("query_id").alias("id"), "score"
    )
    threshold = coalesce(col("score").cast("double"), lit(-math.inf))
    routed_queries = (
        blocks.join(thresholds, "id", "left")
        .withColumn("floor", threshold)
        .withColumn("reach", _count_candidate_bands(bands, band_count))
        .filter(col("reach") > 1)
        .withColumn("band", explode(sequence(lit(1), col("reach") - 1)))
    )
    target_bands = bands.join(routed_queries.select("block", "band").distinct(), "band")
    return _select_top_k(
        initial_matches.drop("rank").union(
            _search_bands(routed_queries, target_bands, basis, k)
        ),
        k,
    )


def _filter_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    values = column(vector).cast("array<bigint>")
    squared_norm = aggregate(
        values, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vectors = rows.select(
        column(key).cast("bigint").alias("id"),
        values.alias("vector"),
        sqrt(squared_norm).alias("length"),
    )
    return vectors.filter(
        col("id").isNotNull() & (col("length") <= _MAX_NORM)
    ).distinct()


def _top_singular_vectors(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Return the right singular vectors that capture most of the energy, using the Gram matrix."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimensions, dimensions))
        step = _CELLS_PER_BATCH // dimensions + 1
        for batch in batches:
            for start in range(0, len(batch), step):
                values = _to_matrix(
                    batch["vector"][start : start + step], dimensions
                ).astype(float)
                gram += values.T @ values
        flat_indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch({"cell": flat_indices, "value": gram.flat[flat_indices]})

    partials = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    totals = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((dimensions, dimensions))
    gram.flat[np.asarray(totals["cell"])] = np.asarray(totals["value"])
    eigvals, eigvecs = np.linalg.eigh(gram)
    num_components = (
        np.searchsorted(
            np.cumsum(eigvals[::-1]), _LEADING_ENERGY_FRACTION * eigvals.sum()
        )
        + 1
    )
    return eigvecs[:, ::-1][:, :num_components].copy()


def _count_candidate_bands(bands: DataFrame, count: int) -> Column:
    """Bound the number of bands that can meet a query's threshold, using sampled band norms."""
    stride = math.ceil(count / _NUM_NORM_SAMPLES)
    samples = bands.groupBy(floor(col("band") / stride)).agg(F.max("length")).collect()
    max_norms = lit([norm * (1 + _BOUND_TOLERANCE) for _, norm in samples]).cast(
        "array<double>"
    )
    eligible_norms = F.filter(
        max_norms, lambda norm: norm * col("length") >= col("floor")
    )
    return least(size(eligible_norms).cast("bigint") * stride, lit(count))


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    ranked_df = top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _search_bands(
    queries: DataFrame, bands: DataFrame, basis: np.ndarray, k: int
) -> DataFrame:
    """Return each query's top matches among candidates with the same ``block`` and ``band``."""

    def search_tile(block: pa.Table, band: pa.Table) -> pa.Table:
        sort_keys = [("length", "descending"), ("id", "ascending")]
        candidates = _SketchedVectors.of(band.sort_by(sort_keys), basis)
        batches = (
            block.slice(start, _SCAN_BATCH_SIZE)
            for start in range(0, len(block) or 1, _SCAN_BATCH_SIZE)
        )
        return pa.concat_tables(
            _scan_candidates(
                _SketchedVectors.of(batch, basis),
                np.asarray(batch["floor"]).copy(),
                candidates,
                k,
            )
            for batch in batches
        )

    tile_keys = ["block", "band"]
    columns = [*tile_keys, "id", "vector", "length"]
    # Re-alias with toDF to avoid ambiguous columns, since both sides of the cogroup share lineage.
    left = queries.select(*columns, "floor")
    right = bands.select(columns).toDF(*columns)
    return (
        left.groupBy(tile_keys)
        .cogroup(right.groupBy(tile_keys))
        .applyInArrow(search_tile, _MATCH_SCHEMA)
    )


def _scan_candidates(
    queries: _SketchedVectors,
    thresholds: np.ndarray,
    candidates: _SketchedVectors,
    k: int,
) -> pa.Table:
    """Scan candidates by descending norm, raising each query's threshold to its k-th best score."""
    top_k = np.empty((3, 0), np.int64)
    for start in range(0, len(candidates.ids), _SCAN_BATCH_SIZE):
        norm_bounds = (
            queries.lengths * candidates.lengths[start] * (1 + _BOUND_TOLERANCE)
        )
        active = np.flatnonzero(norm_bounds >= thresholds)
        if not len(active):
            break
        sketch_bounds = (
            queries.sketches[active]
            @ candidates.sketches[start : start + _SCAN_BATCH_SIZE].T
        )
        query_idx, candidate_idx = (sketch_bounds >= thresholds[active, None]).nonzero()
        query_idx = active[query_idx]
        candidate_idx = candidate_idx + start
        scores = _exact_products(
            queries.values, query_idx, candidates.values, candidate_idx
        )
        eligible = (scores >= thresholds[query_idx]) & (
            queries.ids[query_idx] != candidates.ids[candidate_idx]
        )

        top_k = np.hstack(
            [
                top_k,
                np.array([query_idx, candidates.ids[candidate_idx], scores])[
                    :, eligible
                ],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        thresholds[top_k[0, ranks == k]] = top_k[2, ranks == k]
        top_k = top_k[:, ranks <= k]
    return pa.table(
        {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _exact_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, places: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    step = _CELLS_PER_BATCH // left.shape[1] + 1
    for start in range(0, len(rows), step):
        batch = slice(start, start + step)
        scores[batch] = np.einsum("ij,ij->i", left[rows[batch]], right[places[batch]])
    return scores


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values, sizes = flat_values(vectors)
    matrix = np.zeros((len(sizes), dimensions), np.int64)
    matrix[np.arange(dimensions) < sizes[:, None]] = values
    return matrix
