"""Nearest neighbours of sparse vectors by cosine similarity, exact or approximate.

Vectors are stored as (``id``, ``dim``, ``weight``) entries and must first be normalized with
``normalize_vectors``, so that cosine similarity reduces to a dot product.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, sqrt, xxhash64, zeroifnull

from tabulark.functions.numbers import to_fixed_point
from tabulark.operators.joins import with_group_aggregates
from tabulark.operators.ordering import top_per_group
from tabulark.operators.sparse_products import (
    ENTRIES_PER_BLOCK,
    top_k_sparse_products,
    compute_pair_dot_products,
)
from tabulark.session import run_concurrently
from tabulark.storage import materialize, drop_scratch_tables

log = logging.getLogger(__name__)

# Similarities are ranked at six decimal places; a neighbour must score above that resolution.
DECIMALS = 6
MIN_SIMILARITY = 1e-6

# Initial number of candidate entries per dimension in an approximate search.
DEFAULT_SEARCH_DEPTH = 256

_ENTRY_COLUMNS = ("id", "dim", "weight")


def normalize_vectors(entries: DataFrame) -> DataFrame:
    """L2-normalize each vector and materialize the result. Zero vectors are dropped."""
    with_norms = with_group_aggregates(
        entries, "id", length=sqrt(F.sum(col("weight") ** 2))
    )
    normalized_weight = (col("weight") / col("length")).alias("weight")
    return materialize(
        with_norms.filter(col("length") > 0).select("id", "dim", normalized_weight)
    )


def nearest_neighbours(
    vectors: DataFrame, count: int, *, entries_per_block: int = ENTRIES_PER_BLOCK
) -> DataFrame:
    """Find the exact ``count`` nearest neighbours of each unit vector.

    A dimension shared by n vectors costs n*n multiplications. The work is distributed over tiles
    of bounded size, and each tile emits only the top candidates per vector.

    Returns:
        ``id``, ``other``, ``similarity``, ``n_common`` (shared dimensions) and a 1-based ``rank``.
    """
    products = top_k_sparse_products(
        vectors, vectors, count, decimals=DECIMALS, entries_per_block=entries_per_block
    )
    return _select_top_neighbours(products, count)


def approximate_neighbours(
    vectors: DataFrame,
    count: int,
    *,
    quality: float = 0.87,
    depth: int = DEFAULT_SEARCH_DEPTH,
    sample_size: int = 128,
) -> DataFrame:
    """Find up to ``count`` approximate nearest neighbours of each unit vector.

    A vector is compared only with the ``depth`` highest-priority entries in each of its dimensions,
    and its top candidates are then rescored exactly. The result is validated against an exact
    search for ``sample_size`` random vectors. The depth increases until their total similarity
    reaches ``quality`` times the exact total, in the worst case up to an exhaustive search.

    Returns:
        ``id``, ``other``, ``similarity`` and a 1-based ``rank``.
    """
    vectors = vectors.filter(col("weight") != 0)
    with_dim_sizes = with_group_aggregates(vectors, "dim", size=F.count("*"))
    candidate_entries = materialize(_with_search_priority(with_dim_sizes))
    sample_ids = materialize(
        vectors.select("id").distinct().orderBy(xxhash64("id")).limit(sample_size)
    )

    def filter_to_sample(df: DataFrame) -> DataFrame:
        return df.join(broadcast(sample_ids), "id", "left_semi")

    def sum_sample_similarity(neighbours: DataFrame) -> float:
        return filter_to_sample(neighbours).agg(F.sum("similarity")).first()[0] or 0.0

    def compute_exact_total() -> float:
        exact_products = top_k_sparse_products(
            filter_to_sample(vectors), vectors, count, decimals=DECIMALS
        )
        return sum_sample_similarity(_select_top_neighbours(exact_products, count))

    search = partial(_search_to_depth, vectors, candidate_entries, count)
    actions = [
        partial(search, depth),
        compute_exact_total,
        candidate_entries.agg(zeroifnull(F.max("size"))).first,
    ]
    result, exact_total, [max_dim_size] = run_concurrently(
        vectors.sparkSession, actions
    )
    while (
        approx_total := sum_sample_similarity(result)
    ) < quality * exact_total and depth < max_dim_size:
        drop_scratch_tables(result)
        depth *= 4
        result = search(depth)
    log.info(
        "At depth %d the audited similarities sum to %.3f of %.3f",
        depth,
        approx_total,
        exact_total,
    )
    drop_scratch_tables(candidate_entries, sample_ids)
    return result


def _select_top_neighbours(products: DataFrame, count: int) -> DataFrame:
    similar_pairs = products.filter(col("dot") > MIN_SIMILARITY)
    ranked = top_per_group(
        similar_pairs, ["id"], [to_fixed_point("dot", DECIMALS).desc(), "other"], count
    )
    return ranked.withColumnRenamed("dot", "similarity")


def _with_search_priority(entries: DataFrame) -> DataFrame:
    """Add the search priority of each entry as ``promise``.

    The score favours large weights in vectors concentrated in frequent dimensions, because such
    vectors can match many others in several dimensions at once.
    """
    weighted_dim_size = F.sum(col("weight") ** 2 * col("size"))
    priority = (F.abs("weight") * col("reach")).alias("promise")
    return with_group_aggregates(entries, "id", reach=weighted_dim_size).select(
        *_ENTRY_COLUMNS, "size", priority
    )


def _search_to_depth(
    vectors: DataFrame, offered: DataFrame, count: int, depth: int
) -> DataFrame:
    top_entries = top_per_group(offered, ["dim"], [desc("promise"), "id"], depth)
    targets = materialize(top_entries.select(*_ENTRY_COLUMNS))
    n_candidates = 3 * count
    estimates = top_k_sparse_products(vectors, targets, n_candidates, decimals=DECIMALS)
    candidate_pairs = materialize(
        top_per_group(estimates, ["id"], [desc("dot"), "other"], n_candidates)
    )
    neighbours = materialize(
        _select_top_neighbours(
            compute_pair_dot_products(candidate_pairs, vectors), count
        )
    )
    drop_scratch_tables(targets, candidate_pairs)
    return neighbours
