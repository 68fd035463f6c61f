"""Dot products of sparse vectors stored as *entries*: rows of ``id``, ``dim`` and ``weight``.

The work is partitioned into equally sized blocks, and each block receives the entries it needs
packed into arrays. Tasks multiply the arrays directly, so entry pairs are never expanded into rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tabulark.operators.joins import salted_join, tiled_join
from tabulark.operators.kernels import pair_block, sparse_block_top_k
from tabulark.session import cores, run_concurrently, get_shuffle_partitions
from tabulark.storage import materialize

# Number of 16-byte entries a task processes at a time (64 MB).
ENTRIES_PER_BLOCK = 2**22

# Probe groups are smaller than a block by this factor, leaving room for their posting lists.
_PROBE_BUDGET_DIVISOR = 128


def top_k_sparse_products(
    probes: DataFrame,
    targets: DataFrame,
    k: int,
    *,
    decimals: int,
    entries_per_block: int = ENTRIES_PER_BLOCK,
) -> DataFrame:
    """Find the top ``k`` target vectors by dot product for each probe, excluding self-matches.

    The product is tiled on both sides. Probes are hashed into groups, and targets into enough
    partitions for a group's posting lists to fit in a block, however skewed their lengths are.
    Each block multiplies one group by one partition and returns only the top matches per probe.
    A probe too long for one group is sharded across several, and its partial products are summed.

    Args:
        k: Number of matches needed per probe, or 0 for all targets that share a dimension with it.
        decimals: Decimal places used to compare products. Ties are broken by the lower id.

    Returns:
        ``id``, ``other``, their exact ``dot`` and ``n_common``, the number of shared dimensions.
        A probe can have more than ``k`` rows.
    """
    spark = probes.sparkSession
    group_size = max(entries_per_block // _PROBE_BUDGET_DIVISOR, 1)
    dim_counts, probe_lengths = run_concurrently(
        spark,
        [
            partial(materialize, _count_entries_per_dim(probes, targets)),
            partial(
                materialize, probes.groupBy("id").agg(F.count("*").alias("length"))
            ),
        ],
    )
    n_entries, max_probe_length = (
        n or 0 for n in probe_lengths.agg(F.sum("length"), F.max("length")).first()
    )
    n_groups = max(get_shuffle_partitions(spark), math.ceil(n_entries / group_size))
    n_replicas = least("demand", lit(n_groups))
    dim_stats = dim_counts.agg(
        F.sum(col("size") * n_replicas / n_groups), F.max("size"), F.max("demand")
    )
    postings_per_group, max_dim_targets, max_dim_probes = (
        stat or 1 for stat in dim_stats.first()
    )
    n_partitions = math.ceil(
        max(postings_per_group, max_dim_targets) / entries_per_block
    )
    dim_counts = dim_counts.withColumn(
        "salts", _salts(col("size") / n_partitions, n_replicas, entries_per_block)
    )

    postings = salted_join(
        targets, dim_counts, "dim", "size", highest_count=max_dim_targets
    )
    posting_lists = _pack_entries(
        postings.withColumn("part", _hash_bucket(n_partitions, "id")),
        ["dim", "part", "salts"],
        "id",
    )
    n_shards = ceil(col("length") / group_size)
    probes_with_lengths = salted_join(
        probes, probe_lengths, "id", "length", highest_count=max_probe_length
    )
    probes_with_blocks = (
        salted_join(
            probes_with_lengths,
            dim_counts,
            "dim",
            "demand",
            highest_count=max_dim_probes,
        )
        .withColumn("part", explode(sequence(lit(0), lit(n_partitions - 1))))
        .withColumn(
            "block",
            _hash_bucket(n_groups, "id", _hash_bucket(n_shards, "dim")) * n_partitions
            + col("part"),
        )
        .withColumn("keep", when(n_shards == 1, k).otherwise(0))
    )
    products = _on_each_block(
        probes_with_blocks.select("block", "id", "dim", "weight", "keep"),
        _replicate_to_blocks(probes_with_blocks, posting_lists, ["dim", "part"]),
        lambda block_probes, block_postings: sparse_block_top_k(
            block_probes, block_postings, decimals
        ),
        "id bigint, other bigint, dot double, n_common bigint",
    )
    if max_probe_length <= group_size:
        return products
    return products.groupBy("id", "other").agg(
        F.sum("dot").alias("dot"), F.sum("n_common").alias("n_common")
    )


def compute_pair_dot_products(
    pairs: DataFrame, entries: DataFrame, *, entries_per_block: int = ENTRIES_PER_BLOCK
) -> DataFrame:
    """Compute the exact ``dot`` of distinct (``id``, ``other``) pairs that share a dimension.

    The entries of each pair's shorter vector are looked up in the longer one, so the cost of a
    very long vector is bounded by the lengths of the vectors it is paired with. Oversized vectors
    are never packed: they stay distributed across the cluster and are looked up with a join.
    """
    entries = entries.select("id", "dim", "weight")
    lengths = materialize(entries.groupBy("id").agg(F.count("*").alias("length")))
    pairs = materialize(_orient_pairs_by_length(pairs, lengths))

    is_packable = col("length") <= entries_per_block // 16
    packable_entries, long_entries = (
        entries.join(lengths.filter(condition), "id")
        for condition in (is_packable, ~is_packable)
    )
    [n_entries] = lengths.filter(is_packable).agg(zeroifnull(F.sum("length"))).first()
    products = _products_in_blocks(
        pairs.filter(is_packable), packable_entries, n_entries, entries_per_block
    )
    if not lengths.filter(~is_packable).isEmpty():
        products = products.unionByName(
            _products_by_join(pairs.filter(~is_packable), entries, long_entries)
        )
    return products.select(
        when(col("swapped"), col("longer")).otherwise(col("shorter")).alias("id"),
        when(col("swapped"), col("shorter")).otherwise(col("longer")).alias("other"),
        "dot",
    )


def _orient_pairs_by_length(pairs: DataFrame, lengths: DataFrame) -> DataFrame:
    """Order each pair as ``shorter`` and ``longer``, with lengths ``lookups`` and ``length``."""
    pairs_with_lengths = pairs.select("id", "other")
    for id_col in pairs_with_lengths.columns:
        pairs_with_lengths = pairs_with_lengths.join(
            lengths.toDF(id_col, f"{id_col}_length"), id_col
        )
    is_swapped = col("id_length") > col("other_length")
    return pairs_with_lengths.select(
        when(is_swapped, col("other")).otherwise(col("id")).alias("shorter"),
        when(is_swapped, col("id")).otherwise(col("other")).alias("longer"),
        is_swapped.alias("swapped"),
        least("id_length", "other_length").alias("lookups"),
        greatest("id_length", "other_length").alias("length"),
    )


def _products_in_blocks(
    pairs: DataFrame, entries: DataFrame, n_entries: int, entries_per_block: int
) -> DataFrame:
    """Hash vectors into groups and compute dot products in one block per pair of groups.

    A vector is replicated at most once per group, however many pairs it appears in. Uses just
    enough groups for each block's entries and pairs to fit, and for every core to get a block.
    """
    min_blocks = max(cores(pairs.sparkSession), 4 * pairs.count() / entries_per_block)
    n_groups = math.ceil(
        max(2 * n_entries / entries_per_block, math.sqrt(2 * min_blocks))
    )
    group_ids = _hash_bucket(n_groups, "shorter"), _hash_bucket(n_groups, "longer")
    low = least(*group_ids)
    high = greatest(*group_ids)
    pairs_with_blocks = pairs.withColumn(
        "block", shiftright(high * (high + 1), 1) + low
    )

    def estimate_salt_count(length_col: str) -> Column:
        # A vector appears in roughly as many pairs as it has entries.
        n_replicas = least(length_col, lit(n_groups))
        return _salts(col(length_col), n_replicas, entries_per_block).alias("salts")

    stacked_ids = stack(
        lit(2),
        "shorter",
        estimate_salt_count("lookups"),
        "longer",
        estimate_salt_count("length"),
    )
    vectors = _pack_entries(
        entries.select("*", estimate_salt_count("length")), ["id", "salts"], "dim"
    )
    return _on_each_block(
        pairs_with_blocks.select("block", "shorter", "longer", "swapped"),
        _replicate_to_blocks(
            pairs_with_blocks.select("block", stacked_ids.alias("id", "salts")),
            vectors,
            ["id"],
        ),
        pair_block,
        "shorter bigint, longer bigint, swapped boolean, dot double",
    )


def _products_by_join(
    pairs: DataFrame, entries: DataFrame, long_entries: DataFrame
) -> DataFrame:
    left_entries = tiled_join(pairs, entries.toDF("shorter", "dim", "left"), "shorter")
    right_entries = long_entries.select("id", "dim", "weight").toDF(
        "longer", "dim", "right"
    )
    return (
        left_entries.join(right_entries, ["longer", "dim"])
        .groupBy("shorter", "longer", "swapped")
        .agg(F.sum(col("left") * col("right")).alias("dot"))
    )


def _pack_entries(entries: DataFrame, group_cols: Sequence[str], key: str) -> DataFrame:
    """Collect each group into ``keys`` and ``weights`` arrays. Group sizes must be bounded."""
    entry_list = collect_list(struct(key, "weight"))
    return entries.groupBy(*group_cols).agg(
        entry_list[key].alias("keys"), entry_list["weight"].alias("weights")
    )


def _count_entries_per_dim(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Count target entries (``size``) and probe entries (``demand``) for each shared ``dim``."""
    tagged_dims = targets.select("dim", lit(True).alias("is_target")).union(
        probes.select("dim", lit(False))
    )
    counts = tagged_dims.groupBy("dim").agg(
        count_if("is_target").alias("size"), count_if(~col("is_target")).alias("demand")
    )
    return counts.filter("size > 0 AND demand > 0")


def _salts(size: Column, n_replicas: Column, entries_per_block: int) -> Column:
    """Return the number of salts used to spread a packed array's replication across tasks.

    A single task copies the array once per salt, so the count is capped at the square root of
    ``n_replicas`` to balance that task against the downstream ones.
    """
    return ceil(least(size / entries_per_block * n_replicas, sqrt(n_replicas)))


def _replicate_to_blocks(
    wanted: DataFrame, packed: DataFrame, keys: list[str]
) -> DataFrame:
    """Replicate each packed array to every ``block`` that needs it, salting the join by block."""
    requests = wanted.select(
        "block", *keys, _hash_bucket(col("salts"), "block").alias("salt")
    )
    salted_arrays = packed.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    return (
        requests.distinct().join(salted_arrays, [*keys, "salt"]).drop("salt", "salts")
    )


def _hash_bucket(count: Column | int, *columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), count)


def _on_each_block(
    work: DataFrame, packed: DataFrame, kernel: Callable, schema: str
) -> DataFrame:
    n_partitions = get_shuffle_partitions(work.sparkSession)
    partition_id = (col("block") % n_partitions).cast("int")
    # Re-alias the columns to avoid ambiguous references when both cogroup inputs share lineage.
    inputs = (
        df.toDF(*df.columns).withColumn("task", partition_id) for df in (work, packed)
    )
    left, right = (
        df.repartitionById(n_partitions, "task").groupBy("task", "block")
        for df in inputs
    )
    return left.cogroup(right).applyInArrow(kernel, schema)
