"""Exact top-k inner product search over low-dimensional dense vectors (``id``, ``vector`` rows).

A dot product is bounded by the product of the two norms. Targets are therefore searched by
descending norm, in rounds of doubling size, and a query is pruned once no remaining target has a
large enough norm to enter its top k (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). Within a block,
queries are grouped by direction, and each group prunes targets by norm and angle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    length,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from tabulark.functions.numbers import dot_product, to_fixed_point
from tabulark.operators.kernels import dense_multi_block_top_k
from tabulark.operators.ordering import top_per_group, with_row_number
from tabulark.session import cores, get_shuffle_partitions
from tabulark.sources.literal import from_rows
from tabulark.storage import materialize, drop_scratch_tables

_PRODUCT_SCHEMA = "id bigint, other bigint, dot double"

# Safety factor that keeps the upper bound valid despite floating-point error.
_BOUND_MARGIN = 1 + 1e-9

# Number of target blocks in a strip. Each query is replicated once per strip.
_BLOCKS_PER_STRIP = 16


def top_k_dense_products(
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame,
    k: int,
    *,
    decimals: int = 12,
    vectors_per_block: int = 4096,
) -> DataFrame:
    """Return the ``k`` targets with the largest dot products for each query.

    Args:
        excluded: Pairs of query ``id`` and target ``other`` to exclude from the results.
        decimals: Number of decimal places used to compare products. Ties go to the lower id.
        vectors_per_block: Number of targets that a task multiplies at a time.

    Returns:
        A DataFrame of ``id``, ``other``, ``dot`` and a 1-based ``rank``.
    """
    spark = queries.sparkSession
    norm = sqrt(dot_product("vector", "vector")).alias("length")
    order_by = [to_fixed_point("dot", decimals).desc(), "other"]

    targets_by_norm = with_row_number(
        targets.select("id", "vector", norm), [desc("length"), "id"], "place", start=0
    ).withColumn("block", floor(col("place") / vectors_per_block).cast("int"))
    # Round n covers the blocks whose 1-based index has n bits, so there are fewer than 32 rounds.
    rounds = targets_by_norm.groupBy(length(F.bin(col("block") + 1))).agg(
        F.min("block"), F.max("block"), F.max("length")
    )

    active_queries = queries.select(
        "id", "vector", norm, lit(None).cast("double").alias("bar")
    )
    top_k = from_rows(spark, [], _PRODUCT_SCHEMA)
    prev_round_tables = ()
    for _, first_block, last_block, max_norm in sorted(rounds.collect()):
        if first_block > 0:
            top_k = materialize(top_per_group(top_k, ["id"], order_by, k))
            thresholds = top_k.filter(col("rank") == k).select(
                "id", col("dot").alias("bar")
            )
            upper_bound = to_fixed_point(
                col("length") * (max_norm * _BOUND_MARGIN), decimals
            )
            can_improve = col("bar").isNull() | (
                upper_bound >= to_fixed_point("bar", decimals)
            )
            active_queries = materialize(
                active_queries.drop("bar")
                .join(thresholds, "id", "left")
                .filter(can_improve)
            )
            drop_scratch_tables(*prev_round_tables)
        num_active = active_queries.count()
        if num_active == 0:
            break
        blocks = range(first_block, last_block + 1)
        num_strips = math.ceil(len(blocks) / _BLOCKS_PER_STRIP)
        # Use enough shards that each fits in memory and every core gets several.
        num_shards = max(
            math.ceil(num_active / (4 * vectors_per_block)),
            math.ceil(4 * cores(spark) / num_strips),
        )
        round_targets = materialize(
            targets_by_norm.filter(col("block").between(first_block, last_block))
        )
        prev_round_tables = top_k, active_queries, round_targets
        candidates = _search_blocks(
            active_queries,
            round_targets,
            excluded,
            blocks,
            min(num_shards, num_active),
            lambda left, right: dense_multi_block_top_k(left, right, k, decimals),
        )
        top_k = top_k.drop("rank").unionByName(candidates)
    return top_per_group(top_k.drop("rank"), ["id"], order_by, k)


def _search_blocks(
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame,
    blocks: range,
    shards: int,
    kernel: Callable,
) -> DataFrame:
    """Run the kernel on every combination of query shard and target strip in one round."""
    num_strips = math.ceil(len(blocks) / _BLOCKS_PER_STRIP)
    targets = targets.withColumn("strip", col("block") % num_strips)
    target_locations = targets.select(col("id").alias("skip"), "block", "strip")
    exclusions = excluded.select("id", col("other").alias("skip")).join(
        target_locations, "skip"
    )
    exploded_strips = explode(sequence(lit(0), lit(num_strips - 1))).alias("strip")
    left = (
        queries.select("id", "vector", "bar", exploded_strips)
        .unionByName(exclusions, allowMissingColumns=True)
        .withColumn("shard", pmod(xxhash64("id"), lit(shards)).cast("int"))
    )
    exploded_shards = explode(sequence(lit(0), lit(shards - 1))).alias("shard")
    right = targets.select("id", "vector", "block", "strip", exploded_shards)

    num_tasks = get_shuffle_partitions(queries.sparkSession)
    task_id = ((col("strip").cast("bigint") * shards + col("shard")) % num_tasks).cast(
        "int"
    )
    partitioned = (
        side.withColumn("task", task_id).repartitionById(num_tasks, "task")
        for side in (left, right)
    )
    left, right = (side.groupBy("task", "strip", "shard") for side in partitioned)
    return left.cogroup(right).applyInArrow(kernel, _PRODUCT_SCHEMA)
