"""Equi-joins that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from tabulark.functions.columns import all_not_null, column
from tabulark.session import cores, run_concurrently, get_shuffle_partitions
from tabulark.sources.literal import from_rows
from tabulark.storage import checkpoint, materialize, ensure_materialized

JoinKeys = str | Sequence[str]

ROWS_PER_TASK = 2**20
KEYS_PER_BUCKET = 2**18


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    count_col: str,
    how: Literal["inner", "left"] = "inner",
    *,
    highest_count: int | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join a large table to a materialized lookup table with one row per key, salting hot keys.

    Adaptive query execution can split a hot key of a plain join only along its source partitions.
    This join salts the key's rows by a hash of their columns, regardless of partitioning, and
    replicates the lookup row for each salt. Only the lookup table is scanned to plan the join,
    which falls back to a plain join if there are no hot keys.

    Args:
        count_col: Column of ``lookup`` that holds the number of rows in ``df`` for each key.
        highest_count: Maximum of ``count_col``, if known. Passing it avoids the lookup scan.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is joined 'inner' or 'left', not {how!r}")
    keys = _as_list(on)
    num_tasks = get_shuffle_partitions(df.sparkSession)
    skewed = lookup.filter(column(count_col) > rows_per_task)
    if skewed.isEmpty() if highest_count is None else highest_count <= rows_per_task:
        return df.join(lookup, keys, how)
    # Salt only the top num_tasks keys: any other key has less than one task's share of the rows.
    skewed_by_count = skewed.orderBy(column(count_col).desc(), *keys)
    num_salts = least(ceil(column(count_col) / rows_per_task), lit(num_tasks)).cast(
        "int"
    )
    hot_keys = broadcast(
        skewed_by_count.limit(num_tasks).select(*keys, num_salts.alias("_salts"))
    )
    salt = pmod(xxhash64(*map(column, df.columns)), _default_to_one("_salts")).cast(
        "int"
    )
    salted = df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_salts")
    replicated = (
        lookup.join(hot_keys, keys, "left")
        .withColumn("_salt", _explode_range("_salts"))
        .drop("_salts")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame, on: JoinKeys, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row. Rows with a null key get null aggregates.

    Unlike a window function, this does not shuffle each entire group into a single task.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregated = materialize(
        df.groupBy(_as_list(on)).agg(count("*").alias("_rows"), *agg_exprs)
    )
    return salted_join(df, aggregated, on, "_rows", "left").drop("_rows")


def multiway_lookup_join(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    *,
    keys_per_band: int = KEYS_PER_BUCKET,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left-join a large table to several wide, materialized lookup tables, shuffling it only once.

    Chained joins would reshuffle the previously joined values with every row. Instead, the keys of
    each lookup are hashed into bands that fit in memory, and each row is assigned to the grid cell
    where its bands intersect. A lookup row is replicated once to each cell that references it.

    Args:
        lookups: Maps each join key column to a lookup table with one row per key value.
    """
    spark = df.sparkSession
    df = ensure_materialized(df)
    sizes = dict(
        zip(
            lookups,
            run_concurrently(spark, [lookup.count for lookup in lookups.values()]),
        )
    )
    band_counts = {key: size // keys_per_band + 1 for key, size in sizes.items()}
    # Splitting the largest lookup further uses all cores and replicates only the smaller lookups.
    largest = max(sizes, key=sizes.get)
    cells_per_band = math.prod(band_counts.values()) // band_counts[largest]
    band_counts[largest] = max(
        band_counts[largest], math.ceil(cores(spark) / cells_per_band)
    )

    assigned, num_cells = _assign_grid_cells(df, band_counts, rows_per_task)
    joined = assigned.repartitionById(num_cells, "_cell")
    for key, lookup in lookups.items():
        replicated = assigned.select("_cell", key).distinct().join(lookup, key)
        copartitioned = replicated.repartitionById(num_cells, "_cell")
        joined = joined.join(copartitioned.hint("shuffle_hash"), ["_cell", key], "left")
    return joined.drop("_cell")


def tiled_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, *, pairs_per_tile: int = 1_000_000
) -> DataFrame:
    """Run a many-to-many inner join in which both sides may be skewed.

    A key that produces more than ``pairs_per_tile`` matches is split into a grid of tiles. Each
    row is hashed to one band of the grid and replicated along it, so every match is produced
    exactly once and the tiles of a hot key run in different tasks.
    """
    keys = _as_list(on)
    num_tasks = get_shuffle_partitions(left.sparkSession)
    left, right = left.filter(all_not_null(*keys)), right.filter(all_not_null(*keys))
    grid_sizes = _compute_grid_sizes(left, right, keys, pairs_per_tile)
    tile_cols = []
    if not grid_sizes.isEmpty():
        tile_cols = ["_left_band", "_right_band"]
        left = _replicate_to_tiles(
            left, grid_sizes, keys, own="_left_band", across="_right_band"
        )
        right = _replicate_to_tiles(
            right, grid_sizes, keys, own="_right_band", across="_left_band"
        )
    # An explicit count stops Spark from coalescing partitions with small input but large output.
    left, right = (
        side.repartition(num_tasks, *keys, *tile_cols) for side in (left, right)
    )
    return left.join(right, [*keys, *tile_cols]).drop(*tile_cols)


def _assign_grid_cells(
    df: DataFrame, band_counts: Mapping[str, int], rows_per_task: int
) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``_cell`` column, along with the total number of cells.

    Rows in skewed cells are redistributed across additional cells by a hash of their columns.
    """
    cell, num_cells = lit(0), math.prod(band_counts.values())
    for key, num_bands in band_counts.items():
        cell = cell * num_bands + pmod(xxhash64(lit(key), key), lit(num_bands)).cast(
            "int"
        )
    assigned = df.withColumn("_cell", cell)
    cell_sizes = dict(assigned.groupBy("_cell").count().collect())
    target_size = max(rows_per_task, sum(cell_sizes.values()) / num_cells)
    splits = {
        cell: math.ceil(size / target_size)
        for cell, size in cell_sizes.items()
        if size > 2 * target_size
    }
    if not splits:
        return assigned, num_cells
    *offsets, num_cells = accumulate(splits.values(), initial=num_cells)
    skewed_cells = from_rows(
        df.sparkSession,
        zip(splits, offsets, splits.values()),
        "_cell int, _first int, _parts int",
    )
    salt = pmod(xxhash64(*map(column, df.columns)), col("_parts")).cast("int")
    rebalanced = assigned.join(broadcast(skewed_cells), "_cell", "left").withColumn(
        "_cell", coalesce(col("_first") + salt, "_cell")
    )
    return rebalanced.drop("_first", "_parts"), num_cells


def _compute_grid_sizes(
    left: DataFrame, right: DataFrame, keys: list[str], pairs_per_tile: int
) -> DataFrame:
    """Compute the grid dimensions for the hottest keys, limited to four keys per task.

    Any other key has under a quarter of one task's share of the matches and is joined untiled.
    """
    cap = 4 * get_shuffle_partitions(left.sparkSession)
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    key_counts = tagged_keys.groupBy(keys).agg(
        count_if("_is_left").cast("double").alias("_left"),
        count_if(~col("_is_left")).cast("double").alias("_right"),
    )
    num_pairs = col("_left") * col("_right")
    num_tiles = least(ceil(num_pairs / pairs_per_tile), lit(cap))
    # Square tiles minimize replication.
    left_bands = least(ceil(sqrt(num_tiles * col("_left") / col("_right"))), num_tiles)
    hot_keys = (
        key_counts.filter(num_pairs > pairs_per_tile)
        .orderBy(num_pairs.desc())
        .limit(cap)
    )
    return checkpoint(
        hot_keys.select(
            *keys,
            left_bands.cast("int").alias("_left_bands"),
            ceil(num_tiles / left_bands).cast("int").alias("_right_bands"),
        )
    )


def _replicate_to_tiles(
    df: DataFrame, grid_sizes: DataFrame, keys: list[str], *, own: str, across: str
) -> DataFrame:
    band = pmod(xxhash64(*map(column, df.columns)), _default_to_one(f"{own}s")).cast(
        "int"
    )
    return (
        df.join(broadcast(grid_sizes), keys, "left")
        .withColumn(own, band)
        .withColumn(across, _explode_range(f"{across}s"))
        .drop(f"{own}s", f"{across}s")
    )


def _as_list(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _default_to_one(count_col: str) -> Column:
    return coalesce(count_col, lit(1))


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), _default_to_one(count_col) - 1))
