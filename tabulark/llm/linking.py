"""Connected components of a similarity graph within groups, without enumerating all pairs.

Each group is split into blocks of bounded size. A task compares the members of one block and
returns only a spanning forest, which fully resolves small groups. It also resolves large groups of
near duplicates, because members are hashed into blocks twice and the blocks overlap. Members that
remain outside their group's largest component are then compared with the whole group, block by
block. No connectivity is lost, and only those remaining members need more than linear work.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tabulark.llm.components import connected_components
from tabulark.storage import materialize, drop_scratch_tables

MAX_BLOCK_MEMBERS = 512

# Each multiple of this many payload bytes counts as one extra member toward the block size.
_BYTES_PER_MEMBER = 8192

Similarity = Callable[[list[bytes], np.ndarray, np.ndarray], np.ndarray]


def payload_weight(payload_bytes: Column) -> Column:
    """Return the number of block members a payload counts as, capped at one full block."""
    return least(1 + floor(payload_bytes / _BYTES_PER_MEMBER), lit(MAX_BLOCK_MEMBERS))


def components_within_groups(
    nodes: DataFrame, similar: Similarity, block_members: int = MAX_BLOCK_MEMBERS
) -> DataFrame:
    """Link each pair of similar nodes that share a group and return the connected components.

    Args:
        nodes: A materialized table of ``node`` (bigint), ``payload`` (binary) and ``groups``. Each
            ``groups`` entry has the ``group`` ID and its members' ``total`` ``payload_weight``.
        similar: Takes payloads and two arrays of indices into them, and returns a boolean matrix
            marking the similar pairs between the first and second selection.

    Returns:
        The components, in the same format as ``connected_components``.
    """
    members = nodes.select("node", "payload", inline("groups"))
    num_blocks = ceil(col("total") / block_members)
    first_block = _assign_block(num_blocks, 0)
    second_block = num_blocks + _assign_block(num_blocks, 1)
    block_ids = when(num_blocks > 1, array(first_block, second_block)).otherwise(
        array(first_block)
    )
    assigned = members.withColumn("block", explode(block_ids))
    tiles = assigned.withColumns({"label": col("node"), "partner": col("block")})
    components = connected_components(_forests(tiles, similar))

    multi_block_members = members.filter(num_blocks > 1)
    if multi_block_members.isEmpty():
        return components
    labelled = (
        nodes.filter(array_max("groups.total") > block_members)
        .join(components, "node", "left")
        .withColumn("label", coalesce("component", "node"))
        .select("node", "payload", "label", inline("groups"))
        .filter(num_blocks > 1)
    )
    unresolved = materialize(_find_unresolved_groups(labelled, block_members))
    forests = _forests(_build_unresolved_block_pairs(labelled, unresolved), similar)
    merged_components = connected_components(forests.union(components))
    drop_scratch_tables(unresolved, components)
    return merged_components


def _assign_block(blocks: Column, salt: int) -> Column:
    return pmod(xxhash64("group", "node", lit(salt)), blocks)


def _find_unresolved_groups(labelled: DataFrame, block_members: int) -> DataFrame:
    """Return each multi-component group's largest component and block counts in and outside it."""
    weights = labelled.groupBy("group", "label").agg(
        F.sum(payload_weight(length("payload"))).alias("weight")
    )
    groups = weights.groupBy("group").agg(
        F.max(struct("weight", "label"))["label"].alias("core"),
        ceil(F.max("weight") / block_members).alias("core_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_members).alias("stray_blocks"),
    )
    return groups.filter(col("stray_blocks") > 0)


def _build_unresolved_block_pairs(
    labelled: DataFrame, unresolved: DataFrame
) -> DataFrame:
    """Pair each block outside the largest component with every block in its group."""
    non_core_blocks = col("stray_blocks")
    core_blocks = col("core_blocks")
    is_non_core = col("label") != col("core")
    block = when(is_non_core, _assign_block(non_core_blocks, 0)).otherwise(
        non_core_blocks + _assign_block(core_blocks, 0)
    )
    partners = sequence(
        lit(0),
        when(is_non_core, non_core_blocks + core_blocks).otherwise(non_core_blocks) - 1,
    )
    assigned = labelled.join(unresolved, "group").withColumn("block", block)
    return assigned.withColumn("partner", explode(partners))


def _forests(tiles: DataFrame, similar: Similarity) -> DataFrame:
    """Return a spanning forest over the labels of similar members for each pair of blocks."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        blocks = np.asarray(tile["block"])
        left = np.flatnonzero(blocks == blocks.min())
        right = np.flatnonzero(blocks == blocks.max())
        rows, columns = similar(tile["payload"].to_pylist(), left, right).nonzero()
        labels, codes = np.unique(np.asarray(tile["label"]), return_inverse=True)
        roots = labels[
            _find_component_roots(len(labels), codes[left[rows]], codes[right[columns]])
        ]
        return pa.table(
            {"node": labels[labels != roots], "component": roots[labels != roots]}
        )

    pair = least("block", "partner").alias("low"), greatest("block", "partner").alias(
        "high"
    )
    return (
        tiles.select("group", *pair, "block", "label", "payload")
        .groupBy("group", "low", "high")
        .applyInArrow(build_spanning_forest, "node bigint, component bigint")
    )


def _find_component_roots(
    count: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the smallest node index reachable from each of ``count`` nodes via the given edges."""
    roots = np.arange(count)
    while (unmerged := first != second).any():
        first, second = first[unmerged], second[unmerged]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        first, second = roots[first], roots[second]
    return roots
