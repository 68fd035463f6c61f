"""Connected components by alternating large-star and small-star.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is an
aggregation followed by a join, so no single task has to collect all of a node's neighbours: the
minimum is partially aggregated before the shuffle, and Spark splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tabulark.storage import coalesce_small_partitions, materialize, drop_scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a two-column edge list with the smallest node in its component.

    Self-loops, duplicate edges and edges with a null endpoint are ignored.

    Returns:
        A scratch table of ``node`` and ``component``. The root (smallest node) of each component
        is omitted.
    """
    src, dst = (edges[name] for name in edges.columns)
    oriented_edges = edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("component")
    )
    current_edges = materialize(oriented_edges.distinct())
    while True:
        edge_count, converged = _progress(current_edges)
        if converged:
            return current_edges
        contracted = coalesce_small_partitions(
            _small_star(_large_star(current_edges)), edge_count
        )
        previous_edges = current_edges
        current_edges = materialize(contracted)
        drop_scratch_tables(previous_edges)


def left_join_aggregate(df: DataFrame, key: str, agg_df: DataFrame) -> DataFrame:
    """Left-join an aggregate keyed by its first column, allowing skew join optimization.

    Spark only splits a skewed join if both sides were shuffled directly for that join. Wrapping the
    key in a struct forces another shuffle of the aggregate, which is cheaper than materializing it.
    """
    group_col, *value_cols = agg_df.columns
    right_df = agg_df.select(
        struct(col(group_col).alias("key")).alias("_key"), *value_cols
    )
    left_df = df.withColumn("_key", struct(col(key).alias("key")))
    return left_df.join(right_df, "_key", "left").drop("_key")


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest`` to each edge: the minimum of the given endpoint and its neighbours."""
    minima = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    return left_join_aggregate(edges, endpoint, minima).withColumn(
        "lowest", coalesce("lowest", endpoint)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    return _with_min_neighbour(edges, "component").select(
        "node", col("lowest").alias("component")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    node, neighbour, min_node = map(col, ("node", "component", "lowest"))
    src = when(neighbour == min_node, node).otherwise(neighbour).alias("node")
    return (
        _with_min_neighbour(edges, "node")
        .select(src, min_node.alias("component"))
        .distinct()
    )


def _progress(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether the graph has converged (every ``node`` has degree 1)."""
    endpoints = edges.select(
        posexplode(array("node", "component")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    n_unconverged = count_if((col("side") == 0) & (col("links") > 1))
    degree_sum, converged = degrees.agg(
        zeroifnull(F.sum("links")), n_unconverged == 0
    ).first()
    return degree_sum // 2, converged
