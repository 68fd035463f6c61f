"""Euclidean k-means clustering on non-null numeric columns. Cluster ids are zero-based."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, desc, lit, sqrt

from tabulark.sources.literal import from_rows

Point = tuple[float, ...]

# Spark's solver runs until the centres converge, which can exhaust maxIter on large datasets.
# Beyond this limit, iteration continues only while it reduces the cost significantly.
_SOLVER_ITERATIONS = 20


class Cluster(NamedTuple):
    """A cluster centre with the count, sum of squared distances and mean of its assigned points."""

    centre: Point
    n_points: int
    cost: float
    mean: Point


def fit_clusters(
    points: DataFrame,
    axes: Sequence[str],
    k: int,
    *,
    seed: int,
    max_iterations: int = 100,
    min_gain: float = 0.001,
) -> list[Cluster]:
    """Fit ``k`` clusters with seeded k-means||, or fewer if there are too few distinct points.

    Args:
        max_iterations: Maximum number of centre updates across all phases.
        min_gain: Minimum relative cost reduction required to run another iteration.
    """
    if points.isEmpty():
        return []
    vectors = points.select(array_to_vector(array(*axes)).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=min(max_iterations, _SOLVER_ITERATIONS)).fit(
        vectors
    )
    centres = sorted(tuple(centre.tolist()) for centre in model.clusterCenters())
    iterations_left = max_iterations - model.summary.numIter
    for _ in range(k):
        refined, iterations_left = _run_lloyd_iterations(
            points, axes, centres, iterations_left, min_gain
        )
        clusters = [cluster for cluster in refined if cluster.n_points]
        if len(clusters) == k or total_cost(clusters) == 0:
            break
        # Random initialization can miss points when a few outliers dominate the cost.
        centres = [cluster.centre for cluster in clusters]
        centres.append(_find_farthest_point(points, axes, centres))
    return clusters


def first_distinct_points(
    points: DataFrame, axes: Sequence[str], order_by: str, k: int
) -> list[Point]:
    """Return the first ``k`` distinct points by ``order_by``, for deterministic initialization."""
    first_k = (
        points.groupBy(*axes)
        .agg(F.min(order_by).alias(order_by))
        .orderBy(order_by)
        .limit(k)
    )
    return [tuple(float(row[axis]) for axis in axes) for row in first_k.collect()]


def refine_clusters(
    points: DataFrame,
    axes: Sequence[str],
    centres: Sequence[Point],
    iterations: int,
    min_gain: float = 0.0,
) -> list[Cluster]:
    """Repeatedly move each centre to the mean of its assigned points (Lloyd's algorithm).

    Empty clusters keep their centres. Stops early when an update would reduce the cost by a
    fraction of at most ``min_gain``.
    """
    return (
        _run_lloyd_iterations(points, axes, centres, iterations, min_gain)[0]
        if centres
        else []
    )


def _run_lloyd_iterations(
    points: DataFrame,
    axes: Sequence[str],
    centres: Sequence[Point],
    iterations: int,
    min_gain: float,
) -> tuple[list[Cluster], int]:
    """Return the refined clusters and the number of unused iterations."""
    clusters = _measure(points, axes, centres)
    while iterations > 0:
        gain = sum(c.n_points * math.dist(c.centre, c.mean) ** 2 for c in clusters)
        if gain <= min_gain * total_cost(clusters):
            break
        clusters = _measure(points, axes, [c.mean for c in clusters])
        iterations -= 1
    return clusters, iterations


def total_cost(clusters: Sequence[Cluster]) -> float:
    """Return the within-set sum of squared errors (WSSSE)."""
    return math.fsum(cluster.cost for cluster in clusters)


def assign_clusters(
    points: DataFrame, axes: Sequence[str], centres: Sequence[Point]
) -> DataFrame:
    """Add each point's nearest ``cluster`` and ``squared_distance``, breaking ties by lowest id."""
    if not centres:
        return points.selectExpr(
            "*", "int(NULL) AS cluster", "double(NULL) AS squared_distance"
        )
    # Non-nullable coordinates keep the generated code small enough for the JIT compiler.
    coordinates = [
        f"coalesce(double(`{axis}`), 0D) AS _x{i}" for i, axis in enumerate(axes)
    ]
    distance_exprs = {
        f"_d{index}": " + ".join(
            f"(_x{i} - {x!r}D) * (_x{i} - {x!r}D)" for i, x in enumerate(centre)
        )
        for index, centre in enumerate(centres)
    }
    when_clauses = " ".join(
        f"WHEN {name} THEN {index}" for index, name in enumerate(distance_exprs)
    )
    return (
        points.selectExpr("*", *coordinates)
        .selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in distance_exprs.items())
        )
        .selectExpr(
            "*",
            f"least({', '.join(distance_exprs)}, double('inf')) AS squared_distance",
        )
        .selectExpr(
            *(f"`{name}`" for name in points.columns),
            f"CASE squared_distance {when_clauses} END AS cluster",
            "squared_distance",
        )
    )


def with_centres(
    points: DataFrame, axes: Sequence[str], centres: Sequence[Point]
) -> DataFrame:
    """Add each point's ``cluster``, ``centre_<axis>`` columns and ``distance`` to the centre."""
    cluster = col("cluster")
    coordinates = [
        lit([centre[i] for centre in centres])
        .cast("array<double>")[cluster]
        .alias(f"centre_{axis}")
        for i, axis in enumerate(axes)
    ]
    distance = sqrt("squared_distance").alias("distance")
    assigned_df = assign_clusters(points, axes, centres)
    return assigned_df.select("*", *coordinates, distance).drop("squared_distance")


def build_cluster_summary(
    spark: SparkSession, axes: Sequence[str], clusters: Sequence[Cluster]
) -> DataFrame:
    """Return one row per ``cluster`` with ``centre_<axis>``, ``n_points`` and ``cluster_cost``."""
    centre_schema = ", ".join(f"`centre_{axis}` double" for axis in axes)
    return from_rows(
        spark,
        [(i, *c.centre, c.n_points, c.cost) for i, c in enumerate(clusters)],
        f"cluster int, {centre_schema}, n_points bigint, cluster_cost double",
    )


def _measure(
    points: DataFrame, axes: Sequence[str], centres: Sequence[Point]
) -> list[Cluster]:
    """Compute statistics for the given centres in one pass, collecting one row per cluster."""
    stats_df = (
        assign_clusters(points, axes, centres)
        .groupBy("cluster")
        .agg(F.count("*"), F.sum("squared_distance"), *map(avg, axes))
    )
    stats = {
        index: (count, cost, tuple(mean))
        for index, count, cost, *mean in stats_df.collect()
    }
    return [
        Cluster(centre, *stats.get(i, (0, 0.0, centre)))
        for i, centre in enumerate(centres)
    ]


def _find_farthest_point(
    points: DataFrame, axes: Sequence[str], centres: Sequence[Point]
) -> Point:
    farthest = (
        assign_clusters(points, axes, centres)
        .orderBy(desc("squared_distance"), *axes)
        .first()
    )
    return tuple(float(farthest[axis]) for axis in axes)
