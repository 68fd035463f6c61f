"""Load tab-separated points and cluster them with k-means. Duplicate points are kept."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabulark.filesystem import PathLike
from tabulark.ml.clustering import (
    build_cluster_summary,
    first_distinct_points,
    fit_clusters,
    refine_clusters,
    total_cost,
    with_centres,
)
from tabulark.session import run_concurrently
from tabulark.sources.datasets import POINT_LINES
from tabulark.sources.records import POINT
from tabulark.sources.tables import write_tables
from tabulark.storage import materialize

COORDINATE_COLUMNS = ("col1", "col2")


def points_load(
    spark: SparkSession, data_dir: PathLike, *, output: PathLike | None = None
) -> DataFrame:
    """Write parsed points to ``output/points`` and invalid lines to ``output/quarantine``."""
    lines = POINT_LINES.load(spark, data_dir)
    points, _ = write_tables(
        output, points=POINT.parse(lines), quarantine=POINT.rejects(lines)
    )
    return points


def points_kmeans_sweep(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    ks: Sequence[int] = (13, 14, 15, 16),
    seed: int = 1,
) -> DataFrame:
    """Return the clusters and total squared error (``wssse``) for each k, to help choose k."""
    points = _materialize_points(spark, data_dir)

    def fit_and_summarize(k: int) -> DataFrame:
        clusters = fit_clusters(points, COORDINATE_COLUMNS, k, seed=seed)
        return build_cluster_summary(spark, COORDINATE_COLUMNS, clusters).select(
            lit(k).alias("k"),
            "*",
            lit(total_cost(clusters)).alias("wssse"),
            lit(sum(cluster.n_points for cluster in clusters))
            .cast("bigint")
            .alias("total_points"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(fit_and_summarize, k) for k in ks]),
    )


def points_kmeans_overlay(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    k: int = 15,
    seed: int = 1,
    output: PathLike | None = None,
) -> DataFrame:
    """Return each point with its cluster centre and write the centres to ``output/centres``."""
    points = _materialize_points(spark, data_dir)
    clusters = fit_clusters(points, COORDINATE_COLUMNS, k, seed=seed)
    write_tables(
        output, centres=build_cluster_summary(spark, COORDINATE_COLUMNS, clusters)
    )
    return with_centres(
        points, COORDINATE_COLUMNS, [cluster.centre for cluster in clusters]
    )


def points_kmeans_fixed_start(
    spark: SparkSession, data_dir: PathLike, *, k: int = 15, iterations: int = 10
) -> DataFrame:
    """Run deterministic k-means, initialised with the first k distinct points by ``line_id``."""
    points = _materialize_points(spark, data_dir)
    initial_centres = first_distinct_points(points, COORDINATE_COLUMNS, "line_id", k)
    return build_cluster_summary(
        spark,
        COORDINATE_COLUMNS,
        refine_clusters(points, COORDINATE_COLUMNS, initial_centres, iterations),
    )


def _materialize_points(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Materialize the valid points to avoid parsing them again on every iteration."""
    return materialize(POINT.parse(POINT_LINES.load(spark, data_dir)))
