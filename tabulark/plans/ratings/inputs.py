"""Load and prepare input ratings: ``line_id``, ``user_id``, ``item_id``, ``rating``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, desc, max_by, row_number

from tabulark.filesystem import PathLike
from tabulark.operators.joins import ROWS_PER_TASK, with_group_aggregates
from tabulark.operators.ordering import with_row_number
from tabulark.sources.datasets import RATING_LINES
from tabulark.sources.records import RATING
from tabulark.storage import materialize


def load_all_ratings(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Load all valid ratings, including duplicate user-item pairs."""
    return RATING.parse(RATING_LINES.load(spark, data_dir))


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the latest rating per user and item, and add ``n_versions``. Supports streaming."""
    return ratings.groupBy("user_id", "item_id").agg(
        max_by("rating", "line_id").alias("rating"),
        F.max("line_id").alias("line_id"),
        count("*").alias("n_versions"),
    )


def load_latest_ratings(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Load the latest rating per user and item, materialized because recommenders reuse it."""
    return materialize(
        deduplicate_ratings(load_all_ratings(spark, data_dir)).drop("n_versions")
    )


def hold_out_latest(ratings: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag that marks each user's latest rating."""
    with_latest = with_group_aggregates(ratings, "user_id", latest=F.max("line_id"))
    return with_latest.withColumn("held_out", col("line_id") == col("latest")).drop(
        "latest"
    )


def hold_out_recent(
    ratings: DataFrame, one_in: int, *, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Add a ``held_out`` flag that marks the latest ``ceil(n / one_in)`` of each user's n ratings.

    A single shuffle both ranks and counts each user's ratings. To handle skew, the few users with
    more than ``rows_per_task`` ratings are ranked with a distributed sort, so their rows need not
    fit in one task.
    """
    counts = ratings.groupBy("user_id").count()
    hot_keys = broadcast(
        materialize(counts.filter(col("count") > rows_per_task).select("user_id"))
    )
    user_window = Window.partitionBy("user_id")
    newest_first = desc("line_id")
    recency_rank = (
        row_number().over(user_window.orderBy(newest_first)).cast("bigint") - 1
    )
    ranked = ratings.join(hot_keys, "user_id", "anti").select(
        *ratings.columns,
        recency_rank.alias("newer"),
        count("*").over(user_window).alias("n"),
    )
    if not hot_keys.isEmpty():
        hot_key_ratings = ratings.join(hot_keys, "user_id", "semi")
        numbered = with_row_number(hot_key_ratings, ["user_id", newest_first], "place")
        numbered = with_group_aggregates(
            numbered, "user_id", newest=F.min("place"), n=count("*")
        )
        recency_rank = col("place") - col("newest")
        ranked = ranked.union(numbered.select(*ratings.columns, recency_rank, "n"))
    is_recent = col("newer") * one_in < col("n")
    return ranked.select(*ratings.columns, is_recent.alias("held_out"))


def centre_by_user_mean(ratings: DataFrame) -> DataFrame:
    """Add ``weight``, the rating minus the user's mean, to remove per-user rating bias.

    The mean uses decimal arithmetic so that a rating equal to it gives exactly 0. Any
    floating-point error would be amplified by normalising to unit length.
    """
    mean = avg(col("rating").cast("decimal(28,18)")).cast("double")
    with_mean = with_group_aggregates(ratings, "user_id", mean=mean)
    return with_mean.withColumn("weight", col("rating") - col("mean")).drop("mean")
