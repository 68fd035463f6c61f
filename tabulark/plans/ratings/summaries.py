"""Load ratings and aggregate them by item and by user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    flatten,
    floor,
    sort_array,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tabulark.filesystem import PathLike
from tabulark.operators.joins import with_group_aggregates
from tabulark.operators.ordering import with_row_number
from tabulark.plans.ratings.inputs import (
    load_all_ratings,
    load_latest_ratings,
    hold_out_latest,
)
from tabulark.sources.datasets import RATING_LINES
from tabulark.sources.records import RATING
from tabulark.sources.tables import write_tables


def ratings_load(
    spark: SparkSession, data_dir: PathLike, *, output: PathLike | None = None
) -> DataFrame:
    """Write parsed ratings to ``output/ratings`` and invalid lines to ``output/quarantine``."""
    lines = RATING_LINES.load(spark, data_dir)
    ratings, _ = write_tables(
        output, ratings=RATING.parse(lines), quarantine=RATING.rejects(lines)
    )
    return ratings


def item_rating_totals(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return the count, sum and mean of each item's ratings, including duplicates."""
    return (
        load_all_ratings(spark, data_dir)
        .groupBy("item_id")
        .agg(count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum"))
        .withColumn("mean_rating", col("rating_sum") / col("n_ratings"))
    )


def user_item_lists(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Collect each user's rated item IDs into an ascending array, including duplicates.

    Duplicates are shuffled as counts and expanded at the end. Each array must still fit in one
    row; use ``user_item_pages`` for users with many millions of ratings.
    """
    rating_counts = (
        load_all_ratings(spark, data_dir).groupBy("user_id", "item_id").count()
    )
    runs = sort_array(
        collect_list(struct("item_id", col("count").cast("int").alias("n")))
    )
    expanded_runs = transform(runs, lambda run: array_repeat(run["item_id"], run["n"]))
    return rating_counts.groupBy("user_id").agg(
        flatten(expanded_runs).alias("item_ids"), F.sum("count").alias("n_ratings")
    )


def user_item_pages(
    spark: SparkSession, data_dir: PathLike, *, page_size: int = 100
) -> DataFrame:
    """Return the same item IDs as ``user_item_lists``, paginated to keep row size bounded."""
    ratings = load_all_ratings(spark, data_dir).drop("rating")
    numbered = with_row_number(ratings, ["user_id", "item_id", "line_id"], "place")
    page = floor((col("place") - col("first")) / page_size).alias("page_no")
    return (
        with_group_aggregates(numbered, "user_id", first=F.min("place"))
        .groupBy("user_id", page)
        .agg(sort_array(collect_list("item_id")).alias("item_ids"))
    )


def ratings_baseline_error(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Compute the baseline MSE of predicting each user's latest rating with the item's mean.

    An item's MSE is the variance of its held-out ratings plus the squared difference between its
    held-out and training means, so one aggregation by item avoids joining the means back.
    """
    held_out_rating = when(col("held_out"), col("rating"))
    train_rating = when(~col("held_out"), col("rating"))
    item_stats = (
        hold_out_latest(load_latest_ratings(spark, data_dir))
        .groupBy("item_id")
        .agg(
            count(train_rating).alias("n_train"),
            count(held_out_rating).alias("n_held_out"),
            (
                var_pop(held_out_rating)
                + (avg(held_out_rating) - avg(train_rating)) ** 2
            ).alias("mse"),
        )
    )
    n_scored = zeroifnull(F.sum(when(col("n_train") > 0, col("n_held_out"))))
    return item_stats.agg(
        zeroifnull(F.sum("n_train")).alias("n_train"),
        zeroifnull(F.sum("n_held_out")).alias("n_held_out"),
        n_scored.alias("n_scored"),
        try_divide(F.sum(col("mse") * col("n_held_out")), n_scored).alias("mse"),
    )
