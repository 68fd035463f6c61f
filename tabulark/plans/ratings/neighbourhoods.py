"""Neighbourhood collaborative filtering using cosine similarity of user-mean-centred ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabulark.filesystem import PathLike
from tabulark.operators.neighbours import (
    DEFAULT_SEARCH_DEPTH,
    MIN_SIMILARITY,
    approximate_neighbours,
    nearest_neighbours,
    normalize_vectors,
)
from tabulark.operators.sparse_products import compute_pair_dot_products
from tabulark.plans.ratings.inputs import (
    centre_by_user_mean,
    load_latest_ratings,
    hold_out_latest,
)
from tabulark.storage import materialize


def item_cosine_neighbours(
    spark: SparkSession, data_dir: PathLike, *, count: int = 10
) -> DataFrame:
    """Find each item's exact nearest neighbours using all users, including highly active ones."""
    item_vectors = _build_rating_vectors(
        load_latest_ratings(spark, data_dir), of="item_id", over="user_id"
    )
    return nearest_neighbours(item_vectors, count).select(
        col("id").alias("item_id"),
        col("rank").alias("neighbour_rank"),
        col("other").alias("neighbour_id"),
        "similarity",
        "n_common",
    )


def user_cosine_neighbours_approx(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    count: int = 10,
    depth: int = DEFAULT_SEARCH_DEPTH,
) -> DataFrame:
    """Find each user's approximate nearest neighbours, with exact similarity scores.

    Popular items are shared by almost all users, so an exact search would compare all pairs. This
    search starts from the top ``depth`` candidate raters of each item and may miss the closest
    neighbours.
    """
    user_vectors = _build_rating_vectors(
        load_latest_ratings(spark, data_dir), of="user_id", over="item_id"
    )
    return approximate_neighbours(user_vectors, count, depth=depth).select(
        col("id").alias("user_id"),
        col("other").alias("neighbour_id"),
        col("rank").alias("neighbour_rank"),
        "similarity",
    )


def neighbour_rating_predictions(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Predict each user's latest rating from their other ratings, weighted by item similarity.

    Only the similarities needed for a prediction are computed: at most one per rating.
    """
    ratings = materialize(hold_out_latest(load_latest_ratings(spark, data_dir)))
    held_out = ratings.filter("held_out").select("user_id", "item_id", "rating")
    training = ratings.filter(~col("held_out"))

    rated_items = training.select("user_id", col("item_id").alias("other"), "rating")
    item_pairs = rated_items.join(
        held_out.select("user_id", col("item_id").alias("id")), "user_id"
    )
    item_vectors = _build_rating_vectors(training, of="item_id", over="user_id")
    similarities = compute_pair_dot_products(
        item_pairs.select("id", "other").distinct(), item_vectors
    )
    neighbours = materialize(similarities.filter(col("dot") > MIN_SIMILARITY))
    predictions = (
        item_pairs.join(neighbours, ["id", "other"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_neighbours"),
            (F.sum(col("dot") * col("rating")) / F.sum("dot")).alias("prediction"),
        )
    )
    return held_out.join(predictions, "user_id", "left").fillna(0, ["n_neighbours"])


def _build_rating_vectors(ratings: DataFrame, *, of: str, over: str) -> DataFrame:
    return normalize_vectors(
        centre_by_user_mean(ratings)
        .select(of, over, "weight")
        .toDF("id", "dim", "weight")
    )
