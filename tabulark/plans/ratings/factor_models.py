"""Matrix factorisation recommenders with ten latent factors per user and item."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabulark.filesystem import PathLike
from tabulark.functions.columns import all_not_null
from tabulark.functions.numbers import dot_product
from tabulark.functions.statistics import mean_squared_error
from tabulark.ml.factorization import FactorizationModel, factorize
from tabulark.operators.sampling import get_test_split, get_train_split, with_holdout
from tabulark.plans.ratings.inputs import load_latest_ratings, hold_out_recent
from tabulark.sources.datasets import RATING_LINES
from tabulark.sources.records import RATING
from tabulark.sources.tables import write_report
from tabulark.storage import materialize, create_scratch_folder

log = logging.getLogger(__name__)

SEED = 17


def ratings_als_holdout(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    train_share: float = 0.8,
    seed: int = SEED,
    output: PathLike | None = None,
) -> DataFrame:
    """Fit ALS on the training split, predict all ratings and report the test MSE.

    A prediction is null if the user or item is missing from the training split. The number of
    invalid lines is logged and written to ``output/report``.
    """
    lines = RATING_LINES.load(spark, data_dir)
    ratings = materialize(
        with_holdout(RATING.parse(lines), ["line_id"], train_share, seed)
    )
    skipped_count = lines.count() - ratings.count()
    log.info("Skipped %d unreadable rating lines", skipped_count)
    write_report(spark, output, [(skipped_count,)], "skipped_lines bigint")
    predictions = materialize(
        factorize(get_train_split(ratings), seed=seed).predict(ratings)
    )
    test_mse = get_test_split(predictions).agg(
        mean_squared_error("rating", "prediction")
    )
    return predictions.withColumn("test_mse", test_mse.scalar())


def ratings_als_factors(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    seed: int = SEED,
    output: PathLike | None = None,
) -> DataFrame:
    """Factorise the latest ratings into ``output/user_factors`` and ``output/item_factors``."""
    model = factorize(load_latest_ratings(spark, data_dir), seed=seed).save(output)
    users, items = (
        factors.select(lit(side), "id", "n_ratings", "vector")
        for side, factors in (("user", model.users), ("item", model.items))
    )
    return users.union(items).toDF("side", "entity_id", "n_ratings", "factors")


def ratings_als_recommendations(
    spark: SparkSession, data_dir: PathLike, *, count: int = 10, seed: int = SEED
) -> DataFrame:
    """Return each user's top-scoring unrated items, with the user and item factors."""
    ratings = load_latest_ratings(spark, data_dir)
    model = factorize(ratings, seed=seed)
    return model.attach(materialize(model.recommend(ratings, count))).select(
        "user_id", "item_rank", "item_id", "score", "user_factors", "item_factors"
    )


def ratings_saved_model_predictions(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    seed: int = SEED,
    output: PathLike | None = None,
) -> DataFrame:
    """Save factors to ``output``, then reload them to predict each user's latest 20% of ratings.

    Those ratings are held out from training.
    """
    folder = output or create_scratch_folder(spark)
    ratings = materialize(
        hold_out_recent(load_latest_ratings(spark, data_dir), one_in=5)
    )
    factorize(ratings.filter(~col("held_out")), seed=seed).save(folder)
    return predict_pairs(
        ratings.filter("held_out").select("user_id", "item_id", "rating"), folder
    )


def predict_pairs(pairs: DataFrame, folder: PathLike) -> DataFrame:
    """Add ``prediction`` and both factor vectors to ``user_id``/``item_id`` pairs.

    The model is loaded without retraining from ``folder``, the output of any job that saves
    factors. Pairs with an unseen user or item are dropped.
    """
    factor_columns = ["user_factors", "item_factors"]
    matched = (
        FactorizationModel.load(pairs.sparkSession, folder)
        .attach(pairs)
        .filter(all_not_null(*factor_columns))
    )
    return matched.select(
        *pairs.columns,
        dot_product(*factor_columns).alias("prediction"),
        *factor_columns,
    )
