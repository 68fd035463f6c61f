"""Predict home sale prices with linear regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ln, zeroifnull

from tabulark.filesystem import PathLike
from tabulark.functions.numbers import to_indicator
from tabulark.ml.classification import save_model
from tabulark.ml.encoding import CategoryEncoding, FeatureEncoder
from tabulark.ml.regression import fit_linear, predict, with_test_error
from tabulark.operators.sampling import get_train_split, with_holdout
from tabulark.plans.listings.cleaning import clean_listings
from tabulark.sources.datasets import LISTINGS
from tabulark.storage import materialize, resolve_output_folder

FEATURES = ("log_area", "area_unknown", "bedrooms", "yearbuilt", "city")


def with_area_features(listings: DataFrame) -> DataFrame:
    """Add ``log_area`` and an ``area_unknown`` indicator for non-positive areas.

    The area is log-transformed because prices grow as a power of the living area.
    """
    area = col("livingarea")
    features = {
        "log_area": zeroifnull(ln(area)),
        "area_unknown": to_indicator(area <= 0),
    }
    return listings.withColumns(features)


def listings_price_model(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    ridge: float = 0.001,
    train_share: float = 0.8,
    seed: int = 17,
    output: PathLike | None = None,
) -> DataFrame:
    """Predict the log sale price of each cleaned listing and report the error on the test split.

    The small ``ridge`` penalty makes unseen cities fall back to an average price level. The model
    is saved under ``output`` if it is set.
    """
    listings = with_area_features(
        clean_listings(LISTINGS.load(spark, data_dir))
    ).select("listing_no", col("log_salescloseprice").alias("log_price"), *FEATURES)
    split_listings = materialize(
        with_holdout(listings, ["listing_no"], train_share, seed)
    )
    encoder = FeatureEncoder(FEATURES, ["city"], CategoryEncoding.ONE_HOT)
    model = fit_linear(get_train_split(split_listings), encoder, "log_price", ridge)
    if output is not None:
        save_model(spark, model, resolve_output_folder(spark, output, "model"))
    return with_test_error(predict(model, split_listings), "log_price").drop(*FEATURES)
