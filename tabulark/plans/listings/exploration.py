"""Exploratory analysis of the raw listings, including duplicates, zeros and outliers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, percentile_approx, stddev_samp

from tabulark.filesystem import PathLike
from tabulark.functions.columns import all_not_null
from tabulark.functions.statistics import linear_fit, skewness
from tabulark.operators.profiling import describe, log_histogram, schema_report
from tabulark.operators.sampling import sample_by_key
from tabulark.sources.datasets import LISTINGS
from tabulark.sources.tables import write_report

log = logging.getLogger(__name__)

PRICE_COLUMN = "salescloseprice"
MEASURES = ("listprice", PRICE_COLUMN, "livingarea", "bedrooms", "yearbuilt")
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def listings_schema_report(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Report each column's type and missing values to help decide which columns to drop."""
    return schema_report(LISTINGS.load(spark, data_dir))


def listings_describe(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return the count, mean, spread, range and skewness of each numeric measure."""
    return describe(LISTINGS.load(spark, data_dir), MEASURES)


def listings_explore(
    spark: SparkSession, data_dir: PathLike, *, output: PathLike | None = None
) -> DataFrame:
    """Return one row with the table shape, price statistics and a fit of price on living area.

    Column names and types are logged and written to ``output/report``.
    """
    listings = LISTINGS.load(spark, data_dir)
    log.info("Listing columns: %s", ", ".join(map(" ".join, listings.dtypes)))
    write_report(spark, output, listings.dtypes, "column_name string, type string")
    trend = linear_fit(PRICE_COLUMN, "livingarea")
    return listings.agg(
        count("*").alias("n_rows"),
        lit(len(listings.columns)).alias("n_columns"),
        count(PRICE_COLUMN).alias("price_count"),
        avg(PRICE_COLUMN).alias("price_mean"),
        stddev_samp(PRICE_COLUMN).alias("price_stddev"),
        F.min(PRICE_COLUMN).alias("price_min"),
        F.max(PRICE_COLUMN).alias("price_max"),
        skewness("listprice").alias("listprice_skewness"),
        trend.slope,
        trend.intercept,
    )


def listings_price_histogram(
    spark: SparkSession, data_dir: PathLike, *, bins_per_decade: int = 10
) -> DataFrame:
    """Return a log-scale histogram of positive sale prices."""
    histogram = log_histogram(
        LISTINGS.load(spark, data_dir), PRICE_COLUMN, bins_per_decade
    )
    return histogram.toDF("bin", "lower_price", "upper_price", "n_listings", "share")


def listings_half_sample(
    spark: SparkSession, data_dir: PathLike, *, fraction: float = 0.5, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of living areas and sale prices for a scatter plot."""
    points = LISTINGS.load(spark, data_dir).select(
        "listing_no", "livingarea", PRICE_COLUMN
    )
    return sample_by_key(points, ["listing_no"], fraction, seed)


def city_price_area_fit(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return the least-squares fit of sale price on living area and their correlation per city."""
    return (
        LISTINGS.load(spark, data_dir)
        .filter(all_not_null(PRICE_COLUMN, "livingarea"))
        .groupBy("city")
        .agg(count("*").alias("n_listings"), *linear_fit(PRICE_COLUMN, "livingarea"))
    )


def city_price_quantiles_approx(
    spark: SparkSession, data_dir: PathLike, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate sale price quartiles and the 99th percentile per city using mergeable sketches.

    Each estimate is an observed price whose rank is off by at most ``rank_error`` times the city's
    price count.
    """
    estimates = percentile_approx(
        PRICE_COLUMN, list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        LISTINGS.load(spark, data_dir)
        .filter(all_not_null(PRICE_COLUMN))
        .groupBy("city")
        .agg(
            count("*").alias("n_prices"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
