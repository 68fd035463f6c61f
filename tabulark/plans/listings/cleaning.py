"""Listing cleaning steps, available as standalone jobs and as a full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ln, when

from tabulark.filesystem import PathLike
from tabulark.functions.columns import all_not_null
from tabulark.operators.cleaning import (
    first_per_key,
    filter_min_non_null,
    with_sigma_bounds,
    drop_outliers,
    drop_rows_with_values,
)
from tabulark.sources.datasets import LISTINGS

# The values of assumablemortgage that mean a buyer can take the mortgage over.
ASSUMABLE_MORTGAGE_VALUES = ("Yes w/ Qualifying", "Yes w/No Qualifying")

# Columns that are not predictive of a home's value.
UNUSED_COLUMNS = ("streetnumbernumeric", "unitnumber", "property_class")


def listings_not_assumable(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Filter out listings with an assumable mortgage, keeping those with an unknown status."""
    filtered = drop_rows_with_values(
        LISTINGS.load(spark, data_dir), "assumablemortgage", ASSUMABLE_MORTGAGE_VALUES
    )
    return filtered.select(
        "listing_no", "streetaddress", "salescloseprice", "assumablemortgage"
    )


def listings_with_any_price(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return listings that have a list price, a sale price or both."""
    price_columns = ["listprice", "salescloseprice"]
    filtered = LISTINGS.load(spark, data_dir).dropna(how="all", subset=price_columns)
    return filtered.select("listing_no", "streetaddress", *price_columns)


def listings_min_filled(
    spark: SparkSession, data_dir: PathLike, *, min_non_null: int = 2
) -> DataFrame:
    """Return listings with at least ``min_non_null`` non-null descriptive fields, and the count."""
    listings = LISTINGS.load(spark, data_dir)
    filtered = filter_min_non_null(
        listings, listings.drop("listing_no", *UNUSED_COLUMNS).columns, min_non_null
    )
    return filtered.select("listing_no", "streetaddress", "salescloseprice", "n_filled")


def listings_one_per_address(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Deduplicate listings by street address, keeping the earliest row intact."""
    listings = LISTINGS.load(spark, data_dir).select(
        "streetaddress",
        "listing_no",
        "city",
        "listprice",
        "salescloseprice",
        "livingarea",
    )
    return first_per_key(listings, ["streetaddress"], "listing_no")


def listings_price_outliers(
    spark: SparkSession, data_dir: PathLike, *, sigmas: float = 3.0
) -> DataFrame:
    """Return listings rejected by the three-sigma rule on log price, with the reason and bounds."""
    log_price = ln("salescloseprice")
    lower_bound = col("low_bound")
    upper_bound = col("high_bound")
    reason = (
        when(log_price.isNull(), "no_log")
        .when(lower_bound.isNull(), "no_bounds")
        .when(log_price <= lower_bound, "low")
        .when(log_price >= upper_bound, "high")
    )
    return (
        with_sigma_bounds(LISTINGS.load(spark, data_dir), log_price, sigmas)
        .select(
            "listing_no",
            "salescloseprice",
            reason.alias("reason"),
            lower_bound,
            upper_bound,
        )
        .filter(all_not_null("reason"))
    )


def listings_clean(
    spark: SparkSession, data_dir: PathLike, *, sigmas: float = 3.0
) -> DataFrame:
    """Build the modelling table: one complete listing per address, excluding price outliers."""
    return clean_listings(LISTINGS.load(spark, data_dir), sigmas).drop("listing_no")


def clean_listings(listings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Clean listings for modelling and add ``log_salescloseprice``.

    Listings with assumable mortgages are dropped first because they distort prices. Outliers are
    then removed by log price, which is approximately normal, unlike the raw price. Finally, rows
    with nulls are dropped and the rest are deduplicated by address, keeping the earliest.
    """
    listings = listings.drop(*UNUSED_COLUMNS)
    non_assumable = drop_rows_with_values(
        listings, "assumablemortgage", ASSUMABLE_MORTGAGE_VALUES
    )
    with_log_price = non_assumable.withColumn(
        "log_salescloseprice", ln("salescloseprice")
    )
    complete_listings = drop_outliers(
        with_log_price, "log_salescloseprice", sigmas
    ).filter(all_not_null(*listings.columns))
    return first_per_key(complete_listings, ["streetaddress"], "listing_no")
