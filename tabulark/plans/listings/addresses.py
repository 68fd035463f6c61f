"""Compare listings that share a street address, such as resales and neighbouring flats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, zeroifnull

from tabulark.filesystem import PathLike
from tabulark.functions.columns import all_not_null
from tabulark.functions.numbers import to_indicator
from tabulark.operators.joins import tiled_join, with_group_aggregates
from tabulark.sources.datasets import LISTINGS


def address_self_join(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Self-join listings on address, returning all ordered pairs including self-pairs.

    An address with n listings produces n*n pairs, so a tiled join spreads them across the cluster.
    Use ``address_price_comparison`` to compare prices with only one row per listing.
    """
    listings = _load_listings_with_address(spark, data_dir)
    left, right = (
        listings.toDF(f"{side}_no", "streetaddress", f"{side}_price")
        for side in ("left", "right")
    )
    pairs = tiled_join(left, right, "streetaddress")
    return pairs.select(
        "left_no", "right_no", "streetaddress", "left_price", "right_price"
    )


def address_price_comparison(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return each listing with the count and mean sale price of other listings at its address."""
    price = col("salescloseprice").cast("decimal(28,0)")
    listings = with_group_aggregates(
        _load_listings_with_address(spark, data_dir),
        "streetaddress",
        listings=count("*"),
        prices=count(price),
        price_sum=F.sum(price),
    )
    other_price_sum = (col("price_sum") - zeroifnull(price)).cast("double")
    other_price_count = col("prices") - to_indicator(price.isNotNull())
    return listings.select(
        "listing_no",
        "streetaddress",
        "salescloseprice",
        (col("listings") - 1).alias("n_others"),
        try_divide(other_price_sum, other_price_count).alias("others_mean_price"),
    )


def _load_listings_with_address(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    listings = LISTINGS.load(spark, data_dir).filter(all_not_null("streetaddress"))
    return listings.select("listing_no", "streetaddress", "salescloseprice")
