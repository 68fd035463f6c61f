"""Flight and plane loaders that parse numeric columns for the late-arrival jobs and models."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_subtract

from tabulark.filesystem import PathLike
from tabulark.functions.numbers import to_indicator, parse_int
from tabulark.operators.cleaning import parse_integer_columns
from tabulark.sources.datasets import FLIGHTS, PLANES

TIMING_COLUMNS = ("arr_delay", "dep_delay", "air_time")


def load_flights_with_timings(
    spark: SparkSession, data_dir: PathLike, required: Collection[str] = ()
) -> DataFrame:
    """Load flights with integer timing columns and a ``label`` of 1 for a positive arrival delay.

    Flights missing any of the ``required`` timings are dropped.
    """
    flights = parse_integer_columns(
        FLIGHTS.load(spark, data_dir), TIMING_COLUMNS, required
    )
    return flights.withColumn("label", to_indicator(col("arr_delay") > 0))


def load_planes_with_year(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Load planes, replacing ``year_built`` with the integer column ``plane_year``."""
    planes = PLANES.load(spark, data_dir)
    return planes.withColumn("plane_year", parse_int("year_built")).drop("year_built")


def load_flights_with_planes(
    spark: SparkSession, data_dir: PathLike, required: Collection[str] = ()
) -> DataFrame:
    """Load flights with parsed timings, left join them to planes and add ``plane_age``."""
    flights = load_flights_with_timings(spark, data_dir, required)
    planes = load_planes_with_year(spark, data_dir)
    return flights.join(planes, "tailnum", "left").withColumn(
        "plane_age", try_subtract("flight_year", "plane_year")
    )
