"""Filters, aggregations and joins over the flight export.

The export stores delays and air times as raw strings. Codes are compared without normalisation,
null keys form their own group, and duplicate records are not removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    desc_nulls_last,
    lit,
    nullif,
    try_divide,
)

from tabulark.filesystem import PathLike
from tabulark.functions.numbers import exact_cube, is_even, parse_int
from tabulark.functions.statistics import share
from tabulark.operators.cleaning import last_per_key, parse_integer_columns
from tabulark.operators.ordering import top_n_rows, with_row_number
from tabulark.sources.catalog import register_temp_views
from tabulark.sources.datasets import AIRPORTS, FLIGHTS

LONG_DISTANCE_FILTER = "distance > 1000"
ROUTE_COUNTS_QUERY = "SELECT origin, dest, count(*) AS n FROM flights_tmp GROUP BY ALL"

_MINUTES_PER_HOUR = 60


def flights_preview(
    spark: SparkSession, data_dir: PathLike, *, count: int = 20
) -> DataFrame:
    """Return the first ``count`` records by ``record_id``, regardless of storage layout."""
    flights = FLIGHTS.load(spark, data_dir).select(
        "record_id", "carrier", "tailnum", "origin", "dest", "arr_delay", "distance"
    )
    return top_n_rows(flights, ["record_id"], count, "row_no")


def long_flights(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    condition: Column | str = LONG_DISTANCE_FILTER,
) -> DataFrame:
    """Return the tail number, route and carrier of flights over 1,000 miles.

    Pass a SQL string or Column expression as ``condition`` to override the filter.
    """
    filtered = FLIGHTS.load(spark, data_dir).filter(condition)
    return filtered.select(
        "record_id", "tailnum", "origin", "dest", "carrier", "distance"
    )


def flight_duration_hours(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return each flight's air time in minutes and hours, or null if it is not a valid integer."""
    return (
        FLIGHTS.load(spark, data_dir)
        .select("record_id", parse_int("air_time").alias("air_minutes"))
        .withColumn("duration_hours", col("air_minutes") / _MINUTES_PER_HOUR)
    )


def even_distance_cubes(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return flights with an even distance, along with the exact cube of that distance."""
    filtered = FLIGHTS.load(spark, data_dir).filter(is_even("distance"))
    return filtered.select(
        "record_id", "distance", exact_cube("distance").alias("distance_cubed")
    )


def flights_sorted_by_distance(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Number all flights by descending distance, breaking ties by ``record_id``."""
    flights = FLIGHTS.load(spark, data_dir).select(
        "record_id", "origin", "dest", "distance"
    )
    return with_row_number(
        flights, [desc_nulls_last("distance"), "record_id"], "sort_position"
    )


def flight_distance_total(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return one row with the flight count and the count, sum and mean of the distances."""
    totals = FLIGHTS.load(spark, data_dir).agg(
        F.count("*").alias("n_rows"),
        F.count("distance").alias("n_distances"),
        F.sum("distance").alias("total_distance"),
    )
    return totals.withColumn(
        "mean_distance", try_divide("total_distance", "n_distances")
    )


def shortest_flight_from_origin(
    spark: SparkSession, data_dir: PathLike, *, origin: str = "PDX"
) -> DataFrame:
    """Return one row with the count and minimum distance of flights departing from ``origin``."""
    departures = FLIGHTS.load(spark, data_dir).filter(col("origin") == origin)
    return departures.agg(
        F.count("*").alias("n_flights"), F.min("distance").alias("min_distance")
    )


def route_counts_sql(
    spark: SparkSession, data_dir: PathLike, *, query: str = ROUTE_COUNTS_QUERY
) -> DataFrame:
    """Register the ``flights_tmp`` temp view and run ``query`` (flights per route by default)."""
    register_temp_views({"flights_tmp": FLIGHTS.load(spark, data_dir)})
    return spark.sql(query)


def flights_per_plane(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Count flights per tail number, including unregistered ones."""
    return (
        FLIGHTS.load(spark, data_dir)
        .groupBy("tailnum")
        .agg(F.count("*").alias("n_flights"))
    )


def plane_last_destination(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return the latest destination, by ``record_id``, for each non-null tail number."""
    flights = FLIGHTS.load(spark, data_dir).select("tailnum", "record_id", "dest")
    return last_per_key(
        flights.filter(col("tailnum").isNotNull()), ["tailnum"], "record_id"
    )


def dest_plane_counts_approx(
    spark: SparkSession, data_dir: PathLike, *, standard_error: float = 0.02
) -> DataFrame:
    """Return the flight count and approximate distinct plane count for each destination.

    Only a fixed-size sketch for each destination is shuffled, not the tail numbers.
    """
    known_tailnum = nullif("tailnum", lit("NA"))
    return (
        FLIGHTS.load(spark, data_dir)
        .groupBy("dest")
        .agg(
            F.count("*").alias("n_flights"),
            approx_count_distinct(known_tailnum, standard_error).alias("approx_planes"),
        )
    )


def flights_with_airports(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Left join flights to destination airport details, which are null for unmatched airports."""
    airport_columns = ["airport_name", "lat", "lon", "alt", "tz"]
    airports = AIRPORTS.load(spark, data_dir).select(
        col("faa").alias("dest"), *airport_columns
    )
    joined = FLIGHTS.load(spark, data_dir).join(airports, "dest", "left")
    return joined.select(
        "record_id", "carrier", "tailnum", "origin", "dest", *airport_columns
    )


def route_delay_summary(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    condition: Column | str = LONG_DISTANCE_FILTER,
) -> DataFrame:
    """Summarise flight count, duration and delays per long-distance route, with airport names."""
    metrics = {
        "n_flights": F.count("*"),
        "mean_hours": avg("air_time") / _MINUTES_PER_HOUR,
        "mean_arr_delay": avg("arr_delay"),
        "late_share": share(col("arr_delay") > 0),
    }
    routes = (
        parse_integer_columns(
            FLIGHTS.load(spark, data_dir).filter(condition), ["air_time", "arr_delay"]
        )
        .groupBy("origin", "dest")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    airport_names = AIRPORTS.load(spark, data_dir).select("faa", "airport_name")
    for join_key in ("origin", "dest"):
        routes = routes.join(
            airport_names.toDF(join_key, f"{join_key}_name"), join_key, "left"
        )
    return routes.select("origin", "dest", "origin_name", "dest_name", *metrics)
