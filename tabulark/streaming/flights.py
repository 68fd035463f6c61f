"""Streaming jobs that incrementally update tables from incoming flight files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    date_add,
    dayofmonth,
    isnotnull,
    last_day,
    lit,
    make_date,
    when,
)

from tabulark.filesystem import PathLike
from tabulark.functions.numbers import parse_int
from tabulark.sources.datasets import AIRPORTS, FLIGHTS
from tabulark.storage import resolve_output_folder
from tabulark.streaming.queries import (
    FILES_PER_BATCH,
    run_available_now,
    build_parquet_writer,
    build_table_writer,
)
from tabulark.streaming.tables import MergeOnReadTable


def stream_route_counts(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    source: PathLike | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    output: PathLike | None = None,
) -> DataFrame:
    """Upsert the flight count and total distance per route into ``output/routes``."""
    totals = (
        FLIGHTS.stream(spark, source or data_dir, files_per_batch)
        .groupBy("origin", "dest")
        .agg(count("*").alias("n"), F.sum("distance").alias("total_distance"))
    )
    table = MergeOnReadTable(
        resolve_output_folder(spark, output, "routes"),
        totals.schema,
        ["origin", "dest"],
    )
    run_available_now(spark, build_table_writer(totals, table))
    return table.read(spark)


def stream_daily_airport_delays(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    source: PathLike | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    output: PathLike | None = None,
) -> DataFrame:
    """Upsert delayed arrival counts per date and destination into ``output/days``.

    Late-arriving records update their date's counts regardless of age. Flights with no valid date
    go to ``output/quarantine``. Airport names are joined at read time, so they are never stale.
    """
    flights = FLIGHTS.stream(spark, source or data_dir, files_per_batch)
    keys = ["flight_date", "dest"]
    daily_counts = (
        flights.withColumns(
            {"flight_date": _flight_date(), "arr_delay": parse_int("arr_delay")}
        )
        .filter(isnotnull("flight_date"))
        .groupBy(keys)
        .agg(
            count("*").alias("n_flights"),
            count("arr_delay").alias("n_known"),
            count_if(col("arr_delay") > 0).alias("n_late"),
        )
    )
    invalid_flights = flights.filter(_flight_date().isNull())
    table = MergeOnReadTable(
        resolve_output_folder(spark, output, "days"), daily_counts.schema, keys
    )
    quarantine_path = resolve_output_folder(spark, output, "quarantine")
    run_available_now(
        spark,
        build_table_writer(daily_counts, table),
        build_parquet_writer(invalid_flights, quarantine_path),
    )

    airport_names = AIRPORTS.load(spark, data_dir).select(
        col("faa").alias("dest"), "airport_name"
    )
    enriched = table.read(spark).join(airport_names, "dest", "left")
    return enriched.select(*keys, "airport_name", "n_flights", "n_known", "n_late")


def stream_flights_dedup(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    source: PathLike | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    output: PathLike | None = None,
) -> DataFrame:
    """Append deduplicated flights to ``output/flights``, however late the duplicates arrive.

    Duplicates differ only in ``record_id``. Unlike ``dropDuplicates``, an aggregation combines them
    before the shuffle, so a heavily duplicated record does not cause skew. In a stream,
    ``current_timestamp`` is the batch time, so a flight is new if its min and max times are equal.
    """
    flights = FLIGHTS.stream(spark, source or data_dir, files_per_batch).drop(
        "record_id"
    )
    new_flights = (
        flights.withColumn("batch_time", current_timestamp())
        .groupBy(flights.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    table = MergeOnReadTable(
        resolve_output_folder(spark, output, "flights"), new_flights.schema
    )
    run_available_now(spark, build_table_writer(new_flights, table))
    return table.read(spark)


def _flight_date() -> Column:
    """Return the flight date, or null if it is invalid or outside the years 1900 to 9999."""
    year, month, day = map(col, ("flight_year", "flight_month", "flight_day"))
    is_valid_month = year.between(1900, 9999) & month.between(1, 12)
    month_start = when(is_valid_month, make_date(year, month, lit(1)))
    return when(
        day.between(1, dayofmonth(last_day(month_start))),
        date_add(month_start, day - 1),
    )
