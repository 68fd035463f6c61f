"""Ingestion, type profiling, repartitioning and compaction of flight files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tabulark import filesystem
from tabulark.filesystem import PathLike
from tabulark.operators.cleaning import parse_integer_columns
from tabulark.operators.profiling import profile_column_types
from tabulark.session import run_concurrently
from tabulark.sources.catalog import describe_views, register_temp_views
from tabulark.sources.datasets import AIRPORTS, FLIGHTS, PLANES
from tabulark.sources.delimited import Dialect, read_delimited
from tabulark.sources.layout import (
    list_file_names,
    aggregate_by_file,
    write_compacted,
    write_even_files,
)
from tabulark.sources.tables import write_table
from tabulark.storage import resolve_output_folder

NUMERIC_TEXT_COLUMNS = ("dep_time", "dep_delay", "arr_delay", "air_time")
CODE_COLUMNS = ("carrier", "tailnum", "origin", "dest")


def flight_files_catalog(
    spark: SparkSession, data_dir: PathLike, *, dialect: Dialect = Dialect()
) -> DataFrame:
    """Register the airport, flight and plane CSV files as temp views and list their columns.

    Schemas are inferred from all rows and no null token is assumed, so the result shows which
    numeric columns were inferred as strings. The views are named ``airports_tmp`` and so on.
    """
    readers = {
        f"{dataset.name}_tmp": partial(
            read_delimited,
            spark,
            dataset.raw_files(data_dir),
            dialect,
            infer_types=True,
        )
        for dataset in (AIRPORTS, FLIGHTS, PLANES)
    }
    register_temp_views(dict(zip(readers, run_concurrently(spark, readers.values()))))
    return describe_views(spark, readers)


def flight_report_from_paths(
    spark: SparkSession, data_dir: PathLike, *, dialect: Dialect = Dialect()
) -> DataFrame:
    """Aggregate flight counts and miles by destination and plane manufacturer from raw files.

    Flights with no matching plane or airport are kept, with a null manufacturer or airport name.
    """
    readers = [
        partial(read_delimited, spark, dataset.raw_files(data_dir), dialect)
        for dataset in (FLIGHTS, PLANES, AIRPORTS)
    ]
    flights, planes, airports = run_concurrently(spark, readers)
    # Pre-aggregate by destination and plane to avoid hot keys in the join.
    flight_totals = flights.groupBy("dest", "tailnum").agg(
        count("*").alias("n_flights"),
        F.sum(col("distance").try_cast("int")).alias("miles"),
    )
    airport_names = airports.withColumnsRenamed(dict(AIRPORTS.headers)).select(
        "faa", "airport_name"
    )
    return (
        flight_totals.join(planes.select("tailnum", "manufacturer"), "tailnum", "left")
        .groupBy("dest", "manufacturer")
        .agg(
            F.sum("n_flights").alias("n_flights"),
            F.sum("miles").alias("total_distance"),
        )
        .join(airport_names.withColumnRenamed("faa", "dest"), "dest", "left")
        .select("dest", "manufacturer", "airport_name", "n_flights", "total_distance")
    )


def flights_type_inference(
    spark: SparkSession, data_dir: PathLike, *, null_token: str = "NA"
) -> DataFrame:
    """Report each string column's inferred type and type counts, with and without a null token."""
    return profile_column_types(
        FLIGHTS.load(spark, data_dir),
        [*NUMERIC_TEXT_COLUMNS, *CODE_COLUMNS],
        null_token,
    )


def flights_gzip_import(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    pattern: str = "flights-*.txt.gz",
    dialect: Dialect = Dialect(null_token="NA"),
    output: PathLike | None = None,
) -> DataFrame:
    """Import the gzip files matching ``pattern`` into the typed table ``output/flights``.

    Uses an explicit schema. Each file is read by a single task because gzip is not splittable.
    """
    source_path = FLIGHTS.own_location(data_dir) or filesystem.join(data_dir, pattern)
    flights = read_delimited(spark, source_path, dialect, schema=FLIGHTS.schema)
    typed_flights = parse_integer_columns(flights, NUMERIC_TEXT_COLUMNS)
    return write_table(typed_flights, resolve_output_folder(spark, output, "flights"))


def flights_even_files(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    files: int = 16,
    output: PathLike | None = None,
) -> DataFrame:
    """Rewrite flights to ``output/flights`` as evenly sized files and return per-file totals."""
    output_path = resolve_output_folder(spark, output, "flights")
    written = write_even_files(FLIGHTS.load(spark, data_dir), output_path, files)
    file_stats = aggregate_by_file(
        written, files, n_rows=count("*"), distance_sum=F.sum("distance")
    )
    totals = struct(
        F.sum("n_rows").alias("total_rows"),
        F.sum("distance_sum").alias("total_distance"),
    )
    return file_stats.withColumn("totals", file_stats.agg(totals).scalar()).select(
        *file_stats.columns, "totals.*"
    )


def flights_compact_files(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    max_files: int = 4,
    output: PathLike | None = None,
) -> DataFrame:
    """Compact small flight files into ``output/flights`` and return monthly totals.

    The source is not modified. Totals are computed from the compacted files so that they can be
    reconciled against the source.
    """
    source = FLIGHTS.load(spark, data_dir)
    compacted = write_compacted(
        source, resolve_output_folder(spark, output, "flights"), max_files
    )
    return compacted.groupBy("flight_year", "flight_month").agg(
        count("*").alias("n_rows"),
        F.sum("distance").alias("distance_sum"),
        lit(len(list_file_names(source))).alias("files_before"),
        lit(len(list_file_names(compacted))).alias("files_after"),
    )
