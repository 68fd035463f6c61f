"""Maintain the latest ratings from a stream of rating lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulark.filesystem import PathLike
from tabulark.plans.ratings.inputs import deduplicate_ratings
from tabulark.sources.datasets import RATING_LINES
from tabulark.sources.records import RATING
from tabulark.storage import resolve_output_folder
from tabulark.streaming.queries import (
    FILES_PER_BATCH,
    run_available_now,
    build_parquet_writer,
    build_table_writer,
)
from tabulark.streaming.tables import MergeOnReadTable


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    source: PathLike | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    output: PathLike | None = None,
) -> DataFrame:
    """Upsert the latest rating per user and item into ``output/ratings``.

    The record with the highest ``line_id`` is kept, even if records arrive out of order. Malformed
    lines go to ``output/quarantine``.
    """
    lines = RATING_LINES.stream(spark, source or data_dir, files_per_batch)
    latest_ratings = deduplicate_ratings(RATING.parse(lines))
    ratings_path, quarantine_path = (
        resolve_output_folder(spark, output, name) for name in ("ratings", "quarantine")
    )
    table = MergeOnReadTable(
        ratings_path, latest_ratings.schema, ["user_id", "item_id"]
    )
    run_available_now(
        spark,
        build_table_writer(latest_ratings, table),
        build_parquet_writer(RATING.rejects(lines), quarantine_path),
    )
    return table.read(spark)
