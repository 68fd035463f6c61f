"""Read text files into DataFrames of numbered lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tabulark.filesystem import PathLike
from tabulark.functions.columns import column
from tabulark.operators.ordering import with_running_totals
from tabulark.storage import materialize


def read_lines(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read text from a file, folder or glob pattern into ``line_id`` and ``line`` columns."""
    numbered = with_file_order_row_number(spark.read.text(os.fspath(path)), "line_id")
    return numbered.withColumnRenamed("value", "line")


def with_file_order_row_number(scan: DataFrame, output_col: str) -> DataFrame:
    """Add a one-based row number to a file scan, ordered by file path and position in the file.

    To avoid sorting all rows, only the file blocks are sorted, and a per-block offset is added to
    each row's position. The scan is materialized first because Spark may split the files into
    different blocks on a later read.
    """
    block_keys = ["_file", "_block_start"]
    indexed = materialize(
        scan.select(
            "*",
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_block_start"),
            monotonically_increasing_id().alias("_place"),
        )
    )
    blocks = indexed.groupBy(block_keys).agg(
        count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    offsets = with_running_totals(blocks, block_keys, {"_through": "_rows"}).select(
        *block_keys, (col("_through") - col("_last")).alias("_shift")
    )
    return indexed.join(materialize(offsets), block_keys).select(
        (col("_place") + col("_shift")).alias(output_col), *map(column, scan.columns)
    )
