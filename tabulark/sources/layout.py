"""Control the number of Parquet files in a table and compute per-file metrics."""

from __future__ import annotations

import posixpath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tabulark.filesystem import PathLike
from tabulark.sources.literal import from_rows
from tabulark.sources.tables import write_table


def write_even_files(df: DataFrame, root: PathLike, num_files: int) -> DataFrame:
    """Write ``df`` as ``num_files`` evenly sized files using round-robin partitioning."""
    return write_table(df.repartition(num_files), root)


def write_compacted(df: DataFrame, root: PathLike, max_files: int) -> DataFrame:
    """Compact a table into at most ``max_files`` files without a shuffle."""
    return write_table(df.coalesce(min(max_files, max(len(df.inputFiles()), 1))), root)


def list_file_names(table: DataFrame) -> list[str]:
    """Return the sorted names of a table's data files."""
    return sorted(unquote(posixpath.basename(path)) for path in table.inputFiles())


def aggregate_by_file(table: DataFrame, min_files: int, **metrics: Column) -> DataFrame:
    """Aggregate a stored table by file, with a zero-based ``file_no`` in file name order.

    The result is padded to at least ``min_files`` rows. Metrics are 0 for empty or unwritten files.
    """
    file_names = list_file_names(table)
    file_names += [None] * (min_files - len(file_names))
    files = from_rows(
        table.sparkSession, enumerate(file_names), "file_no int, file_name string"
    )
    file_metrics = table.groupBy(col("_metadata.file_name").alias("file_name")).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return files.join(file_metrics, "file_name", "left").select(
        "file_no", *(coalesce(name, lit(0)).alias(name) for name in metrics)
    )
