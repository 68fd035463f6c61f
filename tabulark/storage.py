"""Store intermediate results so that they survive executor loss.

Checkpoints and scratch tables are written to the shared folder set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tabulark import filesystem
from tabulark.filesystem import PathLike
from tabulark.session import get_shuffle_partitions

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_MIN_ROWS_PER_PARTITION = 2**17
_SCRATCH_CODEC = "zstd"

_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class TimedCount(NamedTuple):
    rows: int
    seconds: float


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not _LOCAL_MASTER.fullmatch(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = filesystem.create_temporary_folder(
            spark, tempfile.gettempdir(), "tabulark"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return filesystem.create_temporary_folder(
        spark, get_shared_folder(spark), "tabulark"
    )


def resolve_output_folder(
    spark: SparkSession, output: PathLike | None, name: str
) -> str:
    """Return the path for ``name`` under ``output``, defaulting to a new scratch folder."""
    return filesystem.join(
        create_scratch_folder(spark) if output is None else output, name
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving the partitions and the row order within each."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table.

    Unlike a checkpoint, the table supports column pruning and has size statistics, which
    determine whether a later join can broadcast it.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    path = filesystem.join(folder, "rows")
    rows.write.parquet(path, compression=_SCRATCH_CODEC)
    table = spark.read.schema(rows.schema).parquet(filesystem.escape(path))
    _scratch_tables[table] = folder
    return table


def materialize_bucketed(
    rows: DataFrame,
    key: str,
    num_buckets: int | None = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Materialize ``rows`` as a bucketed scratch table, so grouping by ``key`` needs no shuffle.

    Each task writes one file per bucket it encounters, so input partitions should contain few keys.
    Spark reads files in batches of thousands of rows, so set ``rows_per_file`` for very large rows.
    """
    spark = rows.sparkSession
    name = f"tabulark_{uuid.uuid4().hex}"
    folder = create_scratch_folder(spark)
    writer = rows.write.bucketBy(num_buckets or get_shuffle_partitions(spark), key)
    if rows_per_file is not None:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.saveAsTable(
        name,
        format="parquet",
        path=filesystem.join(folder, "rows"),
        compression=_SCRATCH_CODEC,
    )
    try:
        table = spark.table(name)
    finally:
        # The catalog entry only provides bucketing metadata. Dropping it keeps the data files.
        spark.sql(f"DROP TABLE {name}")
    _scratch_tables[table] = folder
    return table


def ensure_materialized(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for repeatable reads, unless it is already a scratch table."""
    return rows if rows in _scratch_tables else checkpoint(rows)


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete the given scratch tables, ignoring DataFrames that this module did not materialize."""
    for table in tables:
        if (folder := _scratch_tables.pop(table, None)) is not None:
            filesystem.remove_if_created_this_run(table.sparkSession, folder)


def coalesce_small_partitions(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce partitions based on ``row_count`` to amortize task startup overhead."""
    return rows.coalesce(row_count // _MIN_ROWS_PER_PARTITION + 1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block and unpersist on exit.

    A DataFrame that was already cached stays cached.
    """
    level = rows.storageLevel
    if level.useMemory or level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def timed_count(rows: DataFrame) -> TimedCount:
    """Count the rows and measure the elapsed time."""
    start_time = time.perf_counter()
    return TimedCount(rows.count(), time.perf_counter() - start_time)
