"""Build and run streaming queries that write to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tabulark import filesystem
from tabulark.session import fallback_settings
from tabulark.streaming.tables import MergeOnReadTable

FILES_PER_BATCH = 1000

# State grows with every distinct key, so keep it on disk and use changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_table_writer(changes: DataFrame, table: MergeOnReadTable) -> DataStreamWriter:
    """Build a writer that applies new and updated rows to ``table``, checkpointing in its root."""
    return (
        changes.writeStream.outputMode("update")
        .foreachBatch(table.apply)
        .option("checkpointLocation", filesystem.join(table.root, "_progress"))
    )


def build_parquet_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    """Build a writer that appends Parquet files. The sink's metadata log prevents duplicates."""
    return df.writeStream.format("parquet").options(
        path=folder, checkpointLocation=filesystem.join(folder, "_progress")
    )


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until all currently available files are processed."""
    queries = []
    try:
        with fallback_settings(spark, _ROCKSDB_STATE_SETTINGS):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
