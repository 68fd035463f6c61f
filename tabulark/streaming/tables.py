"""A Parquet table that supports streaming upserts without a full rewrite per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tabulark import filesystem
from tabulark.operators.cleaning import last_per_key
from tabulark.sources.literal import from_rows
from tabulark.sources.tables import (
    Version,
    publish_version,
    delete_version,
    list_versions,
)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A base snapshot plus per-batch deltas, merged on read to keep the latest row per key.

    Each batch writes only its own rows. Deltas are compacted into a new base once they reach the
    size of the current one, which keeps reads cheap and total rewrite cost proportional to the
    table size. Compacted versions are deleted if the same run wrote them. A table without keys
    has nothing to merge, so it is never compacted.

    Attributes:
        keys: The primary key columns. If empty, the table is append-only.
        fold_after: The minimum number of deltas before compaction is considered.
        fold_by: The number of deltas that forces compaction, regardless of their size.
    """

    root: str
    schema: StructType
    keys: Sequence[str] = ()
    fold_after: int = 8
    fold_by: int = 512

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch as a delta. Replaying a committed batch leaves the table as is."""
        spark = batch_df.sparkSession
        if any(
            version.number >= batch_id
            for versions in self._live(spark)
            for version in versions
        ):
            # Spark saves a batch's state only if its rows are computed, so write to the noop sink.
            batch_df.write.format("noop").mode("append").save()
            return
        delta_df = batch_df.withColumn("_batch", lit(batch_id).cast("bigint"))
        publish_version(spark, self._changes, delta_df.write.parquet, batch_id)
        if self.keys and self._needs_folding(spark):
            versions_to_compact = self._live(spark)
            publish_version(
                spark, self._base, self._latest_rows(spark).write.parquet, batch_id
            )
            for root, versions in zip((self._base, self._changes), versions_to_compact):
                for version in versions:
                    delete_version(spark, root, version)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self._latest_rows(spark).select(self.schema.names)

    @property
    def _base(self) -> str:
        return filesystem.join(self.root, "base")

    @property
    def _changes(self) -> str:
        return filesystem.join(self.root, "changes")

    def _live(self, spark: SparkSession) -> tuple[list[Version], list[Version]]:
        """Return the latest base version, if any, and the delta versions committed after it."""
        base = list_versions(spark, self._base)[-1:]
        base_batch_id = base[0].number if base else -1
        return base, [
            delta
            for delta in list_versions(spark, self._changes)
            if delta.number > base_batch_id
        ]

    def _latest_rows(self, spark: SparkSession) -> DataFrame:
        storage_schema = StructType(list(self.schema)).add("_batch", "long")
        paths = [
            filesystem.escape(version.path)
            for versions in self._live(spark)
            for version in versions
        ]
        if not paths:
            return from_rows(spark, [], storage_schema)
        df = spark.read.schema(storage_schema).parquet(*paths)
        return (
            last_per_key(df, self.keys, "_batch")
            if self.keys and len(paths) > 1
            else df
        )

    def _needs_folding(self, spark: SparkSession) -> bool:
        base, deltas = self._live(spark)
        if not self.fold_after <= len(deltas) < self.fold_by:
            return len(deltas) >= self.fold_by
        base_size, delta_size = (
            sum(filesystem.size_in_bytes(spark, version.path) for version in versions)
            for versions in (base, deltas)
        )
        return delta_size >= base_size
