"""Block-based document storage that lets multi-pass operators reread text without shuffling it.

Each row is assigned a ``block`` of a few megabytes and a byte offset, ``place``, that orders it
within the block. Both are materialized, so blocks are stable across passes and task retries. The
table is bucketed, so only the messages sent to a block are shuffled, not the documents. To avoid
small files, the bucketing key is ``shelf``, a group of up to sixteen blocks from the same task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    shiftleft,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabulark.functions.columns import column
from tabulark.llm.batches import CHUNK_BYTES, ROW_BYTES
from tabulark.storage import materialize_bucketed

# Blocks whose ids differ only in these bits belong to the same group. Adjacent blocks fall in
# different groups, so even a small input is distributed across several tasks.
_BLOCK_IN_GROUP_MASK = 0b1111000


class Blocks(NamedTuple):
    """A table with ``shelf``, ``block``, ``place``, ``size``, ``text`` and passthrough columns.

    Attributes:
        aliases: Maps each passthrough column to its collision-free name in the table.
    """

    table: DataFrame
    aliases: dict[str, str]

    @classmethod
    def store(
        cls,
        docs: DataFrame,
        text_col: str,
        passthrough_cols: Sequence[str],
        block_bytes: int = CHUNK_BYTES,
    ) -> Blocks:
        aliases = {
            name: "text" if name == text_col else f"_{i}"
            for i, name in enumerate(passthrough_cols)
        }
        size = (
            coalesce(octet_length(column(text_col)), lit(0)).cast("bigint") + ROW_BYTES
        )
        indexed_df = docs.select(
            column(text_col).alias("text"),
            size.alias("size"),
            arrow_udf(_cumulative_byte_offsets, "bigint")
            .asNondeterministic()(size)
            .alias("place"),
            *(
                column(name).alias(alias)
                for name, alias in aliases.items()
                if name != text_col
            ),
        )
        partition_prefix = shiftleft(spark_partition_id().cast("bigint"), 32)
        block_id = partition_prefix + floor(col("place") / block_bytes)
        blocks_df = _with_block_group(indexed_df.withColumn("block", block_id))
        return cls(materialize_bucketed(blocks_df, "shelf"), aliases)

    @property
    def texts(self) -> DataFrame:
        return self.table.select("shelf", "block", "place", "text")

    @property
    def carried(self) -> StructType:
        return self.table.select(*self.aliases.values()).schema


def apply_per_block(
    blocks_df: DataFrame,
    messages_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], list],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each block's rows, sorted by ``place``, and the messages for that block."""
    arrow_schema = to_arrow_schema(schema)

    def evaluate(group_rows: pa.Table, group_messages: pa.Table) -> pa.Table:
        results = []
        for block_id in pc.unique(group_rows["block"]):
            rows, messages = (
                table.filter(pc.equal(table["block"], block_id))
                for table in (group_rows, group_messages)
            )
            results.append(
                pa.table(func(rows.sort_by("place"), messages), schema=arrow_schema)
            )
        return pa.concat_tables(results)

    cogrouped = blocks_df.groupBy("shelf").cogroup(
        _with_block_group(messages_df).groupBy("shelf")
    )
    return cogrouped.applyInArrow(evaluate, schema)


def _with_block_group(df: DataFrame) -> DataFrame:
    return df.withColumn("shelf", col("block").bitwiseAND(~_BLOCK_IN_GROUP_MASK))


def _cumulative_byte_offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    total_bytes = 0
    for batch in batches:
        sizes = batch.to_numpy()
        yield pa.array(total_bytes + np.cumsum(sizes) - sizes)
        total_bytes += sizes.sum()
