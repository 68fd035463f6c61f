"""Row numbers, running totals and top-N rows, without shuffling a table into one partition.

Rows are range-partitioned by the sort order. A row's global row number or running total is its
value within the partition plus an offset: the total of all preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tabulark.functions.columns import ColumnOrName
from tabulark.sources.literal import from_rows
from tabulark.storage import checkpoint

SortOrder = Sequence[ColumnOrName]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_PARTITION_OFFSET_MASK = 2**33 - 1


def with_row_number(
    df: DataFrame, order: SortOrder, output_col: str, *, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers and return the rows in sorted order.

    ``order`` should end in a unique column: rows with equal sort keys land in the same partition.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", spark_partition_id())
        .withColumn(
            output_col, monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
        )
    )
    with_offsets = _with_partition_offsets(partitioned, {"_earlier": count("*")})
    return with_offsets.withColumn(
        output_col, col(output_col) + col("_earlier") + start
    ).drop("_range", "_earlier")


def with_running_totals(
    df: DataFrame, order: SortOrder, totals: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums up to and including the current row.

    Args:
        order: A sort order without ties.
        totals: Maps each output column to the column to sum, which must not contain nulls.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {name: F.sum(source) for name, source in totals.items()}
    return (
        _with_partition_offsets(partitioned, sums)
        .withColumns(
            {
                name: col(name) + total.over(running_window)
                for name, total in sums.items()
            }
        )
        .drop("_range")
    )


def top_n_rows(df: DataFrame, order: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each partition emits at most ``n`` rows."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Each partition is limited to ``n`` rows per group before the shuffle, so a skewed group is
    never sent to a single task in full.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n > int(threshold):
        # Spark only applies the pre-shuffle limit automatically up to this threshold.
        with_partition_id = df.withColumn("_source", spark_partition_id())
        df = _rank_and_limit(
            with_partition_id, [*keys, "_source"], order, n, rank_col
        ).drop("_source", rank_col)
    return _rank_and_limit(df, keys, order, n, rank_col)


def _rank_and_limit(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def _with_partition_offsets(df: DataFrame, totals: Mapping[str, Column]) -> DataFrame:
    """Add the totals of all preceding partitions. Collects one row per partition to the driver."""
    partition_totals = df.groupBy("_range").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    offsets, running_totals = [], [0] * len(totals)
    for partition_id, *values in sorted(partition_totals.collect()):
        offsets.append((partition_id, *running_totals))
        running_totals = [acc + value for acc, value in zip(running_totals, values)]
    offsets_df = from_rows(df.sparkSession, offsets, partition_totals.schema)
    return df.join(broadcast(offsets_df), "_range")
