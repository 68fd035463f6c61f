"""Size-limited training samples, the only corpus rows collected to the driver."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, isnotnull

from tabulark.operators.sampling import uniform_by_key
from tabulark.sources.literal import from_rows


def uniform_sample(
    df: DataFrame, keys: Sequence[str], limit: int, seed: int
) -> pa.Table:
    """Collect a uniform random sample of at most ``limit`` rows.

    The rows and their order depend only on the keys and the seed, not on the file layout.
    """
    return _first(df, uniform_by_key(keys, seed, "training") * df.count(), limit)


def stratified_sample(
    df: DataFrame, stratum: str, keys: Sequence[str], limit: int, seed: int
) -> pa.Table:
    """Collect at most ``limit`` rows, roughly balanced across strata that have enough rows.

    Deterministic in the same way as ``uniform_sample``. Rows with a null stratum are excluded.
    """
    counts_df = (
        df.filter(isnotnull(stratum)).groupBy(stratum).agg(count("*").alias("_rows"))
    )
    strata = counts_df.limit(limit + 1).collect()
    if len(strata) > limit:
        raise ValueError(
            f"A sample of {limit} rows cannot hold every value of {stratum}"
        )
    stratum_sizes_df = broadcast(from_rows(df.sparkSession, strata, counts_df.schema))
    sort_key = (
        uniform_by_key([stratum, *keys], seed, "training") * col("_rows") * len(strata)
    )
    return _first(df.join(stratum_sizes_df, stratum), sort_key, limit).drop_columns(
        "_rows"
    )


def _first(df: DataFrame, sort_key: Column, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows whose ``sort_key`` is below ``limit``, in sorted order.

    There is about one row per unit of ``sort_key``, so the filter leaves few excess rows.
    """
    sampled_df = df.withColumn("_turn", sort_key).filter(col("_turn") < limit)
    return sampled_df.orderBy("_turn").limit(limit).drop("_turn").toArrow()
