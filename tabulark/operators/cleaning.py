"""Integer parsing, deduplication, and filtering of unwanted values, sparse rows and outliers."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, max_by, min_by, struct

from tabulark.functions.columns import ColumnOrName, column
from tabulark.functions.numbers import to_indicator, is_int, parse_int
from tabulark.functions.statistics import sigma_bounds


def parse_integer_columns(
    df: DataFrame, columns: Collection[str], required: Collection[str] = ()
) -> DataFrame:
    """Parse string columns as integers. Invalid values become null or, if ``required``, drop the row.

    Filtering out nulls after parsing would give the same rows, but validate every string twice.
    """
    for name in required:
        df = df.filter(is_int(name))
    required_casts = {name: column(name).try_cast("int") for name in required}
    return df.withColumns({name: parse_int(name) for name in columns} | required_casts)


def drop_rows_with_values(
    df: DataFrame, col_name: str, values: Collection
) -> DataFrame:
    """Drop the rows where a column has one of ``values``. Unlike ``NOT IN``, this keeps nulls."""
    return df.filter(column(col_name).isNull() | ~column(col_name).isin(*values))


def filter_min_non_null(
    df: DataFrame,
    columns: Sequence[str],
    min_non_null: int,
    count_col: str = "n_filled",
) -> DataFrame:
    """Keep rows with at least ``min_non_null`` non-null values in ``columns``, adding the count."""
    non_null_count = sum(to_indicator(column(name).isNotNull()) for name in columns)
    return df.withColumn(count_col, non_null_count).filter(
        col(count_col) >= min_non_null
    )


def deduplicate_with_counts(df: DataFrame, count_col: str = "n_copies") -> DataFrame:
    """Deduplicate rows and add each row's occurrence count. Nulls compare as equal."""
    return df.groupBy(*map(column, df.columns)).agg(count("*").alias(count_col))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return each key's row with the lowest ``order_by``, which must be unique and non-null."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return each key's row with the highest ``order_by``, which must be unique and non-null."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def with_sigma_bounds(
    df: DataFrame, value_col: ColumnOrName, sigmas: float = 3.0
) -> DataFrame:
    """Add ``low_bound`` and ``high_bound``, ``sigmas`` standard deviations from the global mean."""
    bounds = df.agg(sigma_bounds(value_col, sigmas)).scalar()
    return (
        df.withColumn("_bounds", bounds)
        .withColumns(
            {"low_bound": col("_bounds.low"), "high_bound": col("_bounds.high")}
        )
        .drop("_bounds")
    )


def drop_outliers(
    df: DataFrame, value_col: ColumnOrName, sigmas: float = 3.0
) -> DataFrame:
    """Keep rows whose value lies strictly within ``sigmas`` standard deviations of the mean."""
    in_bounds = (column(value_col) > col("low_bound")) & (
        column(value_col) < col("high_bound")
    )
    return (
        with_sigma_bounds(df, value_col, sigmas)
        .filter(in_bounds)
        .drop("low_bound", "high_bound")
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Partial aggregation deduplicates within each partition before the shuffle.
    non_key_struct = struct(*(column(name) for name in df.columns if name not in keys))
    deduped_df = df.groupBy(*map(column, keys)).agg(
        agg_func(non_key_struct, column(order_by)).alias("_row")
    )
    return deduped_df.select(*map(column, keys), "_row.*")
