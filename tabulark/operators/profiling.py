"""Column profiling reports, each computed in a single pass over the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    explode,
    inline,
    lit,
    stddev_samp,
    struct,
    trim,
    try_divide,
    when,
)

from tabulark.functions.columns import column
from tabulark.functions.numbers import DECIMAL_PATTERN, is_int, log_bin
from tabulark.functions.statistics import skewness

_EMPTY, _TOKEN, _INTEGER, _DECIMAL, _OTHER = range(5)


def aggregate_to_rows(
    df: DataFrame, aggregate_sets: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Evaluate several sets of named aggregates in one pass and return a row for each set."""
    structs = [
        struct(*(expr.alias(name) for name, expr in aggs.items()))
        for aggs in aggregate_sets
    ]
    return df.agg(array(*structs).alias("_report")).select(inline("_report"))


def schema_report(df: DataFrame) -> DataFrame:
    """Report each column's ordinal position, data type, null count and null rate."""
    n_rows = count("*")
    aggregate_sets = [
        {
            "column_name": lit(name),
            "ordinal": lit(ordinal),
            "data_type": lit(data_type),
            "n_rows": n_rows,
            "n_null": n_rows - count(column(name)),
        }
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return aggregate_to_rows(df, aggregate_sets).withColumn(
        "null_share", try_divide("n_null", "n_rows")
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and skewness of numeric columns, as numbers."""
    aggregate_sets = [
        {
            "column_name": lit(name),
            "n_values": count(col),
            "mean": avg(col),
            "stddev": stddev_samp(col),
            "min_value": F.min(col),
            "max_value": F.max(col),
            "skewness": skewness(col),
        }
        for name, col in zip(columns, map(column, columns))
    ]
    return aggregate_to_rows(df, aggregate_sets)


def profile_column_types(
    df: DataFrame, columns: Sequence[str], null_token: str = "NA"
) -> DataFrame:
    """Count the null, integer, decimal and other values in string columns and infer their types.

    Returns two rows per column: ``na_is_null`` indicates whether ``null_token`` is treated as null
    or as ordinary text. As text, a single occurrence makes the inferred type ``string``.
    """
    classified = df.select(
        *(_classify_value(column(name), null_token).alias(name) for name in columns)
    )
    type_codes = {
        "empty": _EMPTY,
        "tokens": _TOKEN,
        "n_integer": _INTEGER,
        "n_decimal": _DECIMAL,
    }
    aggregate_sets = [
        {
            "column_name": lit(name),
            "total": count("*"),
            **{
                label: count_if(col == type_code)
                for label, type_code in type_codes.items()
            },
        }
        for name, col in zip(columns, map(column, columns))
    ]
    n_null = F.col("empty") + when(F.col("na_is_null"), F.col("tokens")).otherwise(0)
    n_numeric = F.col("n_integer") + F.col("n_decimal")
    n_other = F.col("total") - n_null - n_numeric
    inferred_type = (
        when((n_other > 0) | (n_numeric == 0), "string")
        .when(F.col("n_decimal") > 0, "double")
        .otherwise("int")
    )
    return (
        aggregate_to_rows(classified, aggregate_sets)
        .withColumn("na_is_null", explode(lit([False, True])))
        .select(
            "column_name",
            "na_is_null",
            n_null.alias("n_null"),
            "n_integer",
            "n_decimal",
            n_other.alias("n_other"),
            inferred_type.alias("inferred_type"),
        )
    )


def log_histogram(
    df: DataFrame, column_name: str, bins_per_decade: int = 10
) -> DataFrame:
    """Compute a log-scale histogram of the positive values in an integer column.

    Returns ``bin``, its ``lower`` (inclusive) and ``upper`` edge, its ``count`` and its ``share``.
    """
    counts = (
        df.filter(column(column_name) > 0)
        .groupBy(log_bin(column_name, bins_per_decade).alias("bin"))
        .count()
    )
    return counts.select(
        "bin",
        F.pow(10.0, F.col("bin") / bins_per_decade).alias("lower"),
        F.pow(10.0, (F.col("bin") + 1) / bins_per_decade).alias("upper"),
        "count",
        (F.col("count") / counts.agg(F.sum("count")).scalar()).alias("share"),
    )


def _classify_value(text: Column, null_token: str) -> Column:
    trimmed = trim(text)
    # Signs and digits sort between these two characters, so ordinary text skips both regex checks.
    may_be_number = trimmed.between("+", ":")
    return (
        when(text.isNull() | (trimmed == ""), _EMPTY)
        .when(trimmed == null_token, _TOKEN)
        .when(~may_be_number, _OTHER)
        .when(is_int(text), _INTEGER)
        .when(text.rlike(DECIMAL_PATTERN), _DECIMAL)
        .otherwise(_OTHER)
    )
