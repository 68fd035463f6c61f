"""Register and inspect temporary views that expose DataFrames to SQL queries."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import NumericType

from tabulark.operators.profiling import aggregate_to_rows


def register_temp_views(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view, replacing any view with the same name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def list_temp_views(spark: SparkSession) -> list[str]:
    """Return the sorted names of the temporary views in the catalog."""
    return sorted(
        table.name for table in spark.catalog.listTables() if table.isTemporary
    )


def describe_views(spark: SparkSession, names: Collection[str]) -> DataFrame:
    """Return one row per view column with its ordinal, the view's row count and a numeric flag."""
    existing = [name for name in list_temp_views(spark) if name in names]
    if missing := sorted(set(names) - set(existing)):
        raise LookupError(
            f"The catalog has no session view called {', '.join(missing)}"
        )
    return reduce(
        DataFrame.unionByName, (_describe_view(spark, name) for name in existing)
    )


def _describe_view(spark: SparkSession, name: str) -> DataFrame:
    view = spark.table(name)
    return aggregate_to_rows(
        view,
        [
            {
                "view_name": lit(name),
                "column_name": lit(field.name),
                "ordinal": lit(ordinal),
                "n_rows": count("*"),
                "is_numeric": lit(isinstance(field.dataType, NumericType)),
            }
            for ordinal, field in enumerate(view.schema, start=1)
        ],
    )
