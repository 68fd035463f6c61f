"""Read and write delimited files with options that let arbitrary text round-trip."""

from __future__ import annotations

import os
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, replace
from pyspark.sql.types import StringType, StructField, StructType

from tabulark.filesystem import PathLike
from tabulark.functions.columns import column

MULTILINE_SETTING = "spark.tabulark.csv.multiline"
ROWS_PER_FILE = 500_000


@dataclass(frozen=True)
class Dialect:
    """Format options for delimited files. Quotes inside a value are doubled (RFC 4180).

    Attributes:
        separator: The field delimiter.
        header: Whether each file starts with a header row.
        null_token: The string that represents a null value. An empty field is always null.
        multiline: Whether quoted values may contain line breaks, which makes files unsplittable.
            Defaults to ``spark.tabulark.csv.multiline``. If that is also unset, the files are
            scanned for multiline values first.
        line_end: The record terminator; detected per file if omitted.
    """

    separator: str = ","
    header: bool = True
    null_token: str = ""
    multiline: bool | None = None
    line_end: str | None = None

    def options(self) -> dict[str, str | bool]:
        """Return the options shared by Spark's CSV reader and writer."""
        options = {
            "sep": self.separator,
            "header": self.header,
            "nullValue": self.null_token,
            "emptyValue": self.null_token,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        return (
            options if self.line_end is None else {**options, "lineSep": self.line_end}
        )


def read_delimited(
    spark: SparkSession,
    path: PathLike,
    dialect: Dialect = Dialect(),
    *,
    schema: StructType | str | None = None,
    infer_types: bool = False,
    text_columns: Collection[str] = (),
) -> DataFrame:
    """Read delimited files, optionally compressed, from a file path, folder or glob pattern.

    Args:
        schema: Column names and types, applied by position; unparseable values become null.
            Without a schema or ``infer_types``, every column is read as a string.
        infer_types: Infer column types in an extra pass over all rows.
        text_columns: Columns to keep as strings during inference, so codes such as ``007`` keep
            their leading zeros. Names are case-insensitive.
    """
    if schema is not None and infer_types:
        raise ValueError("Pass either a schema or infer_types, not both.")
    path = os.fspath(path)
    options = {
        **dialect.options(),
        "multiLine": _is_multiline(spark, path, dialect),
        "charToEscapeQuoteEscaping": '"',
    }
    if infer_types:
        inferred = spark.read.options(**options).csv(path, inferSchema=True).schema
        text_names = {name.lower() for name in text_columns}
        schema = StructType(
            [
                StructField(f.name, StringType()) if f.name.lower() in text_names else f
                for f in inferred
            ]
        )
    return spark.read.options(**options).csv(path, schema=schema)


def write_delimited(
    df: DataFrame,
    path: PathLike,
    dialect: Dialect = Dialect(),
    *,
    compression: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write UTF-8 delimited files to a new folder, one or more per partition.

    Args:
        rows_per_file: Maximum rows per file, or 0 for no limit. Compressed or multiline files
            are unsplittable, so each is later read by a single task.
    """
    writer = df.write.options(**dialect.options(), maxRecordsPerFile=rows_per_file)
    writer.csv(os.fspath(path), compression=compression)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their types in ``schema``; values that cannot be cast become null."""
    current_types = {field.name: field.dataType for field in df.schema}
    return df.withColumns(
        {
            field.name: column(field.name).try_cast(field.dataType)
            for field in schema
            if current_types.get(field.name, field.dataType) != field.dataType
        }
    )


def _is_multiline(spark: SparkSession, path: str, dialect: Dialect) -> bool:
    if dialect.multiline is not None:
        return dialect.multiline
    if (setting := spark.conf.get(MULTILINE_SETTING, None)) is not None:
        return setting.lower() == "true"
    # A line ends inside a quoted value if its quote count is odd and a quote opens a field.
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    has_opening_quote = line.startswith('"') | line.contains(dialect.separator + '"')
    return (
        not spark.read.text(path)
        .filter(has_opening_quote & (quote_count % 2 == 1))
        .isEmpty()
    )
