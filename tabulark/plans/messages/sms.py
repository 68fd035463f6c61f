"""Reading text messages from lines of ``id;text;label``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim, when

from tabulark.filesystem import PathLike
from tabulark.functions.columns import all_not_null
from tabulark.functions.delimited import field, is_valid_record
from tabulark.functions.numbers import parse_int
from tabulark.functions.text import null_if_empty
from tabulark.sources.datasets import SMS_LINES

SEPARATOR = ";"

# The parser for each field, in file order.
FIELD_PARSERS = {"id": parse_int, "text": null_if_empty, "label": parse_int}


def sms_load(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Parse non-blank lines into typed fields (null if invalid) and add a ``complete`` flag."""
    lines = SMS_LINES.load(spark, data_dir).filter(trim("line") != "")
    records = lines.withColumn(
        "record", when(is_valid_record("line", SEPARATOR), col("line"))
    )
    fields = {
        name: parser(field("record", SEPARATOR, position))
        for position, (name, parser) in enumerate(FIELD_PARSERS.items())
    }
    is_complete = all_not_null(*FIELD_PARSERS) & is_valid_record(
        "line", SEPARATOR, fields=len(FIELD_PARSERS)
    )
    return records.withColumns(fields).select(
        "line_id", *FIELD_PARSERS, is_complete.alias("complete")
    )
