"""Importing lines of ``name,age,city`` against a schema that requires all three fields.

Spark's readers ignore ``NOT NULL`` in a schema, so the requirement is checked line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from tabulark.filesystem import PathLike
from tabulark.functions.delimited import field, is_valid_record
from tabulark.functions.numbers import parse_int
from tabulark.sources.datasets import PEOPLE_LINES
from tabulark.sources.tables import write_tables

VALID_STATUS = "ok"


def validate_people(lines: DataFrame) -> DataFrame:
    """Parse the three fields and add a ``status``: ``ok`` or the first validation error."""
    name, age, city = (field("line", ",", position) for position in range(3))
    status = (
        when(~is_valid_record("line", ",", fields=3), "malformed")
        .when(col("name") == "", "no_name")
        .when(isnull("age"), "bad_age")
        .when(col("city") == "", "no_city")
        .otherwise(VALID_STATUS)
    )
    fields = {"name": name, "age": parse_int(age), "city": city}
    return lines.withColumns(fields).withColumn("status", status)


def people_validated_import(
    spark: SparkSession, data_dir: PathLike, *, output: PathLike | None = None
) -> DataFrame:
    """Write valid rows to ``output/people`` and rejects, with a reason, to ``output/quarantine``.

    Returns the status of every line as read back from the two tables.
    """
    validated = validate_people(PEOPLE_LINES.load(spark, data_dir))
    is_valid = col("status") == VALID_STATUS
    people, quarantine = write_tables(
        output,
        people=validated.filter(is_valid).select("line_id", "name", "age", "city"),
        quarantine=validated.filter(~is_valid).select("line_id", "line", "status"),
    )
    accepted = people.select(
        "line_id", lit(VALID_STATUS).alias("status"), "name", "age", "city"
    )
    return accepted.unionByName(quarantine.drop("line"), allowMissingColumns=True)
