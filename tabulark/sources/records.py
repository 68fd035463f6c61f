"""Parse raw lines into typed records. Batch and streaming jobs share these formats."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, split


@dataclass(frozen=True)
class LineFormat:
    """Validation and parsing rules for a line-based record format.

    Attributes:
        pattern: A regular expression that matches only valid lines.
        delimiter: A regular expression that matches the field delimiter in a valid line.
        fields: The name and type of each field, in order. Extra fields are ignored.
    """

    pattern: str
    delimiter: str
    fields: Mapping[str, str]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse each valid line into ``line_id`` and typed fields."""
        valid_lines = lines.filter(col("line").rlike(self.pattern))
        typed_columns = [
            get("parts", position).try_cast(data_type).alias(name)
            for position, (name, data_type) in enumerate(self.fields.items())
        ]
        return valid_lines.withColumn("parts", split("line", self.delimiter)).select(
            "line_id", *typed_columns
        )

    def rejects(self, lines: DataFrame) -> DataFrame:
        """Return ``line_id`` and the raw ``line`` for malformed lines that ``parse`` drops."""
        return lines.filter(~col("line").rlike(self.pattern)).select("line_id", "line")


# user,item,rating plus optional extra fields. Eighteen digits always fit in a bigint.
RATING = LineFormat(
    pattern=r"\A[0-9]{1,18},[0-9]{1,18},[0-9](?:\.[0-9]+)?(?:,|\z)",
    delimiter=",",
    fields={"user_id": "bigint", "item_id": "bigint", "rating": "double"},
)

# Two tab-separated integers plus optional extra fields.
POINT = LineFormat(
    pattern=r"\A-?[0-9]{1,9}\t-?[0-9]{1,9}(?:\t|\z)",
    delimiter="\t",
    fields={"col1": "int", "col2": "int"},
)

# id;text;label. Quoted text may contain semicolons, so only the first and last are delimiters.
LABELLED_SMS = LineFormat(
    pattern=r'\A[0-9]{1,9};(?:[^;"]++|"[^"]++");[01]\z',
    delimiter=r';(?<=\A[0-9]{1,9};)"?|"?;(?=[01]\z)',
    fields={"id": "int", "text": "string", "label": "int"},
)
