"""Strict parsing of a single delimited line.

A field is either unquoted, with no separators or double quotes, or fully double-quoted with no
embedded quotes. Spark's CSV parser silently repairs malformed fields, which validation must detect.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, replace

from tabulark.functions.columns import ColumnOrName, column


def is_valid_record(
    line: ColumnOrName, separator: str, fields: int | None = None
) -> Column:
    """Check that all fields are well-formed and that their count equals ``fields``, if given."""
    field_regex = _field_pattern(separator)
    sep_regex = re.escape(separator)
    quantifier = "*+" if fields is None else f"{{{fields - 1}}}"
    return column(line).rlike(
        rf"\A{field_regex}(?:{sep_regex}{field_regex}){quantifier}\z"
    )


def field(line: ColumnOrName, separator: str, index: int) -> Column:
    """Extract the unquoted field at zero-based ``index`` of a well-formed line; empty if absent."""
    field_regex = _field_pattern(separator)
    sep_regex = re.escape(separator)
    raw_field = regexp_extract(
        column(line), rf"\A(?:{field_regex}{sep_regex}){{{index}}}({field_regex})", 1
    )
    return replace(raw_field, lit('"'))


def _field_pattern(separator: str) -> str:
    # Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
    return f'(?:"[^"]*+"|[^"{re.escape(separator)}]*+)'
