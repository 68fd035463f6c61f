"""Column expressions for tokenizing messages and parsing names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    get,
    greatest,
    lit,
    nullif,
    size,
    split,
    try_element_at,
    udf,
)

from tabulark.functions.columns import ColumnOrName, column

NamePartsRule = Callable[[list[str]], str | None]


def words(text: ColumnOrName) -> Column:
    """Split on single spaces, keeping empty tokens so that joining them restores the text."""
    return split(column(text), " ")


def split_name(name: ColumnOrName) -> Column:
    """Split a name on each ASCII whitespace character, keeping empty parts."""
    return split(column(name), r"\s")


def first_element(array_col: ColumnOrName) -> Column:
    """Return the first element of an array, or null if it is empty."""
    return get(column(array_col), 0)


def last_element(array_col: ColumnOrName) -> Column:
    """Return the last element of an array, or null if it is empty."""
    return try_element_at(column(array_col), lit(-1))


def join_all_but_last(array_col: ColumnOrName) -> Column:
    """Join all elements except the last with single spaces."""
    array_col = column(array_col)
    return array_join(F.slice(array_col, 1, greatest(size(array_col) - 1, lit(0))), " ")


def apply_rule(rule: NamePartsRule, array_col: ColumnOrName) -> Column:
    """Map an array to a string with a Python UDF, for rules that built-ins cannot express.

    Arrays are transferred in Arrow batches. A null array returns null without calling ``rule``.
    """

    def null_safe(values):
        return None if values is None else rule(list(values))

    return udf(null_safe, "string", useArrow=True)(column(array_col))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(column(text), lit(""))
