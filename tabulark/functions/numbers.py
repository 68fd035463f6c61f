"""Column expressions for numeric parsing, conversion and binning."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Context, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, get, lit, log10, rint, when, zip_with

from tabulark.functions.columns import ColumnOrName, column

# Nine digits always fit in 32 bits. Unlike $, \z does not match before a trailing newline.
INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,9} *\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"

KILOMETRES_PER_MILE = Decimal("1.60934")
NO_BUCKET = -1

_MAX_BIGINT = 2**63 - 1


def is_int(text: ColumnOrName) -> Column:
    """Check whether a string is an integer of up to nine digits, ignoring surrounding spaces."""
    return column(text).rlike(INTEGER_PATTERN)


def parse_int(text: ColumnOrName) -> Column:
    """Parse an integer, ignoring surrounding spaces; null for values like ``NA`` or ``12.5``."""
    return when(is_int(text), column(text).try_cast("int"))


def to_indicator(condition: Column) -> Column:
    """Convert a boolean condition to a 0/1 indicator, preserving nulls."""
    return condition.cast("int")


def is_even(number: ColumnOrName) -> Column:
    """Check whether a signed integer is even."""
    return column(number).bitwiseAND(1) == 0


def exact_cube(number: ColumnOrName) -> Column:
    """Cube a 32-bit integer, using decimal arithmetic to avoid overflow."""
    decimal_value = column(number).cast("decimal(10,0)")
    return (decimal_value * decimal_value * decimal_value).cast("decimal(38,0)")


def miles_to_km(miles: ColumnOrName) -> Column:
    """Convert miles to whole kilometres. Decimal arithmetic ensures ties round away from zero."""
    return F.round(column(miles) * lit(KILOMETRES_PER_MILE)).cast("double")


def bucket_index(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the zero-based bucket index of a value, given ascending bucket ``edges``.

    Buckets include their lower edge, and the last also includes its upper edge. Out-of-range
    values map to ``NO_BUCKET``; nulls are preserved.
    """
    if len(edges) < 2 or any(low >= high for low, high in zip(edges, edges[1:])):
        raise ValueError(f"edges must be two or more ascending numbers, not {edges}")
    value = column(value)
    bucket = when(~value.between(edges[0], edges[-1]), NO_BUCKET)
    for i, upper in enumerate(edges[1:-1]):
        bucket = bucket.when(value < upper, i)
    return bucket.when(value.isNotNull(), len(edges) - 2)


def log_bin(number: ColumnOrName, bins_per_decade: int) -> Column:
    """Return the bin ``b`` where ``10^(b/n) <= number < 10^((b+1)/n)``; null for integers below 1.

    The floating-point logarithm is only used to find the nearest edge. An exact integer comparison
    then picks the bin, so rounding cannot misassign values such as 999,999,999,999,999,999.
    """
    number = column(number)
    decimal_context = Context(prec=60)
    edges = (
        decimal_context.power(10, decimal_context.divide(i, bins_per_decade))
        for i in range(19 * bins_per_decade + 1)
    )
    upper_bounds_sql = ",".join(
        f"{min(math.ceil(edge) - 1, _MAX_BIGINT)}L" for edge in edges
    )
    edge_index = rint(log10(number) * bins_per_decade).cast("int")
    return edge_index - to_indicator(
        number <= get(expr(f"array({upper_bounds_sql})"), edge_index)
    )


def to_fixed_point(value: ColumnOrName, decimals: int) -> Column:
    """Quantize to units of ``10^-decimals`` for a sort key that ignores float summation error."""
    return rint(column(value) * 10.0**decimals)


def dot_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product of two equal-length arrays of doubles."""
    products = zip_with(column(left), column(right), lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
