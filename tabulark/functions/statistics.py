"""Aggregates that return null for undefined statistics instead of errors or spurious values."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from tabulark.functions.columns import ColumnOrName, column


class LinearFit(NamedTuple):
    slope: Column
    intercept: Column
    correlation: Column


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check for at least two distinct values.

    Variance is unsuitable here, as rounding error can make it nonzero for a constant column.
    """
    value = column(value)
    return F.min(value) < F.max(value)


def share(condition: Column) -> Column:
    """Compute the fraction of rows where a condition is true, ignoring nulls."""
    return avg(condition.cast("double"))


def skewness(value: ColumnOrName) -> Column:
    """Compute population skewness; null if there are fewer than two distinct values."""
    return when(has_multiple_values(value), F.skewness(column(value)))


def linear_fit(y: ColumnOrName, x: ColumnOrName) -> LinearFit:
    """Compute the least-squares fit of ``y`` on ``x`` and their correlation over non-null pairs."""
    both_not_null = column(y).isNotNull() & column(x).isNotNull()
    y = when(both_not_null, column(y))
    x = when(both_not_null, column(x))
    covariance = covar_pop(y, x)
    slope = when(has_multiple_values(x), try_divide(covariance, var_pop(x)))
    correlation = try_divide(covariance, sqrt(var_pop(x) * var_pop(y)))
    return LinearFit(
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        when(has_multiple_values(x) & has_multiple_values(y), correlation).alias(
            "correlation"
        ),
    )


def sigma_bounds(value: ColumnOrName, num_stddevs: float) -> Column:
    """Return a ``low``/``high`` struct of the mean +/- ``num_stddevs`` sample standard deviations.

    Both bounds are null for fewer than two values. For a constant column, both equal that constant.
    """
    value = column(value)
    mean = when(has_multiple_values(value), avg(value)).otherwise(F.min(value))
    margin = when(has_multiple_values(value), stddev_samp(value) * num_stddevs).when(
        count(value) > 1, 0.0
    )
    return struct((mean - margin).alias("low"), (mean + margin).alias("high"))


def mean_squared_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Compute the mean squared error over rows that have a prediction."""
    error = column(actual) - column(predicted)
    return avg(error * error)
