import numpy as np
import pytest

from tabulark.functions.statistics import (
    linear_fit,
    mean_squared_error,
    sigma_bounds,
    skewness,
)
from tabulark.sources.literal import from_rows


def points(spark, pairs):
    return from_rows(spark, pairs, "x double, y double").repartition(5)


def test_linear_fit_ignores_rows_with_nulls(spark):
    pairs = [(1.0, 2.0), (2.0, 4.5), (4.0, 7.0), (7.0, 16.0)]
    fit = (
        points(spark, [*pairs, (None, 1e6), (1e6, None)])
        .agg(*linear_fit("y", "x"))
        .first()
    )
    x, y = np.transpose(pairs)
    assert tuple(fit) == pytest.approx((*np.polyfit(x, y, 1), np.corrcoef(x, y)[0, 1]))


def test_constant_column_statistics_have_no_floating_point_noise(spark):
    df = points(spark, [(0.1, float(n)) for n in range(101)])
    assert tuple(df.agg(*linear_fit("y", "x"), skewness("x")).first()) == (None,) * 4
    assert df.agg(linear_fit("x", "y").correlation).first()[0] is None
    assert tuple(df.agg(sigma_bounds("x", 3)).first()[0]) == (0.1, 0.1)


def test_sigma_bounds_are_null_for_single_value(spark):
    assert tuple(points(spark, [(1.0, 1.0)]).agg(sigma_bounds("x", 3)).first()[0]) == (
        None,
        None,
    )


def test_mean_squared_error_ignores_null_predictions(spark):
    df = points(spark, [(1.0, 2.0), (1.0, 4.0), (9.0, None)])
    assert df.agg(mean_squared_error("x", "y")).first()[0] == 5.0
