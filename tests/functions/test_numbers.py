import pytest
from pyspark.sql.functions import col

from tabulark.functions.numbers import (
    bucket_index,
    dot_product,
    exact_cube,
    to_indicator,
    is_even,
    log_bin,
    miles_to_km,
    parse_int,
)
from tests.support import evaluate_column_function


def test_parse_int_accepts_only_integers_up_to_nine_digits(spark):
    valid = {"0": 0, "+5": 5, " -12 ": -12, "007": 7, "999999999": 999_999_999}
    invalid = [
        None,
        "",
        "NA",
        "12.5",
        "12 min",
        "1e3",
        "- 1",
        "5\n",
        "\t5",
        "٣",
        "1234567890",
    ]
    parsed = evaluate_column_function(spark, parse_int, "string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_to_indicator_preserves_nulls(spark):
    assert evaluate_column_function(
        spark, lambda x: to_indicator(col(x) > 0), "int", [1, 0, None]
    ) == [1, 0, None]


def test_is_even_and_exact_cube(spark):
    numbers = [*range(-3, 11), -(2**31), 2**31 - 1]
    assert evaluate_column_function(spark, is_even, "int", numbers) == [
        n % 2 == 0 for n in numbers
    ]
    assert evaluate_column_function(spark, exact_cube, "int", numbers) == [
        n**3 for n in numbers
    ]


def test_miles_to_km_rounds_half_away_from_zero(spark):
    miles = [100, 25_000, -25_000, 75_000, None]
    assert evaluate_column_function(spark, miles_to_km, "int", miles) == [
        161,
        40_234,
        -40_234,
        120_701,
        None,
    ]


def test_buckets_include_lower_edge_and_last_bucket_includes_upper_edge(spark):
    hours = [0.0, 2.9999999999999996, 3.0, 23.99, 24.0, 24.5, -0.1, float("nan"), None]
    buckets = evaluate_column_function(
        spark, lambda x: bucket_index(x, range(0, 25, 3)), "double", hours
    )
    assert buckets == [0, 0, 1, 7, 7, -1, -1, -1, None]


@pytest.mark.parametrize("edges", [[], [1], [1, 1], [3, 2]])
def test_bucket_index_requires_ascending_edges(edges):
    with pytest.raises(ValueError, match="ascending"):
        bucket_index("x", edges)


@pytest.mark.parametrize("per_decade", [1, 4, 10])
def test_log_bin_is_exact_at_every_magnitude(spark, per_decade):
    near_edges = [
        int(10 ** (edge / per_decade)) for edge in range(1, 18 * per_decade + 1)
    ]
    numbers = [
        1,
        2**63 - 1,
        *(n + offset for n in near_edges for offset in (-1, 0, 1) if n + offset),
    ]
    expected = [len(str(number**per_decade)) - 1 for number in numbers]
    bins = evaluate_column_function(
        spark, lambda x: log_bin(x, per_decade), "bigint", [*numbers, 0, -1]
    )
    assert bins == [*expected, None, None]


def test_dot_product(spark):
    vectors = [[3.0, 4.0], [], None]
    assert evaluate_column_function(
        spark, lambda x: dot_product(x, x), "array<double>", vectors
    ) == [25, 0, None]
