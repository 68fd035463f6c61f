from tabulark.operators.cleaning import (
    deduplicate_with_counts,
    first_per_key,
    last_per_key,
    filter_min_non_null,
    parse_integer_columns,
    drop_outliers,
    drop_rows_with_values,
)
from tabulark.operators.profiling import describe, schema_report
from tabulark.sources.literal import from_rows
from tests.support import assert_same_rows, get_query_plan, collect_rows

ROWS = [(1, "a", None), (2, "a", 5), (3, None, 6), (4, None, None), (5, "", 0)]


def table(spark):
    """Build the sample DataFrame. The dot in `No.` must not be parsed as nested field access."""
    return from_rows(spark, ROWS, "`No.` int, key string, value int")


def test_invalid_integers_become_null_or_drop_row_when_required(spark):
    raw_df = from_rows(
        spark, [(" 7", "NA"), ("NA", "+2"), ("1.5", None)], "a string, b string"
    )
    assert collect_rows(parse_integer_columns(raw_df, ["a", "b"])) == [
        (7, None),
        (None, 2),
        (None, None),
    ]
    assert collect_rows(parse_integer_columns(raw_df, ["a", "b"], required=["a"])) == [
        (7, None)
    ]


def test_excluding_values_keeps_nulls(spark):
    assert_same_rows(
        collect_rows(drop_rows_with_values(table(spark), "key", ["a"])), ROWS[2:]
    )


def test_empty_string_and_zero_count_as_non_null(spark):
    filtered_df = filter_min_non_null(table(spark), ["No.", "key", "value"], 3)
    assert_same_rows(collect_rows(filtered_df), [(2, "a", 5, 3), (5, "", 0, 3)])


def test_deduplication_by_key_keeps_entire_row_including_nulls(spark):
    first_df = first_per_key(table(spark), ["key"], "No.")
    assert_same_rows(collect_rows(first_df), [("a", 1, None), (None, 3, 6), ("", 5, 0)])
    assert_same_rows(
        collect_rows(first_per_key(first_df, ["key"], "No.")), collect_rows(first_df)
    )
    last_df = last_per_key(table(spark), ["key"], "No.")
    assert_same_rows(collect_rows(last_df), [("a", 2, 5), (None, 4, None), ("", 5, 0)])
    assert "partial_max_by" in get_query_plan(last_df)


def test_deduplication_treats_nulls_as_equal(spark):
    duplicated_df = table(spark).union(table(spark))
    assert_same_rows(
        collect_rows(deduplicate_with_counts(duplicated_df)),
        [(*row, 2) for row in ROWS],
    )


def test_outliers_and_nulls_are_dropped(spark):
    df = from_rows(spark, [(v,) for v in [1.0, 2.0] * 20 + [500.0, None]], "x double")
    assert sorted(set(collect_rows(drop_outliers(df, "x")))) == [(1.0,), (2.0,)]


def test_drop_outliers_removes_all_rows_when_stddev_is_zero(spark):
    constant_df = from_rows(spark, [(0.1,)] * 37, "x double").repartition(4)
    assert drop_outliers(constant_df, "x").isEmpty()


def test_reports_handle_column_names_with_dots(spark):
    assert collect_rows(schema_report(table(spark)))[0] == ("No.", 1, "int", 5, 0, 0.0)
    assert collect_rows(describe(table(spark), ["No."]))[0][:3] == ("No.", 5, 3.0)
