"""Test helpers: table writers, result assertions and brute-force reference metrics."""

import gzip
import inspect
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from tabulark.sources.literal import from_rows

VALID_MESSAGES_QUERY = """
    SELECT line_id FROM sms_lines WHERE regexp_full_match(line, '[0-9]{1,9};([^;"]+|"[^"]+");[01]')
"""


def arrow_table(dataset, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = to_arrow_schema(dataset.schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_dataset(data_dir, dataset, rows):
    pq.write_table(
        arrow_table(dataset, rows), Path(data_dir) / f"{dataset.name}.parquet"
    )
    return data_dir


def write_gzip(path, text):
    path.write_bytes(gzip.compress(text.encode()))


def number_lines(lines):
    return list(enumerate(lines, start=1))


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def evaluate_column_function(spark, function, data_type, values):
    """Apply a column function to values of the given SQL type and collect the results."""
    input_df = from_rows(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in input_df.select(function("x")).collect()]


def sql_file(job):
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def run_sql(query, data_dir):
    """Run a DuckDB query over the Parquet files in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return pa.table(connection.sql(query))


def sql_rows(query, data_dir):
    return list(
        zip(*(column.to_pylist() for column in run_sql(query, data_dir).columns))
    )


def assert_matches_sql(df, query, data_dir):
    expected = run_sql(query, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(
        collect_rows(df), zip(*(column.to_pylist() for column in expected.columns))
    )


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _equal(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def pairwise_auc(labels, scores):
    """Compute ROC AUC over all positive-negative pairs, or return None if there are none."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :])
    return (signs.mean() + 1) / 2 if signs.size else None


def assert_scored(scores_pdf, train_share):
    """Validate a classifier's probabilities, predictions and split in a pandas DataFrame."""
    assert scores_pdf.probability.between(0, 1).all()
    assert (scores_pdf.prediction == (scores_pdf.probability > 0.5)).all()
    assert scores_pdf.split.isin(["train", "test"]).all()
    assert is_within_sampling_error(
        (scores_pdf.split == "train").sum(), len(scores_pdf), train_share
    )


def verify_test_auc(scores_pdf):
    """Assert that the reported ``test_auc`` matches the AUC of the test split, and return it."""
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    [reported_auc] = scores_pdf.test_auc.unique()
    assert math.isclose(
        reported_auc, pairwise_auc(test_pdf.label, test_pdf.probability), abs_tol=1e-9
    )
    return reported_auc


def cosine_similarities(matrix):
    """Return pairwise row cosine similarities, treating NaN as 0.

    The diagonal and any pair involving an all-zero row are 0.
    """
    filled = np.nan_to_num(matrix)
    normalized = filled / np.maximum(
        np.linalg.norm(filled, axis=1, keepdims=True), 1e-300
    )
    return normalized @ normalized.T * (1 - np.eye(len(matrix)))


def top_k_per_row(scores, k, above=-np.inf, decimals=6):
    """Return (row, column, score, rank) for each row's top ``k`` scores greater than ``above``.

    Ties are broken by the lower column index.
    """
    top_scores = []
    for row, values in enumerate(scores):
        order = np.argsort(-values.round(decimals), kind="stable")
        for rank, column in enumerate(order[values[order] > above][:k], start=1):
            top_scores.append((row, int(column), float(values[column]), rank))
    return top_scores


def is_within_sampling_error(count, trials, probability):
    """Return whether ``count`` is within five standard errors of the binomial mean."""
    standard_error = math.sqrt(trials * probability * (1 - probability))
    return abs(count - trials * probability) <= 5 * standard_error


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_query_plan(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )


def assert_no_cross_join_or_row_udf(*plans):
    forbidden_nodes = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    assert not [node for node in forbidden_nodes for plan in plans if node in plan]


@contextmanager
def session_setting(spark, key, value):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _equal(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)
