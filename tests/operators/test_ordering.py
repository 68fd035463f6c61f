from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, when

from tabulark.operators.ordering import (
    top_n_rows,
    top_per_group,
    with_row_number,
    with_running_totals,
)
from tests.support import largest_partition_share, get_query_plan, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    key = when(col("id") % 2 == 0, 50).otherwise(col("id") % 101)
    return spark.range(20_000, numPartitions=5).withColumn("key", key)


def test_row_numbers_follow_sort_order_and_hot_key_spans_partitions(rows):
    numbered_df = with_row_number(rows, [desc("key"), "id"], "place")
    sorted_rows = sorted(collect_rows(rows), key=lambda row: (-row[1], row[0]))
    assert collect_rows(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert largest_partition_share(numbered_df) < 0.25
    assert "SinglePartition" not in get_query_plan(numbered_df)


def test_running_totals_accumulate_across_partitions(rows):
    totals_df = with_running_totals(rows, ["id"], {"total": "key"})
    _, keys, totals = zip(*sorted(collect_rows(totals_df)))
    assert list(totals) == list(accumulate(keys))
    assert "SinglePartition" not in get_query_plan(totals_df)


def test_top_n_rows_uses_take_ordered(rows):
    top_df = top_n_rows(rows.select("id"), [desc("id")], 2, "n")
    assert collect_rows(top_df) == [(1, 19_999), (2, 19_998)]
    assert "TakeOrderedAndProject" in get_query_plan(top_df)


@pytest.mark.parametrize("count", [3, 1500])
def test_top_per_group_returns_ranked_rows(rows, count):
    top_df = top_per_group(rows, ["key"], ["id"], count).filter("key = 50")
    sorted_ids = sorted(row.id for row in rows.filter("key = 50").collect())
    assert sorted(collect_rows(top_df)) == [
        (n, 50, rank) for rank, n in enumerate(sorted_ids[:count], 1)
    ]


def test_top_per_group_applies_partial_limit_before_shuffle(rows):
    assert "Partial" in get_query_plan(top_per_group(rows, ["key"], ["id"], 3))
