import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, udf, when

from tabulark.operators.joins import (
    multiway_lookup_join,
    salted_join,
    tiled_join,
    with_group_aggregates,
)
from tabulark.sources.literal import from_rows
from tabulark.storage import materialize
from tests.support import (
    assert_same_rows,
    largest_partition_share,
    get_query_plan,
    collect_rows,
    session_setting,
)


def make_skewed_df(spark, num_rows):
    """Build a DataFrame whose keys are one third 7, one third null and one third evenly spread."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(num_rows, numPartitions=32).withColumn("key", key)


def names(spark):
    return spark.range(500).select(col("id").alias("key"), F.hex("id").alias("name"))


def make_lookup_with_counts(spark, df):
    return materialize(names(spark).join(df.groupBy("key").count(), "key"))


@pytest.mark.usefixtures("no_broadcast", "many_partitions")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_splits_hot_key_from_single_partition_and_matches_plain_join(
    spark, how
):
    df = make_skewed_df(spark, 90_000).coalesce(1)
    lookup_df = make_lookup_with_counts(spark, df)
    with session_setting(spark, "spark.sql.shuffle.partitions", "32"):
        salted_df = salted_join(df, lookup_df, "key", "count", how, rows_per_task=1000)
        unsalted_df = df.join(lookup_df, "key", how)
        assert largest_partition_share(unsalted_df.filter("key IS NOT NULL")) > 0.45
        assert largest_partition_share(salted_df.filter("key IS NOT NULL")) < 0.2
    assert salted_df.columns == unsalted_df.columns
    assert (
        salted_df.exceptAll(unsalted_df).isEmpty()
        and unsalted_df.exceptAll(salted_df).isEmpty()
    )


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_is_lazy_and_allows_predicate_pushdown(spark):
    materialized_df = materialize(make_skewed_df(spark, 90))
    lookup_df = make_lookup_with_counts(spark, materialized_df)
    failing_df = materialized_df.filter(assert_true(col("id") < 0).isNull())
    salted_join(failing_df, lookup_df, "key", "count", rows_per_task=5)
    filtered_df = salted_join(
        materialized_df, lookup_df, "key", "count", rows_per_task=5
    ).filter("id > 50")
    assert "GreaterThan(id,50)" in get_query_plan(filtered_df)


def test_salted_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(names(spark), names(spark), "key", "count", "full")


def test_group_aggregates_are_joined_to_every_row(spark):
    df = from_rows(spark, [(1, 2), (3, 4), (3, 6), (None, 5)], "k int, v int")
    expected = [(1, 2, 2), (3, 4, 10), (3, 6, 10), (None, 5, None)]
    assert_same_rows(
        collect_rows(with_group_aggregates(df, "k", total=F.sum("v"))), expected
    )


@pytest.mark.parametrize("pairs_per_tile", [1, 50, 10**6])
def test_tiled_join_emits_each_match_exactly_once(spark, pairs_per_tile):
    left_df = make_skewed_df(spark, 300).select("key", (col("id") % 20).alias("a"))
    right_df = make_skewed_df(spark, 40).select("key", col("id").alias("b"))
    joined_df = tiled_join(left_df, right_df, "key", pairs_per_tile=pairs_per_tile)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(right_df, "key"))
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    df = make_skewed_df(spark, 3000)
    joined_df = tiled_join(df, df.toDF("other", "key"), "key", pairs_per_tile=10_000)
    assert largest_partition_share(joined_df) < 0.3


def make_lookups(spark):
    labels_df = spark.range(40).select(
        col("id").alias("other"), F.bin("id").alias("label")
    )
    return {"key": names(spark), "other": labels_df}


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("count", [0, 3000])
def test_multiway_join_matches_left_joins_on_null_unmatched_and_duplicate_keys(
    spark, count
):
    df = make_skewed_df(spark, count).coalesce(2)
    df = df.selectExpr("key", "int(nullif(id % 47, 3)) AS other", "NULL AS note")
    lookups = make_lookups(spark)
    joined_df = multiway_lookup_join(df, lookups, keys_per_band=39, rows_per_task=10)
    expected_df = df.join(lookups["key"], "key", "left").join(
        lookups["other"], "other", "left"
    )
    assert joined_df.dtypes == expected_df.dtypes
    assert sorted(collect_rows(joined_df), key=repr) == sorted(
        collect_rows(expected_df), key=repr
    )


def test_multiway_join_distributes_hot_key_pair_across_partitions(spark):
    df = spark.range(9000).selectExpr(
        "id", "if(id % 2 = 0, 7, id % 500) AS key", "1L AS other"
    )
    joined_df = multiway_lookup_join(
        df, make_lookups(spark), keys_per_band=50, rows_per_task=100
    )
    assert largest_partition_share(joined_df) < 0.2


def test_multiway_join_handles_nondeterministic_join_keys(spark):
    random_key_udf = udf(lambda: random.randrange(500), "bigint").asNondeterministic()
    df = spark.range(40, numPartitions=1).select(
        random_key_udf().alias("key"), col("id").alias("other")
    )
    joined_rows = multiway_lookup_join(df, make_lookups(spark)).collect()
    assert len(joined_rows) == 40 and all(
        row.name == f"{row.key:X}" for row in joined_rows
    )
