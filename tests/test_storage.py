from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, current_timestamp, lit, unix_micros

from tabulark.session import fallback_settings, run_concurrently
from tabulark.storage import (
    cached,
    checkpoint,
    materialize,
    materialize_bucketed,
    drop_scratch_tables,
    get_shared_folder,
)
from tests.support import get_query_plan, collect_rows, session_setting


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with session_setting(
        spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    ):
        with session_setting(spark, "spark.checkpoint.dir", str(tmp_path)):
            materialized_df = materialize(spark.range(10))
    assert all(
        urlparse(uri).path.startswith(str(tmp_path))
        for uri in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 10


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


@pytest.mark.parametrize("store", [checkpoint, materialize])
def test_stored_rows_are_not_recomputed(spark, store):
    stored_df = store(spark.range(5).withColumn("at", unix_micros(current_timestamp())))
    assert sorted(collect_rows(stored_df)) == sorted(
        collect_rows(stored_df.select("*"))
    )


def test_cached_unpersists_on_error(spark):
    df = spark.range(7)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_cached_preserves_existing_cache(spark):
    df = spark.range(8).cache()
    with cached(df):
        pass
    assert df.storageLevel.useMemory
    df.unpersist()


def test_fallback_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    with fallback_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "tabulark.probe": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("tabulark.probe") == "x"
    assert spark.conf.get("tabulark.probe", None) is None


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("tabulark.owner", "caller")
    actions = [spark.range(3).count, lambda: sc.getLocalProperty("tabulark.owner")]
    assert run_concurrently(spark, actions) == [3, "caller"]
    assert run_concurrently(spark, []) == []


def test_drop_scratch_tables_deletes_only_scratch_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    dfs = materialize(spark.range(3)), spark.read.parquet(str(tmp_path / "given"))
    paths = [Path(urlparse(df.inputFiles()[0]).path) for df in dfs]
    drop_scratch_tables(*dfs)
    assert [path.exists() for path in paths] == [False, True]


def test_bucketed_table_aggregates_without_shuffle_and_leaves_no_catalog_entry(spark):
    bucketed_df = materialize_bucketed(
        spark.range(90).withColumn("key", col("id") % 3), "key"
    )
    counts_df = bucketed_df.groupBy("key").count()
    assert "Exchange" not in get_query_plan(counts_df)
    assert sorted(collect_rows(counts_df)) == [(0, 30), (1, 30), (2, 30)]
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_materialize_bucketed_limits_rows_per_file(spark):
    df = spark.range(10, numPartitions=1).withColumn("key", lit(0))
    bucketed_df = materialize_bucketed(df, "key", rows_per_file=4)
    assert len(bucketed_df.inputFiles()) == 3 and bucketed_df.count() == 10
