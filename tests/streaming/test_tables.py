import shutil

import pytest
from pyspark.sql.types import StructType

from tabulark.sources.literal import from_rows
from tabulark.sources.tables import list_versions
from tabulark.streaming.tables import MergeOnReadTable
from tests.support import assert_same_rows, collect_rows

SCHEMA = "key int, value string"
BATCHES = [
    [(1, "a"), (None, "b")],
    [(1, None)],
    [],
    [(None, "c"), (2, "d")],
    [(2, "e")],
]


def make_populated_table(spark, root, batches, **options):
    table = MergeOnReadTable(str(root), StructType.fromDDL(SCHEMA), **options)
    for batch_id, rows in enumerate(batches):
        table.apply(from_rows(spark, rows, SCHEMA), batch_id)
    return table


@pytest.mark.parametrize("fold_after", [2, 100])
def test_reads_latest_row_per_key_with_or_without_compaction(
    spark, tmp_path, fold_after
):
    table = make_populated_table(
        spark, tmp_path, BATCHES, keys=["key"], fold_after=fold_after
    )
    assert_same_rows(
        collect_rows(table.read(spark)), [(1, None), (None, "c"), (2, "e")]
    )
    assert bool(list_versions(spark, tmp_path / "base")) == (fold_after == 2)


def test_table_without_keys_appends_batches_idempotently(spark, tmp_path):
    table = make_populated_table(spark, tmp_path, BATCHES, fold_after=2)
    for batch_id in (0, 4):
        table.apply(from_rows(spark, BATCHES[batch_id], SCHEMA), batch_id)
    assert_same_rows(
        collect_rows(table.read(spark)), [row for rows in BATCHES for row in rows]
    )
    assert not list_versions(spark, tmp_path / "base")


def test_table_path_is_not_treated_as_glob(spark, tmp_path):
    table = make_populated_table(
        spark, tmp_path / "out[1]", BATCHES, keys=["key"], fold_after=3
    )
    assert table.read(spark).count() == 3


def test_defers_compaction_of_large_base_for_small_changes(spark, tmp_path):
    large_batch = [(key, str(key**3)) for key in range(20_000)]
    batches = [large_batch, *([(0, str(n))] for n in range(6))]
    for num_batches, base_version in ((6, 1), (7, 6)):
        make_populated_table(
            spark,
            tmp_path,
            batches[:num_batches],
            keys=["key"],
            fold_after=2,
            fold_by=5,
        )
        assert [
            version.number for version in list_versions(spark, tmp_path / "base")
        ] == [base_version]
    assert not list((tmp_path / "changes").rglob("*.parquet"))


def test_compaction_retains_change_files_from_previous_run(spark, tmp_path):
    make_populated_table(spark, tmp_path / "earlier", BATCHES[:2], keys=["key"])
    shutil.copytree(tmp_path / "earlier", tmp_path / "resumed")
    make_populated_table(
        spark, tmp_path / "resumed", BATCHES[:3], keys=["key"], fold_after=3
    )
    assert [
        version.number for version in list_versions(spark, tmp_path / "resumed/changes")
    ] == [0, 1]
