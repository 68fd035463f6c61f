import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, octet_length

from tabulark.llm.sharding import SlotMap, with_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_texts_df,
    with_conflicting_columns,
)

SLOT_SIZES = [random.Random(slot).randrange(1000) for slot in range(4096)]


def imbalance(slot_map, slot_sizes):
    shard_sizes = Counter()
    for shard, size in zip(slot_map.owners, slot_sizes):
        shard_sizes[shard] += size
    assert sorted(shard_sizes) == list(range(slot_map.shards))
    return max(shard_sizes.values()) * slot_map.shards / sum(slot_sizes) - 1


def get_slot_reassignments(old_map, new_map):
    return [pair for pair in zip(old_map.owners, new_map.owners) if pair[0] != pair[1]]


def assert_contiguous_positions(rows):
    for shard in {row.shard for row in rows}:
        positions = sorted(row.position for row in rows if row.shard == shard)
        assert positions == list(range(len(positions)))


def test_rebalance_is_noop_when_already_balanced():
    initial_map = SlotMap.blank(4096).rebalanced(SLOT_SIZES, 40)
    assert initial_map.version == 1 and imbalance(initial_map, SLOT_SIZES) < 0.001
    assert initial_map.rebalanced(SLOT_SIZES, 40) is initial_map


def test_resizing_only_reassigns_slots_of_added_or_removed_shard():
    initial_map = SlotMap.blank(4096).rebalanced(SLOT_SIZES, 40)
    scaled_out = initial_map.rebalanced(SLOT_SIZES, 41)
    scaled_in = initial_map.rebalanced(SLOT_SIZES, 39)
    assert {
        target for _, target in get_slot_reassignments(initial_map, scaled_out)
    } == {40}
    assert {source for source, _ in get_slot_reassignments(initial_map, scaled_in)} == {
        39
    }
    assert (
        max(imbalance(scaled_out, SLOT_SIZES), imbalance(scaled_in, SLOT_SIZES)) < 0.02
    )


def test_new_shard_is_filled_even_if_existing_shards_are_within_tolerance():
    scaled_out = (
        SlotMap.blank(4096).rebalanced(SLOT_SIZES, 100).rebalanced(SLOT_SIZES, 101)
    )
    assert imbalance(scaled_out, SLOT_SIZES) < 0.02


def test_rebalance_moves_slots_off_oversized_shard():
    initial_map = SlotMap.blank(4096).rebalanced(SLOT_SIZES, 40)
    skewed_sizes = [
        size * (3 if shard == 7 else 1)
        for size, shard in zip(SLOT_SIZES, initial_map.owners)
    ]
    new_map = initial_map.rebalanced(skewed_sizes, 40)
    assert {source for source, _ in get_slot_reassignments(initial_map, new_map)} == {
        7
    } and imbalance(new_map, skewed_sizes) < 0.02


def test_empty_slots_are_distributed_evenly():
    assert set(
        Counter(SlotMap.blank(400).rebalanced([0] * 400, 40).owners).values()
    ) == {10}
    with pytest.raises(ValueError, match="cannot fill"):
        SlotMap.blank(4).rebalanced([1] * 4, 5)


def test_shard_assignments_match_persisted_map_versions(spark, tmp_path):
    records_df = spark.range(5000)
    map_path = tmp_path / "map"
    v1_df, v2_df = (
        with_shards(records_df, ["id"], col("id") % 50, n, map_path) for n in (4, 5)
    )
    v1_rows = sorted(v1_df.collect())
    v2_rows = sorted(v2_df.collect())
    assert_contiguous_positions(v2_rows)
    for version, rows in ((1, v1_rows), (2, v2_rows)):
        shard_by_slot = SlotMap.load(spark, map_path, version).owners
        assert all(row.shard == shard_by_slot[row.virtual_slot] for row in rows)
        assert {row.map_version for row in rows} == {version}
    assert {
        new.shard for old, new in zip(v1_rows, v2_rows) if old.shard != new.shard
    } == {4}

    write_shards(v2_df, tmp_path / "shards")
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(v2_df.columns)
    assert sorted(written_df.collect()) == v2_rows


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    documents_df = with_conflicting_columns(
        make_texts_df(spark, EDGE_CASE_ROWS), "shard", "position"
    )
    rows = with_shards(
        documents_df, ["doc_id"], octet_length("text"), 3, tmp_path
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_contiguous_positions(rows)
    assert_conflicting_columns_preserved(rows)
