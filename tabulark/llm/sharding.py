"""Hash sharding with a fixed number of virtual slots.

Each record always hashes to the same one of thousands of slots. A small, versioned map assigns
slots to shards. Rebalancing updates that map, so only records in reassigned slots move.
Only one row per slot is collected to the driver.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, row_number, xxhash64

from tabulark import filesystem
from tabulark.filesystem import PathLike
from tabulark.functions.columns import column
from tabulark.llm.batches import unique_column_name
from tabulark.sources.literal import from_rows
from tabulark.sources.tables import publish_version, list_versions

NUM_SLOTS = 8192


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from slots to shards. Version 0 has no assignments."""

    version: int
    shards: int
    owners: tuple[int | None, ...]

    @classmethod
    def blank(cls, slots: int = NUM_SLOTS) -> SlotMap:
        return cls(0, 0, (None,) * slots)

    def rebalanced(
        self, slot_sizes: Sequence[int], num_shards: int, tolerance: float = 0.02
    ) -> SlotMap:
        """Return the next version, rebalanced for ``slot_sizes``, or this map if nothing changes.

        Slots move only from shards that were removed or exceed the mean load by more than
        ``tolerance``. The tolerance is ignored when shards are added. Slots are reassigned largest
        first to the least-loaded shard.
        """
        if not 1 <= num_shards <= len(self.owners):
            raise ValueError(
                f"{len(self.owners)} slots cannot fill {num_shards} shards"
            )
        owners = [
            None if owner is None or owner >= num_shards else owner
            for owner in self.owners
        ]
        target_load = sum(slot_sizes) / num_shards
        loads = _compute_shard_loads(owners, slot_sizes)
        max_load = (
            target_load if num_shards > self.shards else target_load * (1 + tolerance)
        )
        overloaded_shards = {
            shard for shard in range(num_shards) if loads[shard] > max_load
        }
        for slot, size in enumerate(slot_sizes):
            if (
                owners[slot] in overloaded_shards
                and 0 < size <= loads[owners[slot]] - target_load
            ):
                loads[owners[slot]] -= size
                owners[slot] = None
        largest_first = sorted(range(len(owners)), key=lambda slot: -slot_sizes[slot])
        _assign_unowned_slots(
            [slot for slot in largest_first if slot_sizes[slot]],
            slot_sizes,
            owners,
            num_shards,
        )
        # Balance empty slots by slot count so that future records are distributed evenly.
        _assign_unowned_slots(largest_first, [1] * len(owners), owners, num_shards)
        if (num_shards, tuple(owners)) == (self.shards, self.owners):
            return self
        return SlotMap(self.version + 1, num_shards, tuple(owners))

    def save(self, spark: SparkSession, root: PathLike) -> None:
        """Save this version under ``root``, keeping earlier versions."""
        rows = [(slot, owner, self.shards) for slot, owner in enumerate(self.owners)]
        df = from_rows(spark, rows, "virtual_slot int, shard int, shards int")
        publish_version(spark, root, df.coalesce(1).write.parquet, self.version)

    @classmethod
    def load(
        cls, spark: SparkSession, root: PathLike, version: int | None = None
    ) -> SlotMap:
        """Load a saved version, defaulting to the latest."""
        version_paths = dict(list_versions(spark, root))
        version = max(version_paths, default=None) if version is None else version
        if version not in version_paths:
            raise FileNotFoundError(f"{root} holds no such slot map")
        rows = sorted(
            spark.read.parquet(filesystem.escape(version_paths[version])).collect()
        )
        return cls(version, rows[0].shards, tuple(row.shard for row in rows))


def with_shards(
    df: DataFrame,
    keys: Sequence[str],
    record_size: Column,
    num_shards: int,
    map_root: PathLike,
    *,
    slots: int = NUM_SLOTS,
) -> DataFrame:
    """Assign records to shards of roughly equal size and number them within each shard.

    The slot map at ``map_root`` is rebalanced with minimal changes, or created with ``slots`` slots
    if none exists. The input is read twice, so it must not change between reads.

    Null keys hash like any other value, and a null size counts as 0. Records with duplicate keys
    share a slot and get consecutive positions, so choose unique keys. For empty input, slots are
    distributed evenly. Existing columns with the same names as the output columns are replaced.

    Returns:
        The records with ``virtual_slot``, ``shard``, ``position`` (zero-based and contiguous within
        each shard) and ``map_version``.
    """
    spark = df.sparkSession
    previous_map = (
        SlotMap.load(spark, map_root)
        if list_versions(spark, map_root)
        else SlotMap.blank(slots)
    )
    slot_expr = pmod(xxhash64(*map(column, keys)), len(previous_map.owners)).cast("int")
    slot_sizes = [0] * len(previous_map.owners)
    row_counts = [0] * len(previous_map.owners)
    for slot, total_size, row_count in (
        df.groupBy(slot_expr).agg(F.sum(record_size), count("*")).collect()
    ):
        slot_sizes[slot], row_counts[slot] = total_size or 0, row_count
    current_map = previous_map.rebalanced(slot_sizes, num_shards)
    if current_map != previous_map:
        current_map.save(spark, map_root)

    rows_per_shard, slot_offsets = Counter(), []
    for owner, row_count in zip(current_map.owners, row_counts):
        slot_offsets.append(rows_per_shard[owner])
        rows_per_shard[owner] += row_count
    slot, owner, offset = (
        unique_column_name(df, name) for name in ("_slot", "_owner", "_first")
    )
    slot_lookup_df = from_rows(
        spark,
        zip(range(len(row_counts)), current_map.owners, slot_offsets),
        f"{slot} int, {owner} int, {offset} bigint",
    )
    slot_row_number = row_number().over(
        Window.partitionBy(slot).orderBy(*map(column, keys))
    )
    return (
        df.withColumn(slot, slot_expr)
        .join(broadcast(slot_lookup_df), slot)
        .withColumns(
            {
                "virtual_slot": col(slot),
                "shard": col(owner),
                "position": col(offset) + slot_row_number - 1,
                "map_version": lit(current_map.version),
            }
        )
        .drop(slot, owner, offset)
    )


def write_shards(sharded_df: DataFrame, output_dir: PathLike) -> None:
    """Write the output of ``with_shards`` to a new directory, partitioned by shard.

    Large shards are split across tasks, each writing one sorted range of positions.
    """
    partitioned_df = sharded_df.repartitionByRange("shard", "position")
    writer = partitioned_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    )
    writer.parquet(filesystem.join(output_dir))


def _compute_shard_loads(
    owners: Sequence[int | None], slot_sizes: Sequence[int]
) -> Counter:
    loads = Counter()
    for owner, size in zip(owners, slot_sizes, strict=True):
        loads[owner] += size
    return loads


def _assign_unowned_slots(
    slots: list[int],
    slot_sizes: Sequence[int],
    owners: list[int | None],
    num_shards: int,
) -> None:
    """Assign each unowned slot in ``slots`` to the least-loaded shard, mutating ``owners``."""
    loads = _compute_shard_loads(owners, slot_sizes)
    load_heap = sorted((loads[shard], shard) for shard in range(num_shards))
    for slot in slots:
        if owners[slot] is None:
            load, owners[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_sizes[slot], owners[slot]))
