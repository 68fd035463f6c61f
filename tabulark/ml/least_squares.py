"""Block-partitioned alternating least squares (ALS) that handles skewed users and items.

The ratings are materialized twice, partitioned into user blocks and into item blocks, and are never
shuffled again. The ratings a block shares with one ``partner`` block of the other side are packed
into a tile. In each half-step a block solves for its ids and sends each partner one message: only
the factor vectors their tile needs, in a predetermined order so that ids can be omitted.

More blocks mean more replication of the vectors. However, the normal equations are sums over
ratings, so a block accumulates them one tile at a time and holds only the sums for its own ids.
More ratings therefore increase tile size, not block count, until a tile or the sums get too large.

An id with very many ratings is split into shards, whose partial sums are merged in a single task.
Its vector is then routed to the tiles that need it.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tabulark.session import cores, fallback_settings, run_concurrently
from tabulark.sources.literal import from_rows
from tabulark.storage import materialize, materialize_bucketed, drop_scratch_tables

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RATINGS_PER_BLOCK = 2_500_000

_FEWEST_RATINGS_PER_BLOCK = 25_000
_IDS_PER_BLOCK = 250_000
_RATINGS_AT_ONCE = 2**15
_CHECKPOINT_INTERVAL = 5
# Lets a join on block and partner reuse the tiles' bucketing by block, avoiding a shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
_TILE_KEY = ["block", "partner"]
_OWNER_DTYPE = np.dtype([("id", np.int64), ("n_ratings", np.int32), ("is_split", bool)])
_TILE_SCHEMA = "block int, partner int, owners binary, other_ids binary, others binary, ratings binary"
_SOLUTION_SCHEMA = (
    "block int, vectors binary, wanted array<struct<partner int, places binary>>, "
    "shards array<struct<id bigint, equations binary>>"
)
_MESSAGE_SCHEMA = "block int, partner int, vectors binary"
_FACTOR_SCHEMA = "id bigint, n_ratings bigint, vector array<double>"

_Batches = Iterator[pa.RecordBatch]


def run_als(
    ratings: DataFrame,
    rank: int,
    iterations: int,
    regularization: float,
    seed: int,
    ratings_per_block: int = RATINGS_PER_BLOCK,
) -> list[DataFrame]:
    """Fit ALS and return the user and item factors, each as ``id``, ``n_ratings`` and ``vector``.

    Each block processes about ``ratings_per_block`` ratings at a time. Apart from floating-point
    rounding, the result does not depend on the partitioning.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    id_cols = (col(name).cast("bigint") for name in ("user_id", "item_id"))
    ratings = materialize(ratings.select(*id_cols, col("rating").cast("double")))
    spark = ratings.sparkSession
    num_ratings = ratings.count()
    parallelism = min(cores(spark), num_ratings // _FEWEST_RATINGS_PER_BLOCK + 1)
    num_blocks = max(parallelism, math.ceil(math.sqrt(num_ratings / ratings_per_block)))
    users, items = _layouts(ratings, num_blocks, ratings_per_block)
    drop_scratch_tables(ratings)

    solver = _BlockSolver(rank, regularization, seed)
    tiles = items.tiles
    checkpoints = []

    def solve(batches: _Batches) -> _Batches:
        yield solver.solution(batches)

    def send(batches: _Batches) -> _Batches:
        return solver.messages(batches)

    def solve_and_send(batches: _Batches) -> _Batches:
        return send(solve(batches))

    with fallback_settings(spark, _COPARTITIONED_JOIN_CONF):
        for steps_left in reversed(range(2 * iterations)):
            side, other_side = (items, users) if steps_left % 2 else (users, items)
            by_block = tiles.groupBy("block")
            if (
                steps_left < 2
                or steps_left % _CHECKPOINT_INTERVAL == 0
                or side.has_split_ids
            ):
                checkpoints.append(
                    materialize(by_block.applyInArrow(solve, _SOLUTION_SCHEMA))
                )
                drop_scratch_tables(*checkpoints[:-2])
                messages = checkpoints[-1].mapInArrow(send, _MESSAGE_SCHEMA)
            else:
                messages = by_block.applyInArrow(solve_and_send, _MESSAGE_SCHEMA)
            tiles = other_side.tiles.drop("other_ids").join(
                messages.hint("merge"), _TILE_KEY
            )
            if side.has_split_ids:
                tiles = tiles.join(
                    _route_split_vectors(solver, side, checkpoints[-1]),
                    _TILE_KEY,
                    "left",
                )
    last_steps = ((users, checkpoints[-1]), (items, checkpoints[-2]))
    factors = run_concurrently(
        spark, [partial(_factors, solver, *step) for step in last_steps]
    )
    drop_scratch_tables(
        *checkpoints, users.tiles, users.routes, items.tiles, items.routes
    )
    return factors


class _RatingsLayout(NamedTuple):
    """The ratings partitioned by user or by item, as rows and as materialized tiles.

    ``routes`` maps each split ``id`` to the tiles of the other layout that need its vector.
    """

    ratings: DataFrame
    tiles: DataFrame
    routes: DataFrame
    has_split_ids: bool


def _layouts(
    ratings: DataFrame, blocks: int, ratings_per_block: int
) -> list[_RatingsLayout]:
    """Build the user and item layouts, exceeding ``blocks`` for a side that has too many ids."""
    spark = ratings.sparkSession
    num_ratings = ratings.count()

    def profile_side(side: str) -> tuple[int, list]:
        """Return the side's block count and its few split ids with their shard counts."""
        num_shards = ceil(count("*") * 4 / ratings_per_block).alias("shards")
        split_entry = when(col("shards") > 1, struct(f"{side}_id", "shards"))
        shards_per_id = ratings.groupBy(f"{side}_id").agg(num_shards)
        num_ids, split_ids = shards_per_id.agg(
            count("*"), collect_list(split_entry)
        ).first()
        return max(blocks, math.ceil(num_ids / _IDS_PER_BLOCK)), split_ids

    sides = ("user", "item")
    profiles = run_concurrently(spark, [partial(profile_side, side) for side in sides])
    num_blocks, split_ids = (dict(zip(sides, values)) for values in zip(*profiles))
    sharded = ratings
    for side in sides:
        if split_ids[side]:
            hot_ids = from_rows(
                spark, split_ids[side], f"{side}_id bigint, {side}_shards bigint"
            )
            sharded = sharded.join(broadcast(hot_ids), f"{side}_id", "left")

    def get_shard_count(side: str) -> Column:
        return coalesce(f"{side}_shards", lit(1)) if split_ids[side] else lit(1)

    def assign_block(side: str, other_side: str) -> Column:
        shard = pmod(xxhash64(f"{other_side}_id", "rating"), get_shard_count(side))
        return pmod(xxhash64(f"{side}_id", shard), lit(num_blocks[side])).cast("int")

    def build_layout(side: str, other_side: str) -> _RatingsLayout:
        assigned = sharded.select(
            col(f"{side}_id").alias("id"),
            col(f"{other_side}_id").alias("other"),
            "rating",
            (get_shard_count(side) > 1).alias("is_split"),
            (get_shard_count(other_side) > 1).alias("other_is_split"),
            assign_block(side, other_side).alias("block"),
            assign_block(other_side, side).alias("partner"),
        )
        by_tile = assigned.repartitionById(num_blocks[side], "block").groupBy(_TILE_KEY)
        tiles = materialize_bucketed(
            by_tile.applyInArrow(_pack_tile, _TILE_SCHEMA),
            "block",
            2 * num_blocks[side],
            rows_per_file=max(
                num_blocks[side]
                * num_blocks[other_side]
                * ratings_per_block
                // (num_ratings + 1),
                1,
            ),
        )
        routes = (
            assigned.filter("is_split")
            .select("id", "partner", "block")
            .toDF("id", *_TILE_KEY)
        )
        if not split_ids[side]:
            return _RatingsLayout(assigned, tiles, routes, has_split_ids=False)
        return _RatingsLayout(
            assigned, tiles, materialize(routes.distinct()), has_split_ids=True
        )

    return run_concurrently(
        spark,
        [partial(build_layout, "user", "item"), partial(build_layout, "item", "user")],
    )


def _pack_tile(ratings: pa.Table) -> pa.Table:
    """Pack a tile's ratings into a single row, sorted by owner id.

    ``others`` holds each rating's index into ``other_ids``, which is in the order the vectors are
    received: ascending, with split ids last.
    """
    ratings = ratings.sort_by(
        [(name, "ascending") for name in ("id", "other", "rating")]
    )
    ids, offsets, counts = np.unique(
        ratings["id"], return_index=True, return_counts=True
    )
    other_ids, first_idx, other_idx = np.unique(
        ratings["other"], return_index=True, return_inverse=True
    )
    receive_order = np.argsort(
        np.asarray(ratings["other_is_split"])[first_idx], kind="stable"
    )
    arrays = {
        "owners": np.rec.fromarrays(
            [ids, counts, np.asarray(ratings["is_split"])[offsets]], _OWNER_DTYPE
        ),
        "other_ids": other_ids[receive_order],
        "others": np.argsort(receive_order).astype(np.int32)[other_idx],
        "ratings": np.asarray(ratings["rating"]),
    }
    tile_key = {name: ratings[name][:1] for name in _TILE_KEY}
    return pa.table(
        tile_key | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _solve_split_factors(solver: _BlockSolver, solutions: DataFrame) -> DataFrame:
    shards_by_id = solutions.select("block", inline("shards")).groupBy("id")
    return shards_by_id.applyInArrow(
        lambda shards: solver.joined(shards), _FACTOR_SCHEMA
    )


def _route_split_vectors(
    solver: _BlockSolver, side: _RatingsLayout, solutions: DataFrame
) -> DataFrame:
    """Collect the vectors of split ids, sorted by id, for each other-side tile that needs them."""
    routed = side.routes.join(_solve_split_factors(solver, solutions), "id")
    sorted_factors = sort_array(collect_list(struct("id", "vector")))
    return routed.groupBy(_TILE_KEY).agg(
        flatten(sorted_factors["vector"]).alias("forwarded")
    )


def _factors(
    solver: _BlockSolver, side: _RatingsLayout, solutions: DataFrame
) -> DataFrame:
    factors = solutions.select("vectors").mapInArrow(
        lambda batches: solver.factors(batches), _FACTOR_SCHEMA
    )
    if side.has_split_ids:
        factors = factors.union(_solve_split_factors(solver, solutions))
    return materialize(factors)


class _BlockSolver(NamedTuple):
    """Least-squares solver for one block, using records of ``id``, ``n_ratings`` and ``values``."""

    rank: int
    regularization: float
    seed: int

    def solution(self, tiles: _Batches) -> pa.RecordBatch:
        """Solve a block, returning one row of vectors, per-partner indices and shard sums."""
        equations = np.zeros(0, _record_dtype(len(self._triangle()[0])))
        is_split, partner_idx = np.zeros(0, bool), {}
        for tile in _rows(tiles):
            owners = _unpack_array(tile["owners"], _OWNER_DTYPE)
            unseen = owners[~np.isin(owners["id"], equations["id"], assume_unique=True)]
            ids, is_split = np.append(equations["id"], unseen["id"]), np.append(
                is_split, unseen["is_split"]
            )
            equations.resize(len(ids), refcheck=False)
            equations["id"], order = ids, np.argsort(ids, kind="stable")
            owner_idx = order[np.searchsorted(ids[order], owners["id"])].astype(
                np.int32
            )
            equations["n_ratings"][owner_idx] += owners["n_ratings"]
            for owner_slice, sums in self._tile_sums(tile, owners["n_ratings"]):
                equations["values"][owner_idx[owner_slice]] += sums
            partner_idx[tile["partner"].as_py()] = owner_idx[~owners["is_split"]]

        chunks = np.array_split(
            np.flatnonzero(~is_split), len(is_split) // _RATINGS_AT_ONCE + 1
        )
        unsplit_idx = np.cumsum(~is_split, dtype=np.int32) - 1
        partner_idx = [
            (partner, unsplit_idx[idx].tobytes())
            for partner, idx in partner_idx.items()
        ]
        shards = [(shard["id"], shard.tobytes()) for shard in equations[is_split]]
        return pa.record_batch(
            {
                "block": pa.array([tile["block"]]),
                "vectors": [
                    b"".join(
                        self._solved(equations[chunk]).tobytes() for chunk in chunks
                    )
                ],
                "wanted": _to_struct_list_array(
                    partner_idx, partner=pa.int32(), places=pa.binary()
                ),
                "shards": _to_struct_list_array(
                    shards, id=pa.int64(), equations=pa.binary()
                ),
            }
        )

    def messages(self, solutions: _Batches) -> _Batches:
        """Yield one message per partner with the vectors it needs, keyed by destination tile."""
        for solution in _rows(solutions):
            vectors = _unpack_array(solution["vectors"], _record_dtype(self.rank))[
                "values"
            ]
            for request in solution["wanted"]:
                payload = vectors[_unpack_array(request["places"], np.int32)].tobytes()
                tile_key = pa.array([request["partner"]]), pa.array([solution["block"]])
                yield pa.record_batch([*tile_key, [payload]], [*_TILE_KEY, "vectors"])

    def factors(self, solutions: _Batches) -> _Batches:
        """Unpack block solutions into one factor row per id."""
        for solution in _rows(solutions):
            records = _unpack_array(solution["vectors"], _record_dtype(self.rank))
            yield from self._table(records).to_batches()

    def joined(self, shards: pa.Table) -> pa.Table:
        """Merge the partial sums of one split id and solve for its factor row."""
        packed = b"".join(shards.sort_by("block")["equations"].to_pylist())
        partial_sums = np.frombuffer(packed, _record_dtype(len(self._triangle()[0])))
        totals = (
            partial_sums[name].sum(axis=0, keepdims=True)
            for name in ("n_ratings", "values")
        )
        return self._table(
            self._solved(_build_records(partial_sums["id"][:1], *totals))
        )

    def _table(self, records: np.ndarray) -> pa.Table:
        vectors = pa.FixedSizeListArray.from_arrays(
            records["values"].ravel(), self.rank
        )
        columns = [
            records["id"],
            records["n_ratings"],
            vectors.cast(pa.list_(pa.float64())),
        ]
        return pa.table(columns, ["id", "n_ratings", "vector"])

    def _tile_sums(
        self, tile: dict, counts: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield a tile's contributions to the normal equations, one chunk of owners at a time."""
        fixed_factors = self._received(tile)
        other_idx = _unpack_array(tile["others"], np.int32)
        ratings = _unpack_array(tile["ratings"], float)
        offsets = np.append(0, np.cumsum(counts))
        chunk_starts = np.unique(offsets[:-1] // _RATINGS_AT_ONCE, return_index=True)[1]
        for start, stop in pairwise([*chunk_starts, len(counts)]):
            owners = slice(start, stop)
            rows = slice(offsets[start], offsets[stop])
            yield owners, self._sums(
                fixed_factors[other_idx[rows]],
                ratings[rows],
                offsets[owners] - rows.start,
            )

    def _sums(
        self, fixed_factors: np.ndarray, ratings: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Compute each id's normal equations as the upper triangle and the right-hand side."""
        terms = np.ascontiguousarray(np.vstack([fixed_factors.T, ratings]))
        index_pairs = zip(*self._triangle())
        return np.column_stack(
            [np.add.reduceat(terms[i] * terms[j], offsets) for i, j in index_pairs]
        )

    def _solved(self, equations: np.ndarray) -> np.ndarray:
        rows, columns = self._triangle()
        system = np.empty((len(equations), self.rank + 1, self.rank + 1))
        system[:, rows, columns] = system[:, columns, rows] = equations["values"]
        penalties = (
            self.regularization
            * equations["n_ratings"][:, None, None]
            * np.eye(self.rank)
        )
        vectors = np.linalg.solve(system[:, :-1, :-1] + penalties, system[:, :-1, -1:])
        return _build_records(equations["id"], equations["n_ratings"], vectors[..., 0])

    def _received(self, tile: dict) -> np.ndarray:
        """Return the other side's vectors for a tile, randomly initialized in the first step."""
        if "vectors" not in tile:
            return self._random_start(_unpack_array(tile["other_ids"], np.int64))
        values = _unpack_array(tile["vectors"], float)
        if "forwarded" in tile and tile["forwarded"].is_valid:
            values = np.append(values, tile["forwarded"].values)
        return values.reshape(-1, self.rank)

    def _random_start(self, ids: np.ndarray) -> np.ndarray:
        """Generate initial values in [0, 1) from only the id and seed, using tabulation hashing."""
        tables = np.random.default_rng(abs(self.seed)).random((8, 256, self.rank))
        return (
            sum(
                table[(ids >> 8 * byte_idx) & 255]
                for byte_idx, table in enumerate(tables)
            )
            % 1
        )

    def _triangle(self) -> tuple[np.ndarray, np.ndarray]:
        return np.triu_indices(self.rank, m=self.rank + 1)


def _record_dtype(width: int) -> np.dtype:
    return np.dtype(
        [("id", np.int64), ("n_ratings", np.int64), ("values", float, (width,))]
    )


def _build_records(
    ids: np.ndarray, counts: np.ndarray, values: np.ndarray
) -> np.ndarray:
    records = np.empty(len(ids), _record_dtype(values.shape[1]))
    records["id"], records["n_ratings"], records["values"] = ids, counts, values
    return records


def _rows(batches: _Batches) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for values in zip(*batch.columns):
            yield dict(zip(batch.schema.names, values))


def _unpack_array(packed: pa.Scalar, kind: np.dtype | type) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), kind)


def _to_struct_list_array(rows: list[tuple], **fields: pa.DataType) -> pa.Array:
    """Return a single-element Arrow array that holds the rows as a list of structs."""
    return pa.array([rows], pa.list_(pa.struct(fields)))
