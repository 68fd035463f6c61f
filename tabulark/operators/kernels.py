"""NumPy kernels that each process one bounded-size block of a distributed matrix product."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUERIES_PER_GROUP = 32
# The top 1/N of a block's targets by norm are scored first, to raise the pruning thresholds.
_INITIAL_SEARCH_DIVISOR = 8
# Added to a cosine to keep the upper bound valid despite floating-point error.
_COSINE_MARGIN = 1e-9


class _FlattenedLists(NamedTuple):
    """Lists concatenated into flat arrays. ``codes`` holds each entry's index into ``keys``."""

    starts: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    keys: np.ndarray

    def entries_of(self, list_idx: np.ndarray) -> np.ndarray:
        """Return the concatenated entry indices of the selected lists."""
        return _concat_ranges(self.starts[list_idx], self.sizes[list_idx])


def sparse_block_top_k(probes: pa.Table, postings: pa.Table, decimals: int) -> pa.Table:
    """Compute each probe's top-k sparse dot products from the matching posting lists of a block.

    Args:
        probes: Rows of ``id``, ``dim``, ``weight`` and ``keep``, the number of top matches to
            return for that id (0 for all).
        postings: Rows of ``dim``, its target ids as ``keys``, and their ``weights``.
    """
    targets = _flatten_lists(postings)
    dim_lookup = postings.select(["dim"]).append_column(
        "list", [np.arange(len(postings))]
    )
    probes = probes.join(dim_lookup, "dim", join_type="inner", use_threads=False)
    probes = probes.sort_by([("id", "ascending"), ("dim", "ascending")])
    ids, weights, limits, list_idx = (
        probes[n].to_numpy() for n in ("id", "weight", "keep", "list")
    )

    results = []
    slot_by_code = np.empty(len(targets.keys), np.intp)
    for run in _find_equal_runs(ids):
        probe_id, k = ids[run.start], limits[run.start]
        entries = targets.entries_of(list_idx[run])
        terms = targets.weights[entries] * np.repeat(
            weights[run], targets.sizes[list_idx[run]]
        )
        # Accumulate each target's terms in the slot of one of them, which avoids a sort.
        codes = targets.codes[entries]
        slot_by_code[codes] = np.arange(len(codes))
        slots = slot_by_code[codes]
        dots, num_common = (
            np.bincount(slots, addends, len(slots)) for addends in (terms, None)
        )
        target_ids = targets.keys[codes]
        matches = np.flatnonzero((num_common > 0) & (target_ids != probe_id))
        if 0 < k < len(matches):
            matches = matches[
                _top_k_indices(
                    np.round(dots[matches], decimals), target_ids[matches], k
                )
            ]
        results.append(
            (
                np.full(len(matches), probe_id),
                target_ids[matches],
                dots[matches],
                num_common[matches],
            )
        )
    return _table(
        results, id=np.int64, other=np.int64, dot=np.float64, n_common=np.int64
    )


def pair_block(pairs: pa.Table, packed: pa.Table) -> pa.Table:
    """Compute ``dot`` for each pair in a block, dropping pairs with no dimension in common.

    Args:
        pairs: Vector ids ``shorter`` and ``longer``, and a pass-through ``swapped`` column.
        packed: The referenced vectors, as ``id``, ``keys`` (dimensions) and ``weights``.
    """
    vectors = _flatten_lists(packed)
    pairs = pairs.select(["shorter", "longer", "swapped"]).sort_by("longer")
    shorter, longer = (
        pc.index_in(ids, packed["id"]).to_numpy() for ids in pairs.columns[:2]
    )

    dots = np.zeros(len(pairs))
    has_overlap = np.zeros(len(pairs), bool)
    dense_weights = np.zeros(len(vectors.keys))
    run_by_code = np.full(len(vectors.keys), -1)
    for run in _find_equal_runs(longer):
        longer_entries = vectors.entries_of(longer[run][:1])
        dense_weights[vectors.codes[longer_entries]] = vectors.weights[longer_entries]
        run_by_code[vectors.codes[longer_entries]] = run.start

        shorter_entries = vectors.entries_of(shorter[run])
        sizes = vectors.sizes[shorter[run]]
        codes = vectors.codes[shorter_entries]
        offsets = np.cumsum(sizes) - sizes
        is_shared = run_by_code[codes] == run.start
        dots[run] = np.add.reduceat(
            is_shared * dense_weights[codes] * vectors.weights[shorter_entries], offsets
        )
        has_overlap[run] = np.logical_or.reduceat(is_shared, offsets)
    return pairs.append_column("dot", [dots]).filter(has_overlap)


def dense_multi_block_top_k(
    queries: pa.Table, targets: pa.Table, k: int, decimals: int
) -> pa.Table:
    """Run ``dense_block_top_k`` on each ``block`` of targets.

    Each exclusion (``skip``) row must specify the ``block`` of its target.
    """
    results = [_table([], id=np.int64, other=np.int64, dot=np.float64)]
    queries = queries.sort_by("id")
    for block in pc.unique(targets["block"]):
        left, right = (
            side.filter(pc.equal(side["block"], block).fill_null(True))
            for side in (queries, targets)
        )
        results.append(dense_block_top_k(left, right, k, decimals))
    return pa.concat_tables(results)


def dense_block_top_k(
    queries: pa.Table, targets: pa.Table, k: int, decimals: int
) -> pa.Table:
    """Return each query's top ``k`` dot products in a block, plus up to ``k`` extra candidates.

    Ties go to the lower id. The targets with the largest norms are scored first, which sets each
    query's threshold for pruning the rest.

    Args:
        queries: Query rows of ``id``, ``vector`` and ``bar`` (the minimum score threshold), and
            exclusion rows of ``id`` and ``skip`` (a target to exclude for that query).
        targets: Rows of ``id`` and ``vector``.
    """
    queries, targets = queries.sort_by("id"), targets.sort_by("id")
    exclusions, queries = (
        queries.filter(pred(queries["skip"])) for pred in (pc.is_valid, pc.is_null)
    )
    if not len(queries) or not len(targets):
        return _table([], id=np.int64, other=np.int64, dot=np.float64)
    exclusion_starts, exclusion_ends = (
        np.searchsorted(exclusions["id"], queries["id"], side)
        for side in ("left", "right")
    )
    exclusion_counts = exclusion_ends - exclusion_starts
    exclusion_idx = pc.index_in(exclusions["skip"], targets["id"]).to_numpy()
    left = _to_matrix(queries)
    right = _to_matrix(targets)
    scaled = right * 10.0**decimals
    thresholds = queries["bar"].fill_null(-np.inf).to_numpy() * 10.0**decimals

    results = []
    norm_order = np.argsort(-np.linalg.norm(right, axis=1))
    for chunk in map(
        np.sort, np.split(norm_order, [len(right) // _INITIAL_SEARCH_DIVISOR])
    ):
        for group, indices in _prune_targets_by_angle(
            left, scaled[chunk], _relax_thresholds(thresholds)
        ):
            candidates = chunk[indices]
            scores = left[group] @ scaled.take(candidates, axis=0).T
            excluded = exclusion_idx[
                _concat_ranges(exclusion_starts[group], exclusion_counts[group])
            ]
            rows = np.repeat(np.arange(len(group)), exclusion_counts[group])
            columns = np.searchsorted(candidates[:-1], excluded)
            is_candidate = candidates[columns] == excluded
            scores[rows[is_candidate], columns[is_candidate]] = -np.inf

            rows, columns = _largest_cells(scores, thresholds[group], k)
            is_kth = np.arange(len(rows)) - np.searchsorted(rows, rows) == k - 1
            thresholds[group[rows[is_kth]]] = scores[rows[is_kth], columns[is_kth]]
            results.append((group[rows], candidates[columns]))
    rows, columns = (
        c.to_numpy() for c in _table(results, row=np.intp, column=np.intp).columns
    )
    # Recompute per pair so identical vectors score the same regardless of position in the block.
    dots = (left[rows] * right[columns]).sum(axis=1)
    query_ids = queries["id"].take(rows)
    target_ids = targets["id"].take(columns)
    return pa.table({"id": query_ids, "other": target_ids, "dot": dots})


def _prune_targets_by_angle(
    queries: np.ndarray, targets: np.ndarray, floors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query groups, each with the targets that could meet one of its queries' thresholds.

    The angle between two vectors is at least the difference of their angles to any axis. Using the
    mean query direction as that axis, queries are bucketed by angle, and each bucket shares one
    upper bound per target. Buckets are then split into groups with similar normalized thresholds.
    """
    norms = np.linalg.norm(queries, axis=1)
    # A zero vector's dot products are all 0, so every target ties and none can be pruned.
    min_projections = np.divide(
        floors, norms, out=np.full(len(floors), -np.inf), where=norms > 0
    )
    target_norms = np.linalg.norm(targets, axis=1)
    active_idx = np.flatnonzero(
        min_projections <= target_norms.max(initial=0) * (1 + _COSINE_MARGIN)
    )

    axis = (queries[norms > 0] / norms[norms > 0, None]).sum(axis=0)
    angles = _angles_to(axis, queries)
    target_angles = _angles_to(axis, targets)
    bucket_size = _QUERIES_PER_GROUP * (
        math.isqrt(len(active_idx) // _QUERIES_PER_GROUP) + 1
    )
    for bucket in _sort_and_chunk(active_idx, angles, bucket_size):
        angle_gaps = target_angles - np.clip(
            target_angles, angles[bucket[0]], angles[bucket[-1]]
        )
        upper_bounds = target_norms * (np.cos(angle_gaps) + _COSINE_MARGIN)
        for group in _sort_and_chunk(bucket, min_projections, _QUERIES_PER_GROUP):
            if len(
                candidates := np.flatnonzero(upper_bounds >= min_projections[group[0]])
            ):
                yield group, candidates


def _angles_to(axis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return each vector's angle to ``axis``. A zero axis gives right angles.

    Uses ``arctan2``, which unlike ``arccos`` stays accurate for angles near 0.
    """
    unit_axis = axis / (np.linalg.norm(axis) or 1)
    projections = vectors @ unit_axis
    return np.arctan2(
        np.linalg.norm(vectors - np.outer(projections, unit_axis), axis=1), projections
    )


def _sort_and_chunk(
    places: np.ndarray, keys: np.ndarray, size: int
) -> list[np.ndarray]:
    sorted_idx = places[np.argsort(keys[places])]
    return [
        sorted_idx[start : start + size] for start in range(0, len(sorted_idx), size)
    ]


def _relax_thresholds(floors: np.ndarray) -> np.ndarray:
    """Lower the thresholds enough to retain any score that could tie with them after rounding."""
    return floors - 2 - np.abs(floors) * 1e-14


def _largest_cells(
    scores: np.ndarray, floors: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``count`` scores that meet its threshold.

    Scores are rounded to integers for ranking.
    """
    width = scores.shape[1]
    if width >= count:
        # The count-th largest segment maximum is a lower bound on the row's top scores.
        maxima = np.maximum.reduceat(
            scores, range(0, width, max(width // count // 4, 1)), axis=1
        )
        floors = np.maximum(floors, np.partition(maxima, -count, axis=1)[:, -count])
    rows, columns = np.divmod(
        np.flatnonzero(scores > _relax_thresholds(floors)[:, None]), width
    )
    order = np.lexsort((columns, -np.rint(scores[rows, columns]), rows))
    top_idx = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
    return rows[top_idx], columns[top_idx]


def _flatten_lists(lists: pa.Table) -> _FlattenedLists:
    sizes = pc.list_value_length(lists["keys"]).to_numpy().astype(np.intp)
    keys = pc.list_flatten(lists["keys"]).combine_chunks().dictionary_encode()
    codes = keys.indices.to_numpy().astype(np.intp)
    weights = pc.list_flatten(lists["weights"])
    starts = np.cumsum(sizes) - sizes
    return _FlattenedLists(
        starts, sizes, codes, weights.to_numpy(), keys.dictionary.to_numpy()
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate one or more integer ranges into a single array."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)


def _find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = [0, *np.flatnonzero(values[1:] != values[:-1]) + 1, len(values)]
    return [slice(start, stop) for start, stop in pairwise(boundaries) if start < stop]


def _top_k_indices(values: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` largest values. Ties go to the lower id."""
    candidates = np.flatnonzero(values >= np.partition(values, -count)[-count])
    return candidates[np.lexsort((ids[candidates], -values[candidates]))[:count]]


def _to_matrix(vectors: pa.Table) -> np.ndarray:
    values = pc.list_flatten(vectors["vector"]).to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def _table(chunks: list[tuple[np.ndarray, ...]], **columns: type) -> pa.Table:
    return pa.table(
        {
            name: np.concatenate([np.empty(0, dtype), *(chunk[i] for chunk in chunks)])
            for i, (name, dtype) in enumerate(columns.items())
        }
    )
