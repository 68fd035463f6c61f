"""Benchmark contamination detection in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it
for every suffix of every benchmark item. The documents are not shuffled. Instead, the benchmark is
sent to the tasks in parts of bounded size, with one pass over the documents per part.

Words are delimited by ASCII punctuation, spaces and control characters, and only A to Z are
lowercased. Words are compared by their bytes, not by hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from tabulark.functions.columns import column
from tabulark.llm.batches import (
    CHUNK_BYTES,
    ROW_BYTES,
    as_bytes,
    iter_chunk_slices,
    concat_ranges,
    with_computed_columns,
)
from tabulark.llm.suffix_arrays import SuffixArray
from tabulark.llm.words import NOT_ALPHANUMERIC, SPANS_TYPE, Words
from tabulark.storage import materialize, drop_scratch_tables

BENCHMARK_PART_BYTES = 2**23

_CONTAMINATION_SCHEMA = f"n_words bigint, hit_spans {SPANS_TYPE}, item_ids array<string>, longest_match bigint"


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    *,
    text: str = "text",
    shard_bytes: int = CHUNK_BYTES,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Find every n-gram of ``window`` words that a document shares with a benchmark item.

    Items shorter than the window must match in full, and items with no words never match. Benchmark
    rows with the same ``item_id`` count as one item. Items with a null id are matched but omitted
    from ``item_ids``.

    Each row is searched in full and independently, including duplicates. Null text has no words,
    and an empty benchmark produces no matches. Existing output columns are overwritten.

    Args:
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
        shard_bytes: Bytes of text per suffix array. Larger shards need more memory but fewer
            searches, which is worthwhile for a large benchmark.
        part_bytes: Approximate size of each benchmark part sent to the tasks.

    Returns:
        The documents with ``n_words``, ``hit_spans`` (zero-based word offsets, end exclusive),
        ``item_ids`` (as sorted strings) and ``longest_match``: the length of the longest word
        sequence shared with any item, even if it is shorter than the window.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    result, scratch_tables = documents, []
    earlier_cols = [array().cast(SPANS_TYPE), array().cast("array<string>"), lit(0)]
    for part_index, (item_ids, items) in enumerate(_parts(benchmark, part_bytes)):
        if part_index:
            result = materialize(result)
            drop_scratch_tables(*scratch_tables)
            scratch_tables = [result]
            earlier_cols = map(col, ("hit_spans", "item_ids", "longest_match"))
        search = partial(_search_shard, item_ids.cast(pa.string()), items, window)
        inputs = [column(text), *earlier_cols]
        result = with_computed_columns(
            result, inputs, search, _CONTAMINATION_SCHEMA, chunk_bytes=shard_bytes
        )
    return result


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int, *, text: str = "text"
) -> DataFrame:
    """Drop documents flagged by ``with_contamination``, preserving the input columns."""
    packed_df = documents.select(struct("*").alias("row"), column(text).alias("text"))
    annotated_df = with_contamination(packed_df, benchmark, window)
    return annotated_df.filter(size("hit_spans") == 0).select("row.*")


def find_longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = CHUNK_BYTES,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Find the length and location of each benchmark item's longest match in the corpus.

    Ties are broken by the earliest offset in the item, then the smallest key (nulls first), then
    the earliest offset in that document. Items with no matching words are omitted.

    Returns:
        ``item_id``, ``length`` in words, ``item_start``, the key and ``doc_start``.
    """
    texts = documents.select(column(key).alias("key"), column(text).alias("text"))
    schema = (
        f"item_id {benchmark.select('item_id').dtypes[0][1]}, length bigint, item_start bigint,"
        f" key {texts.dtypes[0][1]}, doc_start bigint"
    )
    shard_matches = [
        materialize(
            texts.mapInArrow(
                partial(_find_longest_matches_by_shard, *part, shard_bytes), schema
            )
        )
        for part in _parts(benchmark, part_bytes)
    ]
    sort_key = struct(
        (-col("length")).alias("lack"), "length", "item_start", "key", "doc_start"
    )
    best = (
        reduce(DataFrame.union, shard_matches)
        .groupBy("item_id")
        .agg(F.min(sort_key).alias("best"))
    )
    return best.select(
        "item_id",
        "best.length",
        "best.item_start",
        col("best.key").alias(key),
        "best.doc_start",
    )


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[tuple[pa.Array, Words]]:
    """Yield the benchmark's ids and words, hash-partitioned into parts of about ``part_bytes``."""
    items = (
        benchmark.select("item_id", "text").filter(col("text").isNotNull()).distinct()
    )
    total_bytes = items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    n_parts = total_bytes // part_bytes + 1
    for part_index in range(n_parts):
        part = items.filter(
            pmod(xxhash64("item_id", "text"), n_parts) == part_index
        ).toArrow()
        yield part["item_id"].combine_chunks(), _tokenize_words(part["text"])


def _tokenize_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    return Words(as_bytes(texts), NOT_ALPHANUMERIC, lower=True)


def _search_shard(
    item_ids: pa.Array,
    items: Words,
    window: int,
    texts: pa.Array,
    earlier_spans: pa.Array,
    earlier_ids: pa.Array,
    earlier_longest: pa.Array,
) -> tuple:
    """Search one shard and merge its matches with those from earlier benchmark parts."""
    words = _tokenize_words(texts)
    index = SuffixArray(words)
    word_to_doc = words.owners()
    word_to_item = items.owners()
    longest = np.zeros(len(texts), np.int64)
    matched_ids = [set(ids) for ids in earlier_ids.to_pylist()]
    doc_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(earlier_spans).to_numpy()
    )
    starts, ends = (
        [doc_offsets + bound.to_numpy()] for bound in earlier_spans.flatten().flatten()
    )

    for length, suffixes, lows, highs in index.search(items):
        # Identical benchmark n-grams share a suffix array range, so deduplicate the ranges.
        lows, first_indices, suffix_to_ngram = np.unique(
            lows, return_index=True, return_inverse=True
        )
        sizes = highs[first_indices] - lows
        positions = index.first_words[concat_ranges(lows, sizes)]
        longest[word_to_doc[positions]] = length

        is_full_match = (
            np.minimum(items.counts[word_to_item[suffixes]], window) == length
        )
        if is_full_match.any():
            position_to_ngram = np.repeat(np.arange(len(lows)), sizes)
            is_hit = np.isin(position_to_ngram, suffix_to_ngram[is_full_match])
            starts.append(positions[is_hit])
            ends.append(positions[is_hit] + length)
            items_by_ngram = _distinct_values_by_key(
                suffix_to_ngram[is_full_match], word_to_item[suffixes[is_full_match]]
            )
            for doc_index, ngrams in _distinct_values_by_key(
                word_to_doc[positions[is_hit]], position_to_ngram[is_hit]
            ).items():
                item_indices = np.unique(
                    np.concatenate([items_by_ngram[ngram] for ngram in ngrams])
                )
                matched_ids[doc_index].update(
                    item_ids.take(item_indices).drop_null().to_pylist()
                )

    spans = words.cover(np.concatenate(starts), np.concatenate(ends))
    longest = np.maximum(longest, earlier_longest.to_numpy())
    return (
        words.counts,
        words.spans_by_text(spans),
        [sorted(ids) for ids in matched_ids],
        longest,
    )


def _distinct_values_by_key(
    keys: np.ndarray, values: np.ndarray
) -> dict[int, np.ndarray]:
    """Return the distinct values for each key."""
    base = values.max() + 1
    keys, values = np.divmod(np.unique(keys * base + values), base)
    distinct_keys, group_starts = np.unique(keys, return_index=True)
    return dict(zip(distinct_keys.tolist(), np.split(values, group_starts[1:])))


def _find_longest_matches_by_shard(
    item_ids: pa.Array,
    items: Words,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    word_to_item = items.owners()
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], shard_bytes):
            shard = batch[chunk]
            shard = shard.take(
                pc.array_sort_indices(shard["key"], null_placement="at_start")
            )
            words = _tokenize_words(shard["text"])
            index = SuffixArray(words)
            lengths, lows, highs = np.zeros((3, len(items)), np.int64)
            for step in index.search(items):
                lengths[step.suffixes] = step.length
                lows[step.suffixes], highs[step.suffixes] = step.lows, step.highs

            best = np.lexsort((-lengths, word_to_item))[
                items.bounds[:-1][items.counts > 0]
            ]
            best = best[lengths[best] > 0]
            positions = np.array(
                [index.first_words[lows[s] : highs[s]].min() for s in best], np.int64
            )
            doc_indices = words.owners()[positions]
            yield pa.record_batch(
                {
                    "item_id": item_ids.take(word_to_item[best]),
                    "length": lengths[best],
                    "item_start": best - items.bounds[word_to_item[best]],
                    "key": shard["key"].take(doc_indices),
                    "doc_start": positions - words.bounds[doc_indices],
                }
            )
