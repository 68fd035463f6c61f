"""Substring deduplication by iteratively doubling the window length.

A window of words can repeat only if both of its halves do. The first level therefore tests every
short window, and each subsequent level doubles the length and tests only windows whose halves both
repeat, until no candidates remain or the target length is reached.

Documents are stored once in blocks of a few megabytes and are never shuffled. At each level, a
block sends its distinct candidate fingerprints to hash buckets, packed into one request row per
bucket, and receives a duplicate flag for each fingerprint. This limits skew: even a passage that
makes up a third of the corpus is sent once per block, not once per occurrence. Each bucket streams
its requests and retains only rows with a fingerprint that is still unique, so copies of such a
passage do not accumulate in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64
from pyspark.sql.types import StructType

from tabulark.llm.batches import (
    CHUNK_BYTES,
    as_bytes,
    to_binary_array,
    lengths_to_offsets,
)
from tabulark.llm.blocks import Blocks, apply_per_block
from tabulark.llm.words import SPANS_TYPE, Spans, Words, window_hashes
from tabulark.session import get_shuffle_partitions
from tabulark.sources.literal import from_rows
from tabulark.storage import materialize, drop_scratch_tables

# Most windows of this many words are unique in prose; shorter ones would prune few candidates.
_INITIAL_WINDOW_LENGTH = 8

# Minimum number of new rows a bucket buffers before flushing the responses that are final.
_ROWS_BETWEEN_ANSWERS = 2**16

# Each block's candidate mask is passed through in a negative bucket unique to that block.
_MESSAGE_SCHEMA = "block bigint, bucket bigint, payload binary"
_RESULT_SCHEMA = f"n_words bigint, removed_spans {SPANS_TYPE}, kept_text string"


class _WindowLevel(NamedTuple):
    """A window length and the bucket responses for its candidate windows."""

    length: int
    answers: DataFrame


def with_repeats_removed(
    documents: DataFrame,
    window_length: int,
    *,
    text: str = "text",
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window_length`` words that occurs elsewhere.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected
    on the original input and every occurrence is removed, including within a single document. A
    duplicate row counts as a second occurrence. Texts shorter than the window are unchanged, and
    null texts stay null. Existing columns with the same names as the output columns are replaced.

    Windows are compared by fingerprint. The false positive probability per candidate is below
    1e-12, regardless of corpus size.

    Returns:
        The documents with ``n_words``, ``removed_spans`` (zero-based word indices, end exclusive)
        and ``kept_text``, which retains the original spacing.
    """
    if window_length < 1:
        raise ValueError("A window has at least one word")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_columns = [
        name for name in documents.columns if name.lower() not in result_schema.names
    ]
    blocks = Blocks.store(documents, text, passthrough_columns, block_bytes)
    stored_columns = blocks.carried.names
    for level in _iter_window_levels(blocks, window_length, block_bytes):
        if level.length == window_length:
            break
    length = level.length

    def remove_repeats(block: pa.Table, responses: pa.Table) -> list:
        texts = block["text"].cast(pa.large_binary()).to_pylist()
        words = Words([text or b"" for text in texts])
        repeated_starts = _find_repeated_starts(words.hashes(), length, responses)
        spans = words.cover(repeated_starts, repeated_starts + length)
        cleaned_texts = pa.array(_remove_spans(texts, words, spans), pa.binary()).view(
            pa.string()
        )
        return [
            *block.select(stored_columns).columns,
            words.counts,
            words.spans_by_text(spans),
            cleaned_texts,
        ]

    schema = StructType([*blocks.carried, *result_schema])
    return apply_per_block(blocks.table, level.answers, remove_repeats, schema).toDF(
        *passthrough_columns, *result_schema.names
    )


def count_repeats_by_length(
    documents: DataFrame,
    min_length: int,
    *,
    text: str = "text",
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Count repeated windows of ``min_length`` words, doubling the length until none repeat.

    Returns:
        ``length`` and ``repeated_windows``, for tuning the window of ``with_repeats_removed``.
    """
    blocks = Blocks.store(documents, text, [], block_bytes)
    schema = StructType.fromDDL("length bigint, repeated_windows bigint")
    count_dfs = [from_rows(documents.sparkSession, [], schema)]
    for length, responses_df in _iter_window_levels(blocks, min_length, block_bytes):

        def count_repeats(
            block: pa.Table, responses: pa.Table, length: int = length
        ) -> list:
            hashes = Words(as_bytes(block["text"])).hashes()
            return [[length], [len(_find_repeated_starts(hashes, length, responses))]]

        if length >= min_length:
            count_dfs.append(
                materialize(
                    apply_per_block(blocks.texts, responses_df, count_repeats, schema)
                )
            )
    return (
        reduce(DataFrame.union, count_dfs)
        .filter(col("repeated_windows") > 0)
        .groupBy("length")
        .agg(F.sum("repeated_windows").alias("repeated_windows"))
    )


def _iter_window_levels(
    blocks: Blocks, target_length: int, block_bytes: int
) -> Iterator[_WindowLevel]:
    """Yield levels of doubling length, aligned to ``target_length``, until one has no candidates.

    A level's responses are deleted once the next level is requested.
    """
    spark = blocks.table.sparkSession
    total_bytes = blocks.table.agg(F.sum("size")).first()[0] or 0
    num_partitions = get_shuffle_partitions(spark)
    num_buckets = num_partitions * (
        total_bytes // (2 * block_bytes * num_partitions) + 1
    )
    level = _WindowLevel(0, from_rows(spark, [], _MESSAGE_SCHEMA))
    for length in _iter_window_lengths(target_length):
        # Below the target length, a hash collision only adds a candidate, so 32 bits are enough.
        dtype = np.uint32 if length < target_length else np.uint64
        requests_df = _build_fingerprint_requests(
            blocks.texts, level, length, num_buckets, dtype
        )
        responses_df = materialize(
            _process_fingerprint_requests(requests_df, dtype, num_partitions)
        )
        drop_scratch_tables(level.answers)
        yield (level := _WindowLevel(length, responses_df))
        if responses_df.isEmpty():
            return


def _iter_window_lengths(target_length: int) -> Iterator[int]:
    """Yield doubling lengths that include ``target_length``. Halves of odd lengths share a word."""
    halvings = max(target_length // _INITIAL_WINDOW_LENGTH, 1).bit_length() - 1
    return (-((-target_length << step) >> halvings) for step in count())


def _build_fingerprint_requests(
    blocks: DataFrame,
    previous_level: _WindowLevel,
    length: int,
    num_buckets: int,
    dtype: type,
) -> DataFrame:
    """Pack each block's fingerprints into one row per bucket, plus a row for its candidate mask."""
    half_length = previous_level.length

    def build_requests(block: pa.Table, responses: pa.Table) -> list:
        words = Words(as_bytes(block["text"]))
        hashes = words.hashes()
        starts = words.window_starts(length)
        if half_length:
            is_repeated = _indices_to_mask(
                _find_repeated_starts(hashes, half_length, responses), len(words)
            )
            starts = starts[
                is_repeated[starts] & is_repeated[starts + length - half_length]
            ]
        if not len(starts):
            return [[], [], []]

        keys, inverse = np.unique(
            window_hashes(hashes, length)[starts], return_inverse=True
        )
        if dtype is np.uint64:
            fingerprints = np.empty_like(keys)
            fingerprints[inverse] = window_hashes(hashes, length, seed=1)[starts]
        else:
            fingerprints = keys.astype(np.uint32)
        key_buckets = (keys >> np.uint64(32)).view(np.int64) * num_buckets >> 32
        bucket_starts = np.flatnonzero(np.diff(key_buckets, prepend=-1))
        candidate_mask = _indices_to_mask(starts, len(words)).view(np.uint8)
        offsets = np.append(
            0,
            len(candidate_mask)
            + np.append(bucket_starts, len(keys)) * fingerprints.itemsize,
        )
        payloads = to_binary_array(
            np.append(candidate_mask, fingerprints.view(np.uint8)), offsets
        )

        block_id = block["block"][0].as_py()
        bucket_ids = np.append(-1 - block_id, key_buckets[bucket_starts])
        return [np.full(len(bucket_ids), block_id), bucket_ids, payloads]

    return apply_per_block(
        blocks,
        previous_level.answers,
        build_requests,
        StructType.fromDDL(_MESSAGE_SCHEMA),
    )


def _process_fingerprint_requests(
    requests_df: DataFrame, dtype: type, num_partitions: int
) -> DataFrame:
    """Partition buckets evenly and process their requests, passing candidate masks through."""

    def process_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        messages = (batch.drop_columns("task") for batch in batches)
        yield from (
            messages if key[1].as_py() < 0 else _iter_bucket_responses(messages, dtype)
        )

    bucket = col("bucket")
    partition_key = when(bucket < 0, xxhash64(bucket)).otherwise(bucket)
    assigned_df = requests_df.withColumn(
        "task", pmod(partition_key, num_partitions).cast("int")
    )
    bucket_groups = assigned_df.repartitionById(num_partitions, "task").groupBy(
        "task", "bucket"
    )
    return bucket_groups.applyInArrow(process_bucket, _MESSAGE_SCHEMA)


def _iter_bucket_responses(
    request_batches: Iterator[pa.RecordBatch], dtype: type
) -> Iterator[pa.RecordBatch]:
    """Replace each fingerprint in a bucket with a flag for whether another block also sent it.

    Rows whose fingerprints all repeat are flushed early, as later rows cannot change their flags.
    """
    known_repeats = np.empty(0, dtype)
    buffer = []
    flush_threshold = _ROWS_BETWEEN_ANSWERS
    for batch in request_batches:
        if sum(map(len, buffer)) >= flush_threshold:
            requests = pa.Table.from_batches(buffer)
            responses, is_final, known_repeats = _flag_repeated_fingerprints(
                requests, known_repeats
            )
            yield from responses.filter(is_final).to_batches()
            pending = requests.filter(~is_final).combine_chunks()
            buffer = pending.to_batches()
            flush_threshold = 2 * len(pending) + _ROWS_BETWEEN_ANSWERS
        buffer.append(batch)
    responses, _, _ = _flag_repeated_fingerprints(
        pa.Table.from_batches(buffer), known_repeats
    )
    yield from responses.to_batches()


def _flag_repeated_fingerprints(
    requests: pa.Table, known_repeats: np.ndarray
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the responses, a mask of those that are final, and all known repeated fingerprints."""
    payloads = as_bytes(requests["payload"])
    offsets = (
        lengths_to_offsets([len(payload) for payload in payloads])
        // known_repeats.itemsize
    )
    requested = np.frombuffer(b"".join(payloads), known_repeats.dtype)
    fingerprints, inverse, counts = np.unique(
        np.concatenate([requested, known_repeats, known_repeats]),
        return_inverse=True,
        return_counts=True,
    )
    is_repeated = (counts > 1)[inverse[: len(requested)]]
    responses = requests.drop_columns("payload").append_column(
        "payload", to_binary_array(is_repeated, offsets).cast(pa.binary())
    )
    return (
        responses,
        np.logical_and.reduceat(is_repeated, offsets[:-1]),
        fingerprints[counts > 1],
    )


def _find_repeated_starts(
    hashes: np.ndarray, length: int, responses: pa.Table
) -> np.ndarray:
    """Return the start indices of candidate windows that repeat in this block or another one."""
    if not responses.num_rows:
        return np.empty(0, np.int64)
    candidate_mask, *flag_payloads = as_bytes(responses.sort_by("bucket")["payload"])
    starts = np.flatnonzero(np.frombuffer(candidate_mask, bool))
    _, inverse, counts = np.unique(
        window_hashes(hashes, length)[starts], return_inverse=True, return_counts=True
    )
    in_other_block = np.frombuffer(b"".join(flag_payloads), bool)
    return starts[(in_other_block | (counts > 1))[inverse]]


def _remove_spans(
    texts: list[bytes | None], words: Words, spans: Spans
) -> list[bytes | None]:
    """Return the texts with each span and its trailing whitespace removed."""
    text_offsets = words.text_starts[spans.texts]
    next_word_starts = np.append(words.starts, len(words.data))[spans.ends]
    boundaries_by_text: dict[int, list[int]] = {}
    for text_index, start, end in zip(
        spans.texts.tolist(),
        words.starts[spans.starts] - text_offsets,
        next_word_starts - text_offsets,
    ):
        boundaries_by_text.setdefault(text_index, [0]).extend((start, end))
    cleaned_texts = list(texts)
    for text_index, boundaries in boundaries_by_text.items():
        retained_ranges = zip(boundaries[0::2], [*boundaries[1::2], None])
        cleaned_texts[text_index] = b"".join(
            texts[text_index][start:end] for start, end in retained_ranges
        )
    return cleaned_texts


def _indices_to_mask(places: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[places] = True
    return mask
