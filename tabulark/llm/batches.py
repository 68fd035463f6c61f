"""Running NumPy code on the texts of a DataFrame, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**21

# Charged for every row, so that a chunk of empty texts is bounded too.
ROW_BYTES = 64


def with_computed_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    outputs: str,
    *,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` makes of ``inputs``. Other columns stay in the JVM.

    Args:
        inputs: The arguments of ``compute``. The first is a text or an array, and sizes the chunks.
        compute: Takes one Arrow array for each input and returns the values of each output.
        outputs: The names and types of the new columns.
        chunk_bytes: The most that one call receives, unless a single row is larger.
    """
    schema = StructType.fromDDL(outputs)
    fields = list(to_arrow_schema(schema))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch.field(0), chunk_bytes):
                results = zip(compute(*batch[chunk].flatten()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Marked like this, the function is not run a second time for a filter on its result.
    function = arrow_udf(evaluate, schema).asNondeterministic()
    arguments = struct(
        *(value.alias(f"_{place}") for place, value in enumerate(inputs))
    )
    result = unique_column_name(rows, "_result")
    return (
        rows.withColumn(result, function(arguments))
        .withColumns({name: col(result)[name] for name in schema.names})
        .drop(result)
    )


def iter_chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut texts or lists of numbers into runs of whole rows of at most ``limit`` bytes, or one."""
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) * (8 if is_list else 1)
    bounds = lengths_to_offsets(sizes + ROW_BYTES)
    start = 0
    while start < len(values):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that no column of ``rows`` has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of each text; none for a null."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def flat_values(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists end to end, and the length of each list."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), np.asarray(lengths, np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """The reverse of ``flat_values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of an array of bytes between consecutive offsets, without a copy."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
