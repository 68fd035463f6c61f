"""Encode numeric, categorical and text columns into a single ``features`` vector."""

from __future__ import annotations

import json
from collections.abc import Sequence
from enum import Enum
from itertools import islice

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    pmod,
    struct,
    transform,
    unwrap_udt,
    when,
)

from tabulark import filesystem
from tabulark.functions.columns import ColumnOrName, column
from tabulark.operators.frequencies import category_dictionary

WORD_BUCKETS = 200


class CategoryEncoding(Enum):
    """Encoding strategy for a column of n categories, indexed by descending frequency."""

    INDEX = "one slot with the number, for trees; an unseen value counts as the rarest"
    DUMMY = "n-1 slots; the rarest category and an unseen value are all zeros"
    ONE_HOT = "n slots; only an unseen value is all zeros"


class CategoryIndexer(Transformer, MLReadable, MLWritable):
    """Adds ``<col>_idx`` for each categorical column by joining a lookup table of any size.

    Args:
        dictionary: Lookup table from ``category_dictionary``. It is saved with the model.
        last_indexes: Maximum index of each column, which is also assigned to unseen values.
    """

    def __init__(self, dictionary: DataFrame, last_indexes: dict[str, int]) -> None:
        super().__init__()
        self.dictionary = dictionary
        self.last_indexes = last_indexes

    def write(self) -> MLWriter:
        return _IndexerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _IndexerReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for name, max_index in self.last_indexes.items():
            categories_df = self.dictionary.filter(col("column_name") == name)
            lookup_df = categories_df.select("category", "category_index").toDF(
                "_category", "_index"
            )
            joined_df = dataset.join(
                lookup_df, column(name).cast("string") == col("_category"), "left"
            )
            metadata = {"ml_attr": {"type": "nominal", "num_vals": max_index + 1}}
            index = coalesce("_index", lit(max_index)).cast("double")
            dataset = joined_df.select(
                *map(column, dataset.columns),
                index.alias(f"{name}_idx", metadata=metadata),
            )
        return dataset


class _IndexerWriter(MLWriter):
    def __init__(self, indexer: CategoryIndexer) -> None:
        super().__init__()
        self._indexer = indexer

    def saveImpl(self, path: str) -> None:
        extra_metadata = {"last_indexes": self._indexer.last_indexes}
        DefaultParamsWriter.saveMetadata(
            self._indexer, path, self.sparkSession, extra_metadata
        )
        self._indexer.dictionary.write.parquet(filesystem.join(path, "dictionary"))


class _IndexerReader(MLReader):
    def load(self, path: str) -> CategoryIndexer:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        dictionary = self.sparkSession.read.parquet(filesystem.join(path, "dictionary"))
        return CategoryIndexer(dictionary, metadata["last_indexes"])


class FeatureEncoder(Estimator):
    """Learns a dataset's categories and produces a model that encodes new rows consistently.

    The model adds ``<col>_idx`` for each categorical column, plus ``<col>_dummy`` unless using
    ``INDEX`` encoding. Columns with no vector slots add neither. Unseen values are supported.

    Args:
        inputs: Input columns, in feature vector order.
        categorical: Categorical columns among ``inputs``. Their cardinality is unrestricted.
    """

    def __init__(
        self,
        inputs: Sequence[str],
        categorical: Sequence[str],
        categories: CategoryEncoding,
    ) -> None:
        super().__init__()
        self.inputs = list(inputs)
        self.categorical = list(categorical)
        self.categories = categories

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        dictionary, cardinalities = category_dictionary(dataset, self.categorical)
        index_offset = 0 if self.categories is CategoryEncoding.ONE_HOT else 1
        last_indexes = {
            name: n - index_offset
            for name, n in cardinalities.items()
            if n > index_offset
        }
        suffix = "idx" if self.categories is CategoryEncoding.INDEX else "dummy"
        feature_cols = [
            f"{name}_{suffix}" if name in last_indexes else name
            for name in self.inputs
            if name in last_indexes or name not in self.categorical
        ]
        stages = [CategoryIndexer(dictionary, last_indexes)]
        if last_indexes and self.categories is not CategoryEncoding.INDEX:
            index_cols, dummy_cols = (
                [f"{name}_{kind}" for name in last_indexes] for kind in ("idx", "dummy")
            )
            stages.append(OneHotEncoder(inputCols=index_cols, outputCols=dummy_cols))
        if feature_cols:
            stages.append(VectorAssembler(inputCols=feature_cols, outputCol="features"))
        return Pipeline(stages=stages).fit(dataset)


def build_word_hasher(text_col: str, num_buckets: int = WORD_BUCKETS) -> PipelineModel:
    """Build a model that computes hashed term frequencies for space-separated text.

    It adds ``word_ids``, a 64-bit hash of each word in order, and the counts as ``features``.
    No fitting is required, so the vocabulary size is unbounded.
    """
    word_ids_expr = f"transform(split(`{text_col}`, ' '), word -> xxhash64(word))"
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {word_ids_expr} AS word_ids FROM __THIS__"
            ),
            HashingTF(
                numFeatures=num_buckets, inputCol="word_ids", outputCol="features"
            ),
        ]
    )


def word_buckets(num_buckets: int = WORD_BUCKETS) -> Column:
    """Return the hash bucket that ``build_word_hasher`` assigns to each word, in word order.

    Uses word ids because ``HashingTF`` and SQL's ``hash`` agree on numbers but not on strings.
    """
    return transform(
        "word_ids", lambda word_id: pmod(F.hash(word_id), lit(num_buckets))
    )


def index_and_dummy(encoded_df: DataFrame, name: str) -> tuple[Column, Column]:
    """Return a ``DUMMY``-encoded column's index and (possibly empty) dummy array as integers."""
    index_col = f"{name}_idx"
    dummy_col = f"{name}_dummy"
    width = vector_size(encoded_df, dummy_col) if dummy_col in encoded_df.columns else 0
    category_index = col(index_col).cast("int") if width else lit(0)
    # Slicing one constant array is much cheaper than building a vector for each row.
    zeros = array_repeat(lit(0), width)
    dummy_values = F.slice(
        concat(zeros, lit([1]), zeros), width + 1 - category_index, width
    )
    return category_index.alias(index_col), dummy_values.alias(dummy_col)


def weighted_sum(
    encoder_model: PipelineModel, encoded_df: DataFrame, weights: Sequence[float]
) -> Column:
    """Compute a ``FeatureEncoder`` vector's dot product with ``weights`` without assembling it."""
    total, weights_iter = lit(0.0), iter(weights)
    for name in encoder_model.stages[-1].getInputCols():
        if isinstance(encoded_df.schema[name].dataType, VectorUDT):
            category_weights = [
                *islice(weights_iter, vector_size(encoded_df, name)),
                0.0,
            ]
            weight_lookup = from_json(
                lit(json.dumps(category_weights)), "array<double>"
            )
            total += weight_lookup[
                col(f"{name.removesuffix('_dummy')}_idx").cast("int")
            ]
        else:
            total += column(name) * next(weights_iter)
    return total


def nonzero_slots(vector: ColumnOrName) -> Column:
    """Return a vector's non-zero entries as a struct of ``slots`` and ``slot_values`` arrays."""
    vector_struct = unwrap_udt(column(vector))
    indices = vector_struct["indices"]
    values = vector_struct["values"]
    all_indices = coalesce(indices, transform(values, lambda _, i: i))
    is_sparse_without_zeros = indices.isNotNull() & ~array_contains(values, 0.0)
    return struct(
        when(is_sparse_without_zeros, indices)
        .otherwise(F.filter(all_indices, lambda _, i: values[i] != 0))
        .alias("slots"),
        array_remove(values, 0.0).alias("slot_values"),
    )


def vector_size(df: DataFrame, name: str = "features") -> int:
    """Return the vector size of an encoded column from its schema metadata."""
    return df.schema[name].metadata["ml_attr"]["num_attrs"]
