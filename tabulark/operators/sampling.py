"""Deterministic samples, splits and folds that depend only on a row's key and the seed.

``DataFrame.sample`` and ``randomSplit`` depend on row position, so their results change with the
file layout and can change on task retry. Hashing a key is reproducible and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tabulark.functions.columns import column

TRAIN = "train"
TEST = "test"


def uniform_by_key(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts give independent values."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), *map(column, keys))
    return shiftrightunsigned(key_hash, 11) / float(2**53)


def sample_by_key(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample each key with probability ``fraction``. A larger fraction returns a superset."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return df.filter(uniform_by_key(keys, seed, "sample") < fraction)


def with_split(
    df: DataFrame, keys: Sequence[str], weights: Mapping[str, float], seed: int
) -> DataFrame:
    """Add ``split``: one of the names in ``weights``, assigned in proportion to its weight."""
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"weights must be non-negative with a positive sum, not {weights}"
        )
    random_value = uniform_by_key(keys, seed, "split")
    *leading_splits, last_split = weights
    cases = [
        when(random_value < cumulative_weight / total_weight, name)
        for name, cumulative_weight in zip(leading_splits, accumulate(weights.values()))
    ]
    return df.withColumn("split", coalesce(*cases, lit(last_split)))


def with_holdout(
    df: DataFrame, keys: Sequence[str], train_share: float, seed: int
) -> DataFrame:
    """Add ``split``: ``train`` with probability ``train_share``, otherwise ``test``."""
    return with_split(df, keys, {TRAIN: train_share, TEST: 1 - train_share}, seed)


def with_folds(
    df: DataFrame, keys: Sequence[str], n_folds: int, seed: int
) -> DataFrame:
    """Add ``fold``: uniform over 0 to ``n_folds - 1`` for training rows, otherwise null."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")
    fold = floor(uniform_by_key(keys, seed, "fold") * n_folds).cast("int")
    return df.withColumn("fold", when(col("split") == TRAIN, fold))


def get_train_split(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("split") == TRAIN)


def get_test_split(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(col("split") == TEST)
