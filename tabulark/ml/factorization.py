"""Matrix factorisation of ratings (``user_id``, ``item_id``, ``rating``) with 64-bit ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabulark import filesystem
from tabulark.filesystem import PathLike
from tabulark.functions.numbers import dot_product
from tabulark.ml.least_squares import RATINGS_PER_BLOCK, run_als
from tabulark.operators.dense_products import top_k_dense_products
from tabulark.operators.joins import multiway_lookup_join
from tabulark.sources.tables import read_table, write_tables

_FACTOR_TABLES = ("user_factors", "item_factors")


@dataclass(frozen=True)
class FactorizationModel:
    """Fitted user and item factor tables, each with ``id``, ``n_ratings`` and ``vector``."""

    users: DataFrame
    items: DataFrame

    def save(self, path: PathLike | None) -> FactorizationModel:
        """Write the ``user_factors`` and ``item_factors`` tables and return the saved model."""
        return FactorizationModel(
            *write_tables(path, **dict(zip(_FACTOR_TABLES, (self.users, self.items))))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> FactorizationModel:
        """Load the latest model saved under ``path``."""
        return cls(
            *(read_table(spark, filesystem.join(path, name)) for name in _FACTOR_TABLES)
        )

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Join ``user_factors`` and ``item_factors`` onto ``pairs``, with nulls for unseen ids."""
        factors_by_key = {
            f"{entity}_id": df.select("id", "vector").toDF(
                f"{entity}_id", f"{entity}_factors"
            )
            for entity, df in (("user", self.users), ("item", self.items))
        }
        return multiway_lookup_join(pairs, factors_by_key)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped ``prediction``, which is null if the user or item is unknown."""
        prediction = dot_product("user_factors", "item_factors").alias("prediction")
        return self.attach(pairs).select(*pairs.columns, prediction)

    def recommend(self, rated: DataFrame, k: int) -> DataFrame:
        """Return each user's top ``k`` items not in ``rated``, with ``item_rank`` and ``score``."""
        excluded_df = rated.select("user_id", "item_id").toDF("id", "other")
        top_k_df = top_k_dense_products(self.users, self.items, excluded_df, k)
        return top_k_df.select("id", "rank", "other", "dot").toDF(
            "user_id", "item_rank", "item_id", "score"
        )


def factorize(
    ratings: DataFrame,
    *,
    seed: int,
    rank: int = 10,
    iterations: int = 10,
    regularization: float = 0.01,
    ratings_per_block: int = RATINGS_PER_BLOCK,
) -> FactorizationModel:
    """Fit explicit ratings by alternating least squares, scaling regularization by rating count.

    Spark's built-in ALS requires 32-bit ids and holds all ratings for an id in a single task.
    The ``least_squares`` solver has neither limitation.
    """
    return FactorizationModel(
        *run_als(ratings, rank, iterations, regularization, seed, ratings_per_block)
    )
