"""Train, apply and save binary classifiers. The ``label`` column must be 0 or 1."""

from __future__ import annotations

import logging
import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, unwrap_udt

from tabulark.filesystem import PathLike, escape
from tabulark.functions.columns import column
from tabulark.functions.numbers import to_indicator
from tabulark.ml.encoding import weighted_sum
from tabulark.session import get_cache_capacity_bytes
from tabulark.sources.tables import get_latest_version_path, publish_version
from tabulark.storage import coalesce_small_partitions

log = logging.getLogger(__name__)

WEIGHT_COLUMN = "weight"
MAX_PARALLEL_FITS = 8

# Each fit caches its training data, so all threads, even nested ones, share one concurrency limit.
_fit_slots = threading.BoundedSemaphore(MAX_PARALLEL_FITS)
_slot_acquisition_lock = threading.Lock()

# Estimated Spark ML cache size of a row with a few features, plus headroom for processing.
_CACHED_BYTES_PER_ROW = 400

# Declaring both classes lets trees skip a counting pass and works even if one class has no rows.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def collapse_equal_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``, using each group's row count as its sample weight.

    This preserves a linear model's loss. With low-cardinality columns, each optimiser pass then
    scans a table whose size stays bounded as the input grows.
    """
    return df.groupBy(*columns).agg(F.count("*").cast("double").alias(WEIGHT_COLUMN))


def encode(encoder_model: Transformer, df: DataFrame) -> DataFrame:
    """Apply the encoder and select ``features``, plus the label and weight columns if present."""
    passthrough_cols = [name for name in ("label", WEIGHT_COLUMN) if name in df.columns]
    return encoder_model.transform(df).select("features", *passthrough_cols)


def fit_encoded(
    classifier: Estimator, encoded: DataFrame, count: int = 1
) -> Transformer:
    """Fit a classifier on non-empty encoded data, blocking until there is memory to cache it.

    Args:
        count: Number of rows, if known.
    """
    # Request only probabilities so the model skips the intermediate raw prediction column.
    params = {classifier.rawPredictionCol: "", classifier.predictionCol: ""}
    if WEIGHT_COLUMN in encoded.columns:
        params[classifier.weightCol] = WEIGHT_COLUMN
    if classifier.hasParam("maxBins"):
        # Trees need one bin per category of the highest-cardinality feature.
        nominal_attrs = (
            encoded.schema["features"].metadata["ml_attr"]["attrs"].get("nominal", [])
        )
        cardinalities = [feature["num_vals"] for feature in nominal_attrs]
        params[classifier.maxBins] = max([classifier.getMaxBins(), *cardinalities])
        encoded = encoded.withMetadata("label", _BINARY_LABEL_METADATA)
    with _reserve_fit_slots(encoded.sparkSession, count):
        return classifier.fit(encoded, params)


def fit_classifier(
    df: DataFrame, encoder: Estimator | None, classifier: Estimator
) -> PipelineModel:
    """Fit the encoder, then the classifier. Pass no encoder if ``df`` already has ``features``."""
    row_count = df.count()
    if row_count == 0:
        log.warning("There are no training rows; every row will get probability 0.5")
        return PipelineModel([])
    coalesced_df = coalesce_small_partitions(df, row_count)
    if encoder is None:
        return PipelineModel([fit_encoded(classifier, coalesced_df, row_count)])
    encoder_model = encoder.fit(df)
    return PipelineModel(
        [
            encoder_model,
            fit_encoded(classifier, encode(encoder_model, coalesced_df), row_count),
        ]
    )


def score(model: Transformer, df: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` and a ``prediction`` that is 1 when it exceeds 0.5."""
    scored_df = model.transform(df)
    is_trained = "probability" in scored_df.columns
    return _with_scores(
        df,
        scored_df,
        _positive_class_probability("probability") if is_trained else lit(0.5),
    )


def score_logistic(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score a ``FeatureEncoder`` and logistic regression pipeline using column expressions.

    Equivalent to ``score``, but avoids per-row vectors, which dominate the cost on large tables.
    """
    if not model.stages:
        return score(model, df)
    encoder_model, linear_model = model.stages
    encoded_df = encoder_model.transform(df)
    margin = weighted_sum(
        encoder_model, encoded_df, linear_model.coefficients.toArray().tolist()
    )
    return _with_scores(
        df, encoded_df, 1 / (1 + exp(-(margin + linear_model.intercept)))
    )


def score_with_models(
    models: Sequence[Transformer], encoded: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Apply all models in one pass; return the data and each model's positive-class probability."""
    scored_df = encoded
    probability_cols = [f"_probability_{i}" for i in range(len(models))]
    for model, name in zip(models, probability_cols):
        scored_df = model.transform(scored_df).withColumnRenamed("probability", name)
    return scored_df, list(map(_positive_class_probability, probability_cols))


def save_model(spark: SparkSession, model: PipelineModel, root: PathLike) -> None:
    """Save a model and its encoders, replacing the previous version at ``root``."""
    publish_version(spark, root, model.write().session(spark).save)


def load_model(spark: SparkSession, root: PathLike) -> PipelineModel:
    """Load the latest model version from ``root``."""
    return (
        PipelineModel.read()
        .session(spark)
        .load(escape(get_latest_version_path(spark, root)))
    )


@contextmanager
def _reserve_fit_slots(spark: SparkSession, count: int) -> Iterator[None]:
    """Reserve fit slots in proportion to the executor memory needed to cache ``count`` rows.

    Concurrent fits that spill each other's data to disk are far slower than sequential fits.
    """
    memory_fraction = (
        count * _CACHED_BYTES_PER_ROW / max(get_cache_capacity_bytes(spark), 1)
    )
    with ExitStack() as stack:
        # Serialize acquisition: two fits holding partial reservations could deadlock.
        with _slot_acquisition_lock:
            for _ in range(math.ceil(min(memory_fraction, 1) * MAX_PARALLEL_FITS)):
                stack.enter_context(_fit_slots)
        yield


def _with_scores(
    df: DataFrame, transformed_df: DataFrame, probability: Column
) -> DataFrame:
    scored_df = transformed_df.select(
        *map(column, df.columns), probability.alias("probability")
    )
    return scored_df.withColumn("prediction", to_indicator(col("probability") > 0.5))


def _positive_class_probability(probabilities: str) -> Column:
    return unwrap_udt(probabilities)["values"][1]
