"""A document quality classifier, co-trained on a content view and a page view.

For each defect type, one classifier per view is trained on the labelled documents. In every round,
both score all other documents, and each is refitted with all high-confidence pseudo-labels from the
*other* view. A holdout set of labelled documents calibrates the two classifiers and determines
their weights in the final score. The holdout set is then added to the training data, so that rare
words that appear only there are learned too.

Each cluster of exact or near duplicates counts once, so its ordinary words do not look predictive.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tabulark.functions.columns import column
from tabulark.llm.batches import flat_values, to_list_array, with_computed_columns
from tabulark.llm.near_duplicates import find_duplicate_candidates
from tabulark.llm.quality_fit import FITTED, HELD, TAUGHT, UNUSED, ViewFit, fit_views
from tabulark.llm.quality_views import (
    TOKEN_BITS,
    VIEW_TYPE,
    VIEWS,
    Features,
    ViewClassifier,
    extract_views,
    logistic_regression,
)
from tabulark.llm.samples import uniform_sample
from tabulark.llm.sparse_logistic import sigmoid
from tabulark.storage import materialize, materialize_bucketed, drop_scratch_tables

# One in this many labelled documents of each class is held out for calibration.
_HOLDOUT_MODULUS = 3
# Rows whose ``place`` IDs differ only in this many low bits belong to the same block.
_BLOCK_BITS = 12


class DefectDetector(NamedTuple):
    """The calibrated classifiers for one defect, and their weights in the combined log-odds.

    Attributes:
        pseudo_labels: Number of pseudo-labels each view received from the other in the last round.
    """

    classifiers: list[ViewClassifier]
    view_weights: np.ndarray
    intercept: float
    pseudo_labels: list[int]

    def probability(self, views: Sequence[Features]) -> np.ndarray:
        log_odds = [
            classifier.log_odds(view)
            for classifier, view in zip(self.classifiers, views)
        ]
        weighted = np.column_stack(log_odds) * self.view_weights
        return sigmoid(weighted.sum(axis=1) + self.intercept)


class QualityModel(NamedTuple):
    """A detector per defect (``None`` if it had too few labels) and the metadata columns used."""

    detectors: dict[str, DefectDetector | None]
    metadata: Sequence[str]


def train_quality_model(
    documents: DataFrame,
    faults: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    metadata: Sequence[str] = ("source", "lang"),
    rounds: int = 2,
    confidence: float = 0.98,
    max_labelled: int = 15_000,
    seed: int = 0,
) -> QualityModel:
    """Co-train a detector for each defect type.

    Null labels are treated as unknown, and a key with several labels has a defect if any is true.
    Training a detector requires at least three positive and three negative documents after
    deduplication. Duplicates with conflicting labels count once per label.

    Args:
        faults: Keys of the labelled documents, with a boolean column per defect type.
        metadata: Categorical columns of the page view. Null is treated as its own category.
        confidence: Minimum calibrated probability for a view to pass a pseudo-label to the other.
        max_labelled: Maximum number of labelled documents to train on.
    """
    defect_names = [name for name in faults.columns if name != key]
    identity = xxhash64(*map(column, [key, text, *metadata]))
    inputs = documents.select(
        column(key).alias("key"),
        identity.alias("identity"),
        column(text).alias("text"),
        _metadata_tokens(metadata).alias("metadata"),
    )
    duplicates = find_duplicate_candidates(inputs, key="identity")
    features = _materialize_views(inputs)
    labelled_sample = broadcast(
        _sample_labelled_documents(
            features, duplicates, faults, key, defect_names, max_labelled, seed
        )
    )
    labelled = materialize(
        features.join(labelled_sample, "place").select("identity", *VIEWS, "roles")
    )
    exclusions = materialize(
        _pseudo_label_exclusions(features, duplicates, labelled_sample)
    )
    unlabelled = (
        features.join(exclusions.hint("shuffle_hash"), "block", "left")
        .filter(isnull("places") | ~array_contains("places", col("place")))
        .select("identity", *VIEWS)
    )
    corpus = labelled.unionByName(unlabelled, allowMissingColumns=True)

    detectors = _calibrate_detectors(fit_views(labelled))
    for _ in range(rounds if detectors else 0):
        teacher = partial(
            _assign_pseudo_labels, detectors, len(defect_names), confidence
        )
        detectors = _calibrate_detectors(fit_views(corpus, teacher))
    drop_scratch_tables(duplicates, features, labelled, exclusions)
    pa.default_memory_pool().release_unused()
    return QualityModel(
        {name: detectors.get(defect) for defect, name in enumerate(defect_names)},
        metadata,
    )


def with_quality_scores(
    documents: DataFrame,
    model: QualityModel,
    *,
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Score every document, treating null text as empty.

    Every row, including duplicates, is scored on its full text. Existing columns with the same
    names as the output columns are overwritten.

    Returns:
        The documents with ``<defect>_probability`` for each defect (0 if it has no detector),
        ``quality_score`` (the probability of having no defects) and ``accepted`` (whether the score
        is at least ``threshold``).
    """

    def score(texts: pa.Array, metadata_tokens: pa.Array) -> list:
        views = [Features.of(view) for view in extract_views(texts, metadata_tokens)]
        probabilities = np.zeros((len(model.detectors), len(texts)))
        for defect, detector in enumerate(model.detectors.values()):
            if detector is not None:
                probabilities[defect] = detector.probability(views)
        quality_scores = (1 - probabilities).prod(axis=0)
        return [*probabilities, quality_scores, quality_scores >= threshold]

    schema = "".join(f"`{defect}_probability` double, " for defect in model.detectors)
    schema += "quality_score double, accepted boolean"
    inputs = [column(text), _metadata_tokens(model.metadata)]
    return with_computed_columns(documents, inputs, score, schema)


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the documents accepted by ``with_quality_scores``, with their original columns."""
    rows = documents.select(
        struct("*").alias("_row"), *map(column, [text, *model.metadata])
    )
    scored = with_quality_scores(rows, model, text=text, threshold=threshold)
    return scored.filter("accepted").select("_row.*")


def _metadata_tokens(metadata: Sequence[str]) -> Column:
    hashes = (xxhash64(lit(name), column(name)) for name in metadata)
    return array(*(pmod(value, 2**TOKEN_BITS) for value in hashes)).cast("array<int>")


def _materialize_views(inputs: DataFrame) -> DataFrame:
    """Store both views with a unique ``place``, bucketed by ``block`` to avoid join shuffles."""
    schema = ", ".join(f"{view} {VIEW_TYPE}" for view in VIEWS)
    features = with_computed_columns(
        inputs, [col("text"), col("metadata")], extract_views, schema
    )
    indexed = features.drop("text", "metadata").withColumn(
        "place", monotonically_increasing_id()
    )
    blocks = indexed.withColumn("block", shiftright("place", _BLOCK_BITS))
    return materialize_bucketed(blocks, "block", inputs.rdd.getNumPartitions())


def _pseudo_label_exclusions(
    features: DataFrame, duplicates: DataFrame, labelled_sample: DataFrame
) -> DataFrame:
    """Return each block's ``places`` excluded from pseudo-labelling as labelled or duplicate."""
    members = features.select("identity", "place").join(duplicates, "identity")
    representatives = members.groupBy("cluster").agg(
        min_by("place", "identity").alias("place")
    )
    redundant = members.join(
        representatives.join(labelled_sample, "cluster", "left_anti"),
        "place",
        "left_anti",
    )
    excluded_ids = redundant.select("place").union(labelled_sample.select("place"))
    block = shiftright("place", _BLOCK_BITS).alias("block")
    return excluded_ids.groupBy(block).agg(collect_set("place").alias("places"))


def _sample_labelled_documents(
    features: DataFrame,
    duplicates: DataFrame,
    faults: DataFrame,
    key: str,
    defect_names: list[str],
    limit: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``limit`` documents with their ``place``, ``cluster`` and training ``roles``.

    The sample is uniform over clusters, so the calibrated probabilities apply to distinct texts.
    """
    label_exprs = (
        coalesce(F.max(column(name).cast("int")), lit(-1)) for name in defect_names
    )
    labels = faults.groupBy(column(key).alias("key")).agg(
        array(*label_exprs).alias("labels")
    )
    matched = (
        features.drop(*VIEWS).join(labels, "key").join(duplicates, "identity", "left")
    )
    rows = materialize(
        matched.filter(array_max("labels") >= 0)
        .groupBy(coalesce("cluster", "identity").alias("cluster"), "labels")
        .agg(
            F.min("identity").alias("identity"),
            min_by("place", "identity").alias("place"),
        )
    )
    sample = uniform_sample(rows, ["identity"], limit, seed).sort_by("identity")
    drop_scratch_tables(rows)

    label_matrix = flat_values(sample["labels"])[0].reshape(
        len(sample), len(defect_names)
    )
    roles = np.full(label_matrix.shape, UNUSED, np.int32)
    clusters = np.asarray(sample["cluster"])
    for defect in range(len(defect_names)):
        class_rows = [
            np.flatnonzero(label_matrix[:, defect] == label) for label in (0, 1)
        ]
        deduplicated = [
            rows[np.unique(clusters[rows], return_index=True)[1]] for rows in class_rows
        ]
        if min(map(len, deduplicated)) >= _HOLDOUT_MODULUS:
            for label, rows in enumerate(map(np.sort, deduplicated)):
                roles[rows, defect] = FITTED + label
                roles[rows[::_HOLDOUT_MODULUS], defect] = HELD + label
    role_lists = to_list_array(
        roles.repeat(len(VIEWS)), np.full(len(sample), len(defect_names) * len(VIEWS))
    )
    labelled_sample = sample.select(["place", "cluster"]).append_column(
        "roles", role_lists
    )
    return features.sparkSession.createDataFrame(labelled_sample)


def _assign_pseudo_labels(
    detectors: dict[int, DefectDetector],
    faults: int,
    confidence: float,
    views: list[Features],
) -> np.ndarray:
    """Return roles per document, defect and view: pseudo-labelled if the other view is confident."""
    roles = np.full((len(views[0].measures), faults, len(VIEWS)), UNUSED, np.int32)
    for (defect, detector), view in product(detectors.items(), range(len(VIEWS))):
        probability = sigmoid(detector.classifiers[view].log_odds(views[view]))
        roles[1 - probability >= confidence, defect, 1 - view] = TAUGHT
        roles[probability >= confidence, defect, 1 - view] = TAUGHT + 1
    return roles.reshape(len(roles), -1)


def _calibrate_detectors(fits: dict[int, list[ViewFit]]) -> dict[int, DefectDetector]:
    """Calibrate and combine each defect's view classifiers on its holdout set."""
    detectors = {}
    for defect, views in fits.items():
        classifiers, holdout_log_odds = [], []
        for view in views:
            [slope], shift = _fit_platt_scaling(
                view.held_scores[:, None], view.held_labels
            )
            holdout_log_odds.append(slope * view.held_scores + shift)
            classifiers.append(view.classifier.rescaled(slope, shift))
        weights, intercept = _fit_platt_scaling(
            np.column_stack(holdout_log_odds), views[0].held_labels
        )
        pseudo_label_counts = [view.pseudo_labels for view in views]
        detectors[defect] = DefectDetector(
            classifiers, weights, intercept, pseudo_label_counts
        )
    return detectors


def _fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit Platt scaling, with smoothed targets to avoid overconfidence on small samples."""
    smoothing = 1 / (np.bincount(labels)[labels] + 2)
    return logistic_regression(
        scores, np.abs(labels - smoothing), np.ones(len(labels)), penalty=0.1
    )
