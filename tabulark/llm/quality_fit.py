"""Train a classifier for each fault and view on labelled and pseudo-labelled documents.

Token counts and the gradients of pseudo-labelled documents are aggregated in Spark. Only labelled
documents are collected to the driver, and only with their significant tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when, zeroifnull

from tabulark.llm.batches import flat_values, to_list_array, with_computed_columns
from tabulark.llm.quality_views import (
    VIEWS,
    FeatureBasis,
    Features,
    ViewClassifier,
    token_evidence,
)
from tabulark.llm.sparse_logistic import TrainingExamples, fit, fit_with_remote_rows
from tabulark.storage import coalesce_small_partitions, materialize, drop_scratch_tables

# A document's role for one classifier: training, holdout, pseudo-labelled or unused.
# Its label (0 or 1) is added to the first three codes.
FITTED, HELD, TAUGHT, UNUSED = 0, 2, 4, 6

# Caps a class's total pseudo-label weight at this fraction of its true-label weight.
_PSEUDO_LABEL_SHARE = 0.5
# Sentinel token counted once per document, which gives the total row counts.
_ALL_ROWS_TOKEN = -1

# Maps both views of a batch of documents to their roles, with one column per fault and view.
PseudoLabeller = Callable[[list[Features]], np.ndarray]


class ViewFit(NamedTuple):
    """A fitted classifier, plus holdout scores from a model trained without the holdout set."""

    classifier: ViewClassifier
    held_scores: np.ndarray
    held_labels: np.ndarray
    pseudo_labels: int


class _RegressionProblem(NamedTuple):
    """One regression's column in the role matrix, per-role sample weights and feature basis."""

    learner: int
    weights: np.ndarray
    basis: FeatureBasis

    def examples(self, views: list[Features], roles: np.ndarray) -> TrainingExamples:
        learner_roles = roles[:, self.learner]
        return self.basis.examples(
            views[self.learner % len(VIEWS)],
            learner_roles % 2,
            self.weights[learner_roles],
        )


def fit_views(
    corpus: DataFrame, pseudo_labeller: PseudoLabeller | None = None
) -> dict[int, list[ViewFit]]:
    """Fit both view classifiers for each fault that has labels.

    Args:
        corpus: Documents with ``identity``, both views and ``roles``. The ``roles`` array has one
            entry per fault and view, or is null if ``pseudo_labeller`` should assign the roles.
    """
    counts_df = materialize(_token_counts(corpus, pseudo_labeller))
    total_rows = counts_df.filter(col("token") == _ALL_ROWS_TOKEN).collect()
    totals = {row.learner: np.array(row.counts) for row in total_rows}
    significant_counts = _filter_significant_counts(counts_df, totals)
    drop_scratch_tables(counts_df)
    if not totals:
        return {}

    training_df = materialize(
        _select_training_rows(
            corpus, pseudo_labeller, np.unique(significant_counts["token"])
        )
    )
    labelled = training_df.filter("labelled").toArrow().sort_by("identity")
    views, roles = _views_and_roles(labelled)
    problems = {}
    for learner, is_final in product(totals, (False, True)):
        weights = _role_weights(totals[learner], is_final)
        learner_result = significant_counts.filter(
            np.asarray(significant_counts["learner"]) == learner
        )
        selected, log_ratios = _token_evidence_from_counts(
            learner_result["counts"], totals[learner], weights
        )
        measures = views[learner % len(VIEWS)].measures[weights[roles[:, learner]] > 0]
        basis = FeatureBasis.of(
            np.asarray(learner_result["token"])[selected],
            log_ratios[selected],
            measures,
        )
        problems[learner, is_final] = _RegressionProblem(learner, weights, basis)

    pseudo_counts = {
        learner: int(total[TAUGHT:].sum()) for learner, total in totals.items()
    }
    pseudo_labelled_df = coalesce_small_partitions(
        training_df.filter("NOT labelled"), max(pseudo_counts.values())
    )
    local_examples = {
        key: problem.examples(views, roles) for key, problem in problems.items()
    }
    coefficients = {
        key: fit(examples)
        for key, examples in local_examples.items()
        if not pseudo_counts[key[0]]
    }
    coefficients |= fit_with_remote_rows(
        {
            key: examples
            for key, examples in local_examples.items()
            if key not in coefficients
        },
        lambda points: _aggregate_losses(pseudo_labelled_df, problems, points),
    )
    drop_scratch_tables(training_df)

    classifiers = {
        key: problems[key].basis.classifier(solution)
        for key, solution in coefficients.items()
    }
    fits = {}
    for learner in sorted(totals):
        fault, view = divmod(learner, len(VIEWS))
        is_holdout = np.isin(roles[:, learner], (HELD, HELD + 1))
        scores = classifiers[learner, False].log_odds(views[view])[is_holdout]
        learner_result = ViewFit(
            classifiers[learner, True],
            scores,
            roles[is_holdout, learner] % 2,
            pseudo_counts[learner],
        )
        fits.setdefault(fault, []).append(learner_result)
    return fits


def _views_and_roles(
    batch: pa.RecordBatch | pa.Table, pseudo_labeller: PseudoLabeller | None = None
) -> tuple[list[Features], np.ndarray]:
    views = [Features.of(batch[view]) for view in VIEWS]
    existing_roles, lengths = flat_values(batch["roles"])
    if pseudo_labeller is None:
        return views, existing_roles.reshape(len(batch), -1)
    roles = pseudo_labeller(views)
    roles[lengths > 0] = existing_roles.reshape(-1, roles.shape[1])
    return views, roles


def _token_counts(
    corpus: DataFrame, pseudo_labeller: PseudoLabeller | None
) -> DataFrame:
    """Count documents by role for each ``learner`` and ``token`` with multiple positive rows."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            views, roles = _views_and_roles(batch, pseudo_labeller)
            for learner, learner_roles in enumerate(roles.T):
                view = views[learner % len(VIEWS)]
                for role in np.unique(learner_roles[learner_roles != UNUSED]):
                    tokens = view.tokens[
                        np.repeat(learner_roles == role, np.diff(view.offsets))
                    ]
                    tokens, counts = np.unique(tokens, return_counts=True)
                    tokens = np.append(tokens, _ALL_ROWS_TOKEN)
                    counts = np.append(counts, (learner_roles == role).sum())
                    columns = np.array(
                        np.broadcast_arrays(learner, role, tokens, counts), np.int32
                    )
                    yield pa.record_batch(
                        list(columns), ["learner", "role", "token", "rows"]
                    )

    role_counts = (
        F.sum(when(col("role") == role, col("rows"))) for role in range(UNUSED)
    )
    positive_count = sum(col("counts")[role + 1] for role in (FITTED, HELD, TAUGHT))
    return (
        corpus.mapInArrow(count_tokens, "learner int, role int, token int, rows int")
        .groupBy("learner", "token")
        .agg(array(*map(zeroifnull, role_counts)).alias("counts"))
        .filter(positive_count > 1)
    )


def _role_weights(totals: np.ndarray, is_final: bool) -> np.ndarray:
    """Return the sample weight for each role. Holdout documents count only in the final fit."""
    train_counts, holdout_counts, pseudo_counts = totals.reshape(-1, 2)
    pseudo_weights = _PSEUDO_LABEL_SHARE * np.minimum(
        (train_counts + is_final * holdout_counts) / np.maximum(pseudo_counts, 1), 1
    )
    return np.array([1, 1, is_final, is_final, *pseudo_weights, 0])


def _token_evidence_from_counts(
    counts: pa.Array | pa.ChunkedArray, totals: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``token_evidence`` from per-role token counts."""

    def sum_by_class(role_counts: np.ndarray) -> np.ndarray:
        weighted = role_counts.reshape(-1, UNUSED) * weights[:UNUSED]
        return np.array([weighted[:, label::2].sum(axis=1) for label in (1, 0)])

    return token_evidence(sum_by_class(flat_values(counts)[0]), sum_by_class(totals))


def _filter_significant_counts(
    counts_df: DataFrame, totals: dict[int, np.ndarray]
) -> pa.Table:
    """Collect the counts of tokens that are significant with or without the holdout set."""

    def flag_significant(role_counts: pa.Array, learners: pa.Array) -> list:
        is_significant = np.zeros(len(learners), bool)
        for (learner, total), is_final in product(totals.items(), (False, True)):
            mask = np.asarray(learners) == learner
            is_significant[mask] |= _token_evidence_from_counts(
                role_counts.filter(mask), total, _role_weights(total, is_final)
            )[0]
        return [is_significant]

    tokens_df = counts_df.filter(col("token") != _ALL_ROWS_TOKEN)
    flagged_df = with_computed_columns(
        tokens_df, [col("counts"), col("learner")], flag_significant, "telling boolean"
    )
    return flagged_df.filter("telling").toArrow().sort_by("token")


def _select_training_rows(
    corpus: DataFrame, pseudo_labeller: PseudoLabeller | None, tokens: np.ndarray
) -> DataFrame:
    """Return documents used by any learner, with their ``roles`` and only the given tokens."""
    schema = corpus.select("identity", *VIEWS, "roles").schema.add(
        "labelled", "boolean"
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            views, roles = _views_and_roles(batch, pseudo_labeller)
            columns = [
                batch["identity"],
                *(view.restricted_to(tokens) for view in views),
                to_list_array(roles.ravel(), np.full(len(roles), roles.shape[1])),
                batch["roles"].is_valid(),
            ]
            yield pa.record_batch(columns, schema.names).filter(
                (roles != UNUSED).any(axis=1)
            )

    return corpus.mapInArrow(filter_batches, schema.toNullable())


def _aggregate_losses(df: DataFrame, problems: dict, points: dict) -> dict:
    """Sum each problem's ``TrainingExamples.loss`` at the given coefficients in a single pass."""
    active_problems = [(problems[key], point) for key, point in points.items()]

    def sum_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(1 + 2 * len(point)) for _, point in active_problems]
        for batch in filter(len, batches):
            views, roles = _views_and_roles(batch)
            for total, (problem, point) in zip(sums, active_problems):
                total += problem.examples(views, roles).loss(point)
        yield pa.record_batch({"problem": np.arange(len(sums)), "loss": sums})

    partial_losses = df.mapInArrow(
        sum_partition_losses, "problem bigint, loss array<double>"
    ).toArrow()
    losses = {}
    for index, key in enumerate(points):
        problem_losses = partial_losses["loss"].filter(
            np.asarray(partial_losses["problem"]) == index
        )
        losses[key] = (
            flat_values(problem_losses)[0].reshape(len(problem_losses), -1).sum(axis=0)
        )
    return losses
