"""Tests for the quality classifier. All spam and toxic terms are synthetic."""

import numpy as np
import pytest

from tabulark.llm.quality import (
    train_quality_model,
    with_quality_scores,
    drop_low_quality,
)
from tabulark.llm.quality_views import logistic_regression
from tabulark.llm.sparse_logistic import TrainingExamples, fit, fit_with_remote_rows
from tabulark.sources.literal import from_rows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string, lang string"


def page(doc_id, word, source):
    return doc_id, f"{generate_text(doc_id, 20, vocabulary=50)} {word}", source, None


@pytest.fixture(scope="module")
def corpus(spark):
    """Labelled spam contains "casino"; unlabelled "winner" spam is identifiable only by source."""
    variants = [
        ("casino", "farm"),
        ("garden", "press"),
        ("winner", "farm"),
        ("violin", "press"),
    ]
    rows = [
        page(doc_id, *variants[doc_id % 2 + 2 * (doc_id >= 600)])
        for doc_id in range(1200)
    ]
    labels = [(doc_id, doc_id % 2 == 0, None) for doc_id in range(600)] + [
        (None, True, True)
    ]
    labels_df = from_rows(spark, labels, "doc_id bigint, spam boolean, unknown boolean")
    return from_rows(spark, rows, SCHEMA), labels_df


@pytest.fixture(scope="module")
def model(corpus):
    documents_df, labels_df = corpus
    return train_quality_model(
        with_conflicting_columns(documents_df, "content", "page", "labels"), labels_df
    )


def predict_spam_probabilities(spark, model):
    pages = [page(-1, "winner", "elsewhere"), page(-1, "violin", "elsewhere")]
    scored_rows = with_quality_scores(from_rows(spark, pages, SCHEMA), model).collect()
    return [row.spam_probability for row in scored_rows]


def test_co_training_learns_spam_terms_from_unlabelled_documents(spark, corpus, model):
    spam_score, ham_score = predict_spam_probabilities(
        spark, train_quality_model(*corpus, rounds=0)
    )
    assert spam_score == pytest.approx(ham_score, abs=0.05)
    spam_score, ham_score = predict_spam_probabilities(spark, model)
    assert spam_score > 5 * ham_score
    assert min(model.detectors["spam"].pseudo_labels) > 0


def test_all_confident_predictions_become_pseudo_labels(spark, corpus):
    documents_df, labels_df = corpus
    variants = [("casino", "farm"), ("garden", "press")]
    unlabelled_df = from_rows(
        spark,
        [page(doc_id, *variants[doc_id % 2]) for doc_id in range(2000, 8000)],
        SCHEMA,
    )
    model = train_quality_model(
        documents_df.filter("doc_id < 600").union(unlabelled_df), labels_df, rounds=1
    )
    assert model.detectors["spam"].pseudo_labels == [6000, 6000]


def test_local_and_distributed_sparse_fits_match_dense_fit():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 30)) < 0.1
    scales = rng.uniform(1, 3, 30)
    labels = rng.random(3000) < 0.1 + 0.5 * features[:, 0]
    weights = rng.uniform(0.1, 1, 3000)
    all_examples, local_examples, remote_examples = (
        TrainingExamples(
            *features[rows].nonzero(),
            scales,
            np.ones((len(rows), 1)),
            labels[rows],
            weights[rows],
        )
        for rows in (np.arange(3000), np.arange(200), np.arange(200, 3000))
    )
    dense_fit = np.append(
        *logistic_regression(features * scales, labels, weights, penalty=0.3)
    )
    distributed_fits = fit_with_remote_rows(
        {"a": local_examples}, lambda coefs: {"a": remote_examples.loss(coefs["a"])}
    )
    assert fit(all_examples) == pytest.approx(dense_fit, abs=0.01)
    assert distributed_fits["a"] == pytest.approx(dense_fit, abs=0.01)


def train_toxicity_model(spark, toxic, non_toxic, **options):
    texts = list(enumerate([*toxic, *non_toxic]))
    labels = [(doc_id, doc_id < len(toxic)) for doc_id, _ in texts]
    labels_df = from_rows(spark, labels, "doc_id bigint, toxic boolean")
    return train_quality_model(make_documents_df(spark, texts), labels_df, **options)


def rejection_rate(spark, model, texts):
    rows = with_quality_scores(
        make_documents_df(spark, enumerate(texts)), model
    ).collect()
    return sum(not row.accepted for row in rows) / len(rows)


def generate_texts_with_marker(prefix, num_markers, seeds):
    return [
        f"{generate_text(seed, 20, vocabulary=50)} {prefix}{seed % num_markers}"
        for seed in seeds
    ]


def test_every_significant_stem_gets_a_weight(spark):
    toxic = generate_texts_with_marker("t", 300, range(2400))
    non_toxic = generate_texts_with_marker("h", 300, range(2400, 12_000))
    model = train_toxicity_model(spark, toxic, non_toxic, rounds=0)
    assert len(model.detectors["toxic"].classifiers[0].tokens) == 300


def test_large_labelled_duplicate_cluster_does_not_reduce_recall(spark):
    original = f"{generate_text(-1, 400)} t0"
    duplicates = [original] * 200 + [
        mutate_text(original, seed, 2) for seed in range(200)
    ]
    toxic = generate_texts_with_marker("t", 10, range(150))
    non_toxic = generate_texts_with_marker("h", 10, range(150, 1500))
    model = train_toxicity_model(spark, toxic + duplicates, non_toxic)
    assert (
        rejection_rate(
            spark, model, generate_texts_with_marker("t", 10, range(2000, 2100))
        )
        == 1
    )
    assert (
        rejection_rate(
            spark, model, generate_texts_with_marker("h", 10, range(2100, 2200))
        )
        == 0
    )
    assert len(model.detectors["toxic"].classifiers[0].tokens) == 10


def test_pseudo_labels_are_deduplicated_and_exclude_labelled_texts(spark, corpus):
    documents_df, labels_df = corpus
    unlabelled = page(5000, "winner", "farm")
    labelled = page(0, "casino", "farm")
    near_duplicates = [
        (6000 + n, f"{unlabelled[1]} n{n}", "farm", None) for n in range(50)
    ]
    rows = (
        [unlabelled] * 50
        + near_duplicates
        + [(7000 + n, *labelled[1:]) for n in range(50)]
    )
    augmented_model = train_quality_model(
        documents_df.union(from_rows(spark, rows, SCHEMA)), labels_df
    )
    assert max(augmented_model.detectors["spam"].pseudo_labels) == 600 + 1


def test_category_without_labels_is_never_predicted(corpus, model):
    assert model.detectors["unknown"] is None
    rows = with_quality_scores(corpus[0], model).collect()
    assert all(
        row.unknown_probability == 0 and row.accepted == row.doc_id % 2 for row in rows
    )


def test_max_labelled_limits_training_sample(corpus):
    assert (
        train_quality_model(*corpus, rounds=0, max_labelled=5).detectors["spam"] is None
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "accepted", "quality_score"
    )
    rows = with_quality_scores(documents_df, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.quality_score <= 1 for row in rows
    )
    assert_conflicting_columns_preserved(rows)
    accepted_df = drop_low_quality(documents_df, model)
    assert (accepted_df.dtypes, accepted_df.count()) == (
        documents_df.dtypes,
        sum(row.accepted for row in rows),
    )
