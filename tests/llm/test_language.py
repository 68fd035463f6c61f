import random

import numpy as np
import pytest
from pyspark.sql.functions import col, least, lit

from tabulark.llm import byte_network
from tabulark.llm.byte_network import ByteNetwork
from tabulark.llm.language import train_language_model, with_language
from tabulark.llm.samples import stratified_sample
from tabulark.sources.literal import from_rows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_texts_df,
    with_conflicting_columns,
)

# Synthetic languages. The first two have the same letter frequencies and differ only in order.
SYLLABLES = {"up": ["abc", "def"], "down": ["cba", "fed"], "rare": ["漢", "字"]}


def generate_language_text(language, seed, num_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["up"] * 300 + ["down"] * 300 + ["rare"] * 5
    rows = [
        (doc_id, generate_language_text(language, doc_id), language)
        for doc_id, language in enumerate(languages)
    ]
    rows += [(None, None, "none"), (-1, "123", "digits"), (-2, "abc", None)]
    return from_rows(spark, rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_documents=90, steps=100)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = ByteNetwork.random(3, rng)
    network = ByteNetwork(*(values.astype(float) for values in initial_network))
    network.weights[:] = rng.normal(size=network.weights.shape) / 10
    data, offsets = byte_network._concat_texts([rng.bytes(200) for _ in range(4)])
    ngrams = byte_network._extract_byte_ngrams(data, offsets[:-1], offsets[1:])
    labels = np.array([0, 1, 2, 0])
    loss, gradients = network.loss_and_gradients(ngrams, labels)
    for name, gradient in zip(network._fields, gradients):
        perturbed_network = network._replace(
            **{name: getattr(network, name) + 1e-7 * gradient}
        )
        loss_delta = perturbed_network.loss_and_gradients(ngrams, labels)[0] - loss
        assert loss_delta == pytest.approx(1e-7 * (gradient**2).sum(), rel=1e-3)


def test_model_learns_byte_sequences_and_scores_full_text(spark, model):
    assert model.languages == ["down", "rare", "up"]
    texts = [generate_language_text(language, "new", 4) for language in SYLLABLES]
    texts.append(
        generate_language_text("up", 1, 3000)
        + " "
        + generate_language_text("down", 2, 9000)
    )
    predictions = sorted(
        with_language(make_texts_df(spark, enumerate(texts)), model).collect()
    )
    assert [row.lang_pred for row in predictions] == [*SYLLABLES, "down"]


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = train_language_model(
        labelled.repartition(5), max_documents=90, steps=100
    )
    assert all(map(np.array_equal, model.network, retrained_model.network))


def test_stratified_sample_is_bounded_and_keeps_rare_strata(spark):
    df = spark.range(9000).withColumn("stratum", least(col("id"), lit(2)))
    strata = stratified_sample(df, "stratum", ["id"], 300, seed=1)[
        "stratum"
    ].to_pylist()
    assert set(strata) == {0, 1, 2} and 60 < len(strata) < 140
    with pytest.raises(ValueError, match="cannot hold"):
        stratified_sample(df, "id", ["id"], 300, seed=1)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    documents_df = with_conflicting_columns(
        make_texts_df(spark, [*EDGE_CASE_ROWS, (8, "12 ½ 😀")]), "score"
    )
    rows = with_language(documents_df, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_model_trained_without_labels_predicts_undetermined(labelled):
    empty_model = train_language_model(labelled.filter("lang IS NULL"))
    assert {
        row.lang_pred for row in with_language(labelled, empty_model).collect()
    } == {"und"}
