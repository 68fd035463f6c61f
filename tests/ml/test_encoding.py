import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import array, col, format_string

from tabulark.ml.classification import load_model, save_model
from tabulark.ml.encoding import (
    CategoryEncoding,
    FeatureEncoder,
    index_and_dummy,
    nonzero_slots,
    vector_size,
)
from tabulark.sources.literal import from_rows
from tests.support import collect_rows


def make_letters_df(spark, values):
    return from_rows(spark, [(9, value) for value in values], "n int, letter string")


def encode(spark, encoding, train_values, test_values):
    encoder = FeatureEncoder(["n", "letter"], ["letter"], encoding)
    encoded_df = encoder.fit(make_letters_df(spark, train_values)).transform(
        make_letters_df(spark, test_values)
    )
    return [row.features.toArray().tolist() for row in encoded_df.collect()]


@pytest.mark.parametrize(
    "categories, expected",
    [
        (CategoryEncoding.INDEX, [[9, 0], [9, 1], [9, 2], [9, 2]]),
        (CategoryEncoding.DUMMY, [[9, 1, 0], [9, 0, 1], [9, 0, 0], [9, 0, 0]]),
        (
            CategoryEncoding.ONE_HOT,
            [[9, 1, 0, 0], [9, 0, 1, 0], [9, 0, 0, 1], [9, 0, 0, 0]],
        ),
    ],
)
def test_orders_categories_by_frequency_then_value_and_handles_unseen(
    spark, categories, expected
):
    assert (
        encode(spark, categories, ["z", "z", "a", ""], ["z", "", "a", "new"])
        == expected
    )


def test_dummy_encoding_of_single_category_is_empty(spark):
    df = make_letters_df(spark, "aa")
    encoded_df = (
        FeatureEncoder(["letter"], ["letter"], CategoryEncoding.DUMMY)
        .fit(df)
        .transform(df)
    )
    assert collect_rows(encoded_df.select(*index_and_dummy(encoded_df, "letter"))) == [
        (0, []),
        (0, []),
    ]


@pytest.mark.usefixtures("no_broadcast", "many_partitions")
def test_high_cardinality_categories_do_not_collide(spark):
    num_categories = 120_000
    df = spark.range(num_categories).select(
        "id", format_string("%06d", "id").alias("code")
    )
    encoded_df = (
        FeatureEncoder(["code"], ["code"], CategoryEncoding.ONE_HOT)
        .fit(df)
        .transform(df)
    )
    assert vector_size(encoded_df) == num_categories
    has_expected_slot = nonzero_slots("features")["slots"] == array(
        col("id").cast("int")
    )
    assert encoded_df.filter(has_expected_slot).count() == num_categories


def test_category_mapping_is_saved_with_model(spark, tmp_path):
    encoder = FeatureEncoder(["n", "letter"], ["letter"], CategoryEncoding.ONE_HOT)
    save_model(spark, encoder.fit(make_letters_df(spark, "abb")), tmp_path / "model[1]")
    encoded_df = load_model(spark, tmp_path / "model[1]").transform(
        make_letters_df(spark, "abc")
    )
    vectors = [row.features.toArray().tolist() for row in encoded_df.collect()]
    assert vectors == [[9, 0, 1], [9, 1, 0], [9, 0, 0]]


def test_nonzero_slots_of_dense_and_sparse_vectors(spark):
    vectors = [
        Vectors.dense(0, 2, 3),
        Vectors.sparse(3, [0, 1, 2], [0, 2, 3]),
        Vectors.sparse(3, [1, 2], [2, 3]),
    ]
    slots_df = spark.createDataFrame(zip(vectors), ["v"]).select(nonzero_slots("v"))
    assert collect_rows(slots_df) == [(([1, 2], [2.0, 3.0]),)] * 3
