import re

import numpy as np
import pytest

from tabulark.ml import least_squares
from tabulark.ml.factorization import factorize
from tabulark.session import cores
from tabulark.sources.literal import from_rows
from tests.support import session_setting

HOT_ITEM = 2**40
SETTINGS = {"seed": 1, "rank": 3, "iterations": 2, "regularization": 0.1}


@pytest.fixture(scope="module")
def ratings(spark):
    """Return skewed ratings in which one item accounts for a third of the rows."""
    rng = np.random.default_rng(0)
    item_ids = np.where(np.arange(900) % 3 == 0, HOT_ITEM, rng.integers(-5, 25, 900))
    rows = zip(rng.integers(0, 200, 900), item_ids, rng.uniform(0.5, 5, 900))
    return from_rows(spark, rows, "user_id bigint, item_id bigint, rating double")


@pytest.fixture(scope="module")
def split_model(ratings):
    return factorize(ratings, ratings_per_block=60, **SETTINGS)


def vectors(factors_df):
    return {row.id: np.array(row.vector) for row in factors_df.collect()}


def test_user_factors_match_ridge_solution_given_item_factors(ratings, split_model):
    item_factors = vectors(split_model.items)
    ratings_pdf = ratings.toPandas()
    users = split_model.users.collect()
    assert sorted(row.id for row in users) == sorted(ratings_pdf.user_id.unique())
    for user in users:
        user_ratings = ratings_pdf[ratings_pdf.user_id == user.id]
        factors = np.array([item_factors[item_id] for item_id in user_ratings.item_id])
        normal_matrix = factors.T @ factors + 0.1 * len(user_ratings) * np.eye(3)
        assert user.n_ratings == len(user_ratings)
        assert user.vector == pytest.approx(
            np.linalg.solve(normal_matrix, factors.T @ user_ratings.rating)
        )


def test_splitting_hot_ids_does_not_change_model(ratings, split_model):
    unsplit_model = factorize(ratings, **SETTINGS)
    for side in ("users", "items"):
        actual, expected = (
            vectors(getattr(model, side)) for model in (split_model, unsplit_model)
        )
        assert actual.keys() == expected.keys()
        assert all(np.allclose(actual[key], expected[key]) for key in actual)
    assert split_model.items.where(f"id = {HOT_ITEM}").first().n_ratings == 300


def test_hot_item_is_split_across_blocks(ratings):
    _, item_layout = least_squares._layouts(ratings, blocks=15, ratings_per_block=60)
    assert (
        max(
            row["count"]
            for row in item_layout.ratings.groupBy("block").count().collect()
        )
        < 200
    )


def test_more_shuffle_partitions_do_not_increase_vector_replication(spark, monkeypatch):
    class StopAfterPlanning(Exception):
        pass

    def capture_block_count(ratings, blocks, ratings_per_block):
        raise StopAfterPlanning(blocks)

    monkeypatch.setattr(least_squares, "_layouts", capture_block_count)
    large_df = spark.range(10**7).selectExpr(
        "id AS user_id", "id % 9 AS item_id", "1D AS rating"
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", "400"):
        with pytest.raises(StopAfterPlanning) as exc_info:
            factorize(large_df, **SETTINGS)
    assert exc_info.value.args[0] <= max(cores(spark), 4)


def test_solving_in_small_batches_does_not_change_model(
    ratings, split_model, monkeypatch
):
    monkeypatch.setattr(least_squares, "_RATINGS_AT_ONCE", 7)
    batched_model = factorize(ratings, ratings_per_block=60, **SETTINGS)
    for side in ("users", "items"):
        actual, expected = (
            vectors(getattr(model, side)) for model in (batched_model, split_model)
        )
        assert actual.keys() == expected.keys()
        assert all(np.allclose(actual[key], expected[key]) for key in actual)


def assert_same_model(actual_model, expected_model):
    for side in ("users", "items"):
        actual, expected = (
            sorted(getattr(model, side).collect())
            for model in (actual_model, expected_model)
        )
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        assert np.allclose(
            [row.vector for row in actual], [row.vector for row in expected]
        )


def test_only_high_cardinality_side_gets_more_blocks(ratings, split_model, monkeypatch):
    monkeypatch.setattr(least_squares, "_IDS_PER_BLOCK", 40)
    layouts = least_squares._layouts(ratings, blocks=2, ratings_per_block=60)
    assert [layout.tiles.select("block").distinct().count() for layout in layouts] == [
        5,
        2,
    ]
    assert_same_model(
        factorize(ratings, ratings_per_block=300, **SETTINGS), split_model
    )


def test_splitting_every_user_and_item_does_not_change_model(spark):
    rows = [(i % 3, i % 4, i % 5 + 0.5) for i in range(120)]
    ratings_df = from_rows(spark, rows, "user_id bigint, item_id bigint, rating double")
    fully_split_model = factorize(ratings_df, ratings_per_block=20, **SETTINGS)
    assert_same_model(fully_split_model, factorize(ratings_df, **SETTINGS))


def test_destination_block_receives_only_required_vectors_once(ratings):
    user_layout, _ = least_squares._layouts(ratings, blocks=3, ratings_per_block=10_000)
    solver = least_squares._BlockSolver(rank=3, regularization=0.1, seed=1)
    solution = solver.solution(
        user_layout.tiles.where("block = 0").toArrow().to_batches(1)
    )
    messages = [message.to_pylist()[0] for message in solver.messages([solution])]
    required_ids_df = (
        user_layout.ratings.where("block = 0").select("partner", "id").distinct()
    )
    expected_bytes = {
        block: num_ids * 3 * 8
        for block, num_ids in required_ids_df.groupBy("partner").count().collect()
    }
    assert {
        message["block"]: len(message["vectors"]) for message in messages
    } == expected_bytes


def test_only_messages_are_shuffled_between_half_steps(ratings, stored_plans):
    factorize(ratings, **SETTINGS)
    join_plans = "".join(plan for plan in stored_plans if "SortMergeJoin" in plan)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", join_plans)
    assert [re.sub(r"#\d+", "", columns) for columns in shuffle_inputs] == [
        "block, partner, vectors"
    ] * 3
