import re
from functools import partial

import pytest

from tabulark.ml import least_squares
from tabulark.ml.factorization import factorize
from tabulark.plans.ratings import factor_models
from tabulark.plans.ratings.inputs import hold_out_recent
from tabulark.sources.datasets import RATING_LINES
from tabulark.sources.literal import from_rows
from tests.support import (
    largest_partition_share,
    number_lines,
    collect_rows,
    session_setting,
    write_dataset,
)

CORES = 12
JOBS = [
    factor_models.ratings_als_factors,
    factor_models.ratings_als_holdout,
    factor_models.ratings_saved_model_predictions,
]


class Planned(Exception):
    pass


@pytest.mark.parametrize("job", JOBS)
def test_block_count_is_capped_at_core_count(spark, tmp_path, monkeypatch, job):
    def abort_with_block_count(ratings_df, num_blocks, ratings_per_block):
        raise Planned(num_blocks)

    num_cores = spark.sparkContext.defaultParallelism
    lines = [
        f"{user},{item},3.5,{item}"
        for user in range(10 * num_cores)
        for item in range(5)
    ]
    write_dataset(tmp_path, RATING_LINES, number_lines(lines))
    monkeypatch.setattr(least_squares, "_FEWEST_RATINGS_PER_BLOCK", 1)
    monkeypatch.setattr(least_squares, "_layouts", abort_with_block_count)
    with session_setting(spark, "spark.sql.shuffle.partitions", str(4 * num_cores)):
        with pytest.raises(Planned) as exc_info:
            job(spark, tmp_path)
    assert exc_info.value.args == (num_cores,)


@pytest.fixture
def planned_blocks(spark, tmp_path_factory, monkeypatch):
    """Return a function giving a job's block count for `times` full blocks of ratings per core."""

    def abort_with_block_count(ratings_df, num_blocks, ratings_per_block):
        raise Planned(num_blocks)

    monkeypatch.setattr(least_squares, "_FEWEST_RATINGS_PER_BLOCK", 1)
    monkeypatch.setattr(least_squares, "_layouts", abort_with_block_count)
    monkeypatch.setattr(least_squares, "cores", lambda spark: CORES)
    monkeypatch.setattr(
        factor_models, "factorize", partial(factorize, ratings_per_block=50)
    )

    def get_block_count(job, times):
        lines = [
            f"{user},{item},3.5"
            for user in range(10 * CORES * times)
            for item in range(5)
        ]
        folder = write_dataset(
            tmp_path_factory.mktemp("ratings"), RATING_LINES, number_lines(lines)
        )
        with pytest.raises(Planned) as exc_info:
            job(spark, folder)
        return exc_info.value.args[0]

    return get_block_count


def test_als_factors_vector_replication_does_not_grow_with_input(planned_blocks):
    job = factor_models.ratings_als_factors
    assert planned_blocks(job, times=1) == planned_blocks(job, times=6) == CORES


def test_als_holdout_vector_replication_does_not_grow_with_input(planned_blocks):
    job = factor_models.ratings_als_holdout
    assert planned_blocks(job, times=1) == planned_blocks(job, times=6) == CORES


def test_saved_model_vector_replication_does_not_grow_with_input(planned_blocks):
    job = factor_models.ratings_saved_model_predictions
    assert planned_blocks(job, times=1) == planned_blocks(job, times=6) == CORES


@pytest.fixture
def shuffled_columns(spark, tmp_path, monkeypatch, no_broadcast, stored_plans):
    """Return a function listing the columns in each of a job's shuffles, with broadcast disabled."""
    monkeypatch.setattr(factor_models, "factorize", partial(factorize, iterations=1))
    lines = [
        f"{user},{(user + item) % 9},3.5" for user in range(20) for item in range(5)
    ]
    write_dataset(tmp_path, RATING_LINES, number_lines(lines))

    def get_shuffled_columns(job):
        job(spark, tmp_path).write.format("noop").mode("append").save()
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "".join(stored_plans)
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    return get_shuffled_columns


def test_factor_vectors_are_not_shuffled_per_prediction(shuffled_columns):
    shuffles = shuffled_columns(factor_models.ratings_als_holdout)
    factor_columns = {"user_factors", "item_factors"}
    assert [
        columns & factor_columns for columns in shuffles if "line_id" in columns
    ] == [set()]


def test_ratings_are_shuffled_once_for_holdout_and_once_for_prediction(
    shuffled_columns,
):
    shuffles = shuffled_columns(factor_models.ratings_saved_model_predictions)
    rating_columns = {"user_id", "item_id", "rating"}
    extra_columns = [
        columns - rating_columns for columns in shuffles if rating_columns <= columns
    ]
    assert extra_columns == [{"line_id"}, {"_cell"}]


@pytest.mark.usefixtures("many_partitions")
def test_holds_out_latest_fifth_per_user_without_partition_skew(spark):
    counts = {1: 1, 2: 5, 3: 6, 4: 20, 5: 21, 2**40: 903}
    rows = [
        (user, item, 10 * item + user % 10)
        for user in counts
        for item in range(counts[user])
    ]
    ratings_df = from_rows(
        spark, rows, "user_id bigint, item_id bigint, line_id bigint"
    )
    flagged_df = hold_out_recent(ratings_df, one_in=5, rows_per_task=20)
    expected = [
        (user, item, line_id, item >= counts[user] * 4 // 5)
        for user, item, line_id in rows
    ]
    assert sorted(collect_rows(flagged_df)) == expected
    assert largest_partition_share(flagged_df) < 0.3
