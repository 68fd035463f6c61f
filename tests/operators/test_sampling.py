import pytest

from tabulark.operators.sampling import (
    sample_by_key,
    with_folds,
    with_holdout,
    with_split,
)
from tests.support import collect_rows, is_within_sampling_error

ROW_COUNT = 60_000


@pytest.fixture
def rows(spark):
    return spark.range(ROW_COUNT)


def test_sample_depends_on_seed_but_not_partitioning(rows):
    sample = set(collect_rows(sample_by_key(rows, ["id"], 0.3, 1)))
    assert is_within_sampling_error(len(sample), ROW_COUNT, 0.3)
    assert sample == set(
        collect_rows(sample_by_key(rows.repartition(7), ["id"], 0.3, 1))
    )
    assert sample < set(collect_rows(sample_by_key(rows, ["id"], 0.5, 1)))
    overlap = sample & set(collect_rows(sample_by_key(rows, ["id"], 0.3, 2)))
    assert is_within_sampling_error(len(overlap), ROW_COUNT, 0.09)


def test_boundary_fractions_select_no_rows_or_all_rows(rows):
    assert [
        sample_by_key(rows, ["id"], fraction, 1).count() for fraction in (0, 1)
    ] == [0, ROW_COUNT]


def test_split_sizes_match_weights(rows):
    split_df = with_split(rows, ["id"], {"a": 1, "never": 0, "b": 2, "c": 7}, 5)
    sizes = dict(split_df.groupBy("split").count().collect())
    assert sum(sizes.values()) == ROW_COUNT and "never" not in sizes
    assert all(
        is_within_sampling_error(sizes[name], ROW_COUNT, p)
        for name, p in {"a": 0.1, "b": 0.2, "c": 0.7}.items()
    )


def test_folds_are_balanced_and_independent_of_holdout_split(rows):
    folds_df = with_folds(with_holdout(rows, ["id"], 0.8, 17), ["id"], 5, 17)
    sizes = {
        tuple(key): n for *key, n in folds_df.groupBy("split", "fold").count().collect()
    }
    assert is_within_sampling_error(sizes.pop(("test", None)), ROW_COUNT, 0.2)
    assert sorted(sizes) == [("train", fold) for fold in range(5)]
    assert all(
        is_within_sampling_error(size, ROW_COUNT, 0.16) for size in sizes.values()
    )


def test_rejects_invalid_parameters(rows):
    with pytest.raises(ValueError, match="fraction"):
        sample_by_key(rows, ["id"], 1.5, 1)
    with pytest.raises(ValueError, match="weights"):
        with_holdout(rows, ["id"], 1.5, 1)
    with pytest.raises(ValueError, match="two folds"):
        with_folds(rows, ["id"], 1, 1)
