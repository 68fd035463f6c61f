import time
from functools import partial

import pytest
from pyspark.ml.classification import LogisticRegression

from tabulark.ml.classification import fit_encoded
from tabulark.session import get_cache_capacity_bytes, run_concurrently


@pytest.mark.parametrize("bytes_for_each_row, at_once", [(10**6, 4), (1000, 2), (1, 1)])
def test_fit_concurrency_is_limited_by_cache_capacity(
    spark, bytes_for_each_row, at_once
):
    active_fits, concurrency_samples = [], []

    class SpyEstimator(LogisticRegression):
        def fit(self, dataset, params):
            active_fits.append(self)
            time.sleep(1)
            concurrency_samples.append(len(active_fits))
            active_fits.remove(self)

    df = spark.range(1)
    df.collect()
    row_count = get_cache_capacity_bytes(spark) // bytes_for_each_row
    run_concurrently(
        spark, [partial(fit_encoded, SpyEstimator(), df, row_count) for _ in range(4)]
    )
    assert len(concurrency_samples) == 4 and max(concurrency_samples) == at_once
