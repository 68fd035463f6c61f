import numpy as np
import pandas as pd
import pytest

from tabulark.ml.classification import load_model
from tabulark.ml.regression import predict
from tabulark.plans.departures import durations
from tabulark.plans.listings.cleaning import listings_clean
from tabulark.plans.listings.prices import listings_price_model, with_area_features
from tabulark.sources.literal import from_rows
from tests.support import is_within_sampling_error


def relative_test_error(predictions, target_col):
    """Verify the reported test RMSE and return it divided by the target's standard deviation."""
    test_set = predictions[predictions.split == "test"]
    [reported_rmse] = predictions.test_rmse.unique()
    assert is_within_sampling_error(len(test_set), len(predictions), 0.2)
    assert reported_rmse == pytest.approx(
        np.sqrt(((test_set[target_col] - test_set.prediction) ** 2).mean())
    )
    return reported_rmse / test_set[target_col].std()


def test_price_model_is_accurate_and_handles_unseen_city(spark, large_dir, tmp_path):
    predictions = listings_price_model(spark, large_dir, output=tmp_path).toPandas()
    cleaned_listings = listings_clean(spark, large_dir).toPandas()
    assert sorted(predictions.log_price) == sorted(cleaned_listings.log_salescloseprice)
    assert relative_test_error(predictions, "log_price") < 0.55

    schema = "livingarea int, bedrooms int, yearbuilt int, city string"
    listing_df = with_area_features(from_rows(spark, [(1800, 3, 1980, "new")], schema))
    estimate = (
        predict(load_model(spark, tmp_path / "model"), listing_df).first().prediction
    )
    assert (
        predictions.log_price.quantile(0.1)
        < estimate
        < predictions.log_price.quantile(0.9)
    )


@pytest.mark.parametrize(
    "job", [durations.departures_duration_model, listings_price_model]
)
def test_predictions_are_finite_for_edge_case_rows(spark, odd_dir, job):
    assert np.isfinite(job(spark, odd_dir).toPandas().prediction).all()
