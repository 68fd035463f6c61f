"""Flight duration prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabulark.filesystem import PathLike
from tabulark.functions.numbers import NO_BUCKET
from tabulark.ml.classification import save_model
from tabulark.ml.encoding import CategoryEncoding, FeatureEncoder
from tabulark.ml.regression import fit_linear, predict, with_test_error
from tabulark.operators.sampling import get_train_split, with_holdout
from tabulark.plans.departures.preparation import departures_prepare, with_depart_bucket
from tabulark.storage import materialize, resolve_output_folder

CATEGORICAL = ("carrier", "org", "depart_bucket")
FEATURES = ("mon", "dom", "dow", "km", *CATEGORICAL)


def departures_duration_model(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    train_share: float = 0.8,
    seed: int = 17,
    output: PathLike | None = None,
) -> DataFrame:
    """Predict flight duration in minutes with linear regression and report the test RMSE.

    Departures outside every time-of-day bucket are dropped. If ``output`` is set, the model is
    saved to that folder.
    """
    bucketed = with_depart_bucket(departures_prepare(spark, data_dir))
    valid_departures = bucketed.filter(col("depart_bucket") != NO_BUCKET)
    departures = materialize(
        with_holdout(valid_departures, ["record_id"], train_share, seed)
    )
    encoder = FeatureEncoder(FEATURES, CATEGORICAL, CategoryEncoding.DUMMY)
    model = fit_linear(get_train_split(departures), encoder, "duration")
    if output is not None:
        save_model(spark, model, resolve_output_folder(spark, output, "model"))
    return with_test_error(predict(model, departures), "duration").select(
        "record_id",
        "km",
        "depart_bucket",
        "duration",
        "split",
        "prediction",
        "test_rmse",
    )
