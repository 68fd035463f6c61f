"""Training and scoring of linear regression models."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, sqrt

from tabulark.functions.columns import column
from tabulark.functions.statistics import mean_squared_error
from tabulark.ml.encoding import FeatureEncoder, weighted_sum
from tabulark.operators.sampling import get_test_split

log = logging.getLogger(__name__)


def fit_linear(
    train_df: DataFrame, encoder: FeatureEncoder, label_col: str, reg_param: float = 0.0
) -> PipelineModel:
    """Fit the encoder, then a linear regression with an intercept.

    ``train_df`` should be materialized.
    """
    if train_df.isEmpty():
        log.warning("There are no training rows; every prediction will be 0")
        return PipelineModel([])
    encoder_model = encoder.fit(train_df)
    estimator = LinearRegression(
        labelCol=label_col, regParam=reg_param, maxIter=1000, tol=1e-12
    )
    return PipelineModel(
        [encoder_model, estimator.fit(encoder_model.transform(train_df))]
    )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add an unclipped ``prediction`` column, computed with native column expressions."""
    if not model.stages:
        return df.withColumn("prediction", lit(0.0))
    encoder_model, linear_model = model.stages
    encoded_df = encoder_model.transform(df)
    linear_term = weighted_sum(
        encoder_model, encoded_df, linear_model.coefficients.toArray().tolist()
    )
    prediction = (linear_term + linear_model.intercept).alias("prediction")
    return encoded_df.select(*map(column, df.columns), prediction)


def with_test_error(predictions: DataFrame, label_col: str) -> DataFrame:
    """Add the root mean squared error of the test split to every row as ``test_rmse``."""
    rmse_df = get_test_split(predictions).agg(
        sqrt(mean_squared_error(label_col, "prediction"))
    )
    return predictions.withColumn("test_rmse", rmse_df.scalar())
