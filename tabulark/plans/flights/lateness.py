"""Analysis of late arrivals by plane age and departure delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    stddev_samp,
    when,
)

from tabulark.filesystem import PathLike
from tabulark.functions.columns import all_not_null
from tabulark.functions.numbers import to_indicator
from tabulark.ml.metrics import (
    approximate_roc_auc,
    classification_report,
    roc_auc,
    roc_curve,
)
from tabulark.plans.flights.inputs import (
    TIMING_COLUMNS,
    load_planes_with_year,
    load_flights_with_planes,
    load_flights_with_timings,
)


def flights_with_planes(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return every flight with its plane age, late-arrival label and a completeness flag."""
    return load_flights_with_planes(spark, data_dir).select(
        "record_id",
        "tailnum",
        "manufacturer",
        "plane_year",
        "plane_age",
        "label",
        all_not_null(*TIMING_COLUMNS, "plane_year").alias("complete"),
    )


def flights_missing_value_report(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Count flights with missing model inputs per carrier, under every reason that applies."""
    counts_per_plane = (
        load_flights_with_timings(spark, data_dir)
        .groupBy("carrier", "tailnum")
        .agg(
            count("*").alias("flights"),
            *(count_if(isnull(name)).alias(f"no_{name}") for name in TIMING_COLUMNS),
            count_if(all_not_null(*TIMING_COLUMNS)).alias("timed"),
        )
    )
    planes = load_planes_with_year(spark, data_dir).select(
        "tailnum", isnotnull("plane_year").alias("dated")
    )

    def sum_if(column_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column_name)).otherwise(0))

    # Pre-aggregation avoids join skew: each tail number has only one row per carrier.
    return (
        counts_per_plane.join(planes, "tailnum", "left")
        .groupBy("carrier")
        .agg(
            F.sum("flights").alias("n_before"),
            *(F.sum(f"no_{name}").alias(f"no_{name}") for name in TIMING_COLUMNS),
            sum_if("flights", isnull("dated")).alias("no_plane"),
            sum_if("flights", ~col("dated")).alias("no_plane_year"),
            sum_if("timed", col("dated")).alias("n_after"),
        )
    )


def late_share_by_plane_age(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Compute the late-arrival rate and the mean and stddev of arrival delay by plane age."""
    return (
        load_flights_with_planes(spark, data_dir, required=TIMING_COLUMNS)
        .filter(all_not_null("plane_year", "flight_year"))
        .groupBy("plane_age")
        .agg(
            count("*").alias("n_flights"),
            count_distinct("tailnum").alias("n_planes"),
            avg("label").alias("late_share"),
            avg("arr_delay").alias("mean_arr_delay"),
            stddev_samp("arr_delay").alias("stddev_arr_delay"),
        )
    )


def delay_rule_metrics(
    spark: SparkSession, data_dir: PathLike, *, minutes: int = 15
) -> DataFrame:
    """Evaluate ``dep_delay >= minutes`` as a predictor of ``arr_delay >= minutes`` per carrier."""
    predictions = _load_flights_with_delays(spark, data_dir).select(
        "carrier",
        to_indicator(col("arr_delay") >= minutes).alias("label"),
        to_indicator(col("dep_delay") >= minutes).alias("prediction"),
    )
    return classification_report(predictions, ["carrier"])


def late_arrival_roc_curve(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Compute the late-arrival ROC curve, scored by departure delay, for threshold selection."""
    return roc_curve(
        _load_flights_with_delays(spark, data_dir).withColumnRenamed(
            "dep_delay", "score"
        )
    )


def late_arrival_auc(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Compute the exact ROC AUC of ``dep_delay / air_time`` as a predictor of late arrival."""
    return roc_auc(_load_flights_with_lateness_score(spark, data_dir)).toDF(
        "n_late", "n_on_time", "auc"
    )


def carrier_auc_approx(
    spark: SparkSession, data_dir: PathLike, *, max_error: float = 0.005
) -> DataFrame:
    """Approximate ``late_arrival_auc`` per carrier to within ``max_error`` in a single pass."""
    carrier_aucs = approximate_roc_auc(
        _load_flights_with_lateness_score(spark, data_dir), ["carrier"], max_error
    )
    return carrier_aucs.toDF("carrier", "n_late", "n_on_time", "approx_auc")


def _load_flights_with_delays(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    return load_flights_with_timings(
        spark, data_dir, required=("arr_delay", "dep_delay")
    )


def _load_flights_with_lateness_score(
    spark: SparkSession, data_dir: PathLike
) -> DataFrame:
    flights = load_flights_with_timings(
        spark, data_dir, required=TIMING_COLUMNS
    ).filter(col("air_time") > 0)
    return flights.withColumn("score", col("dep_delay") / col("air_time"))
