"""Late-arrival prediction from month, air time, carrier, destination and plane age."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from decimal import Decimal

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from tabulark.filesystem import PathLike
from tabulark.functions.columns import all_not_null
from tabulark.ml.classification import (
    collapse_equal_rows,
    fit_classifier,
    save_model,
    score_logistic,
)
from tabulark.ml.encoding import (
    CategoryEncoding,
    FeatureEncoder,
    nonzero_slots,
    vector_size,
)
from tabulark.ml.metrics import auc_of_scores
from tabulark.ml.tuning import cross_validate, settings_grid
from tabulark.operators.frequencies import category_dictionary
from tabulark.operators.profiling import aggregate_to_rows
from tabulark.operators.sampling import (
    get_test_split,
    get_train_split,
    with_folds,
    with_holdout,
)
from tabulark.plans.flights.inputs import TIMING_COLUMNS, load_flights_with_planes
from tabulark.sources.datasets import FLIGHTS
from tabulark.sources.literal import from_rows
from tabulark.sources.tables import write_report
from tabulark.storage import materialize, resolve_output_folder

log = logging.getLogger(__name__)

FEATURES = ("flight_month", "air_time", "carrier", "dest", "plane_age")
CATEGORICAL = ("carrier", "dest")
REG_PARAMS = tuple(step / 100 for step in range(10))

_KEY = ["record_id"]


def category_indexes(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Index carriers and destinations from 0 by descending frequency, as models encode them."""
    return category_dictionary(FLIGHTS.load(spark, data_dir), CATEGORICAL).table


def late_arrival_table_shape(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Count the joined table's rows and columns before and after dropping incomplete flights."""
    return _summarize_table_shapes(*_load_flights_with_completeness(spark, data_dir))


def late_arrival_features(
    spark: SparkSession, data_dir: PathLike, *, output: PathLike | None = None
) -> DataFrame:
    """Return each complete flight's label and sparse feature vector, as indices and values.

    The fitted encoder is saved to ``output/encoding`` so that it can be applied to new flights.
    """
    flights = _load_complete_flights(spark, data_dir)
    encoder_model = FeatureEncoder(FEATURES, CATEGORICAL, CategoryEncoding.DUMMY).fit(
        flights
    )
    save_model(spark, encoder_model, resolve_output_folder(spark, output, "encoding"))
    encoded = encoder_model.transform(flights)
    return encoded.withColumn("nonzero", nonzero_slots("features")).select(
        "record_id", "label", lit(vector_size(encoded)).alias("n_slots"), "nonzero.*"
    )


def late_arrival_model(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    train_share: float = 0.6,
    seed: int = 17,
    output: PathLike | None = None,
) -> DataFrame:
    """Fit logistic regression on the training split and score every complete flight.

    ``test_auc`` is the ROC AUC on the test split. The table's shape before and after dropping
    incomplete flights is logged. If ``output`` is set, that ``report`` and the ``model`` are
    saved to that folder.
    """
    flagged_flights, n_columns = _load_flights_with_completeness(spark, data_dir)
    flagged_flights = materialize(flagged_flights)
    shapes = _summarize_table_shapes(flagged_flights, n_columns).collect()
    log.info(
        "Rows and columns: %s joined, %s complete", *(shape[1:] for shape in shapes)
    )
    write_report(spark, output, shapes, "stage string, n_rows bigint, n_columns int")
    flights = with_holdout(
        flagged_flights.filter("is_complete"), _KEY, train_share, seed
    )
    train_df = collapse_equal_rows(get_train_split(flights), [*FEATURES, "label"])
    model = fit_classifier(
        materialize(train_df), _build_encoder(), LogisticRegression()
    )
    if output is not None:
        save_model(spark, model, resolve_output_folder(spark, output, "model"))
    predictions = score_logistic(model, flights)
    test_auc = (
        lit(auc_of_scores(get_test_split(predictions))).cast("double").alias("test_auc")
    )
    return predictions.select(
        "record_id",
        "plane_age",
        "label",
        "split",
        "probability",
        "prediction",
        test_auc,
    )


def late_arrival_grid_search(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    penalties: Sequence[float] = REG_PARAMS,
    folds: int = 3,
    train_share: float = 0.6,
    seed: int = 17,
    output: PathLike | None = None,
) -> DataFrame:
    """Cross-validate each penalty as ridge and lasso, and evaluate the best model on the test split.

    Returns one row per parameter combination. The test split is never used for fitting or model
    selection. If ``output`` is set, the best model is saved to that folder.
    """
    flights = with_holdout(
        _load_complete_flights(spark, data_dir), _KEY, train_share, seed
    )
    train_df = with_folds(get_train_split(flights), _KEY, folds, seed)
    cv_result = cross_validate(
        materialize(collapse_equal_rows(train_df, [*FEATURES, "label", "fold"])),
        _build_encoder(),
        LogisticRegression(),
        settings_grid(regParam=penalties, elasticNetParam=[0, 1]),
        folds,
    )
    if output is not None:
        cv_result.save(spark, output)
    test_auc = auc_of_scores(score_logistic(cv_result.model, get_test_split(flights)))
    n_rows = flights.count()
    results = [
        (
            Decimal(str(trial.settings["regParam"])),
            trial.settings["elasticNetParam"],
            n_rows,
            trial.fold_aucs,
            trial.mean_auc,
            trial is cv_result.best,
            test_auc if trial is cv_result.best else None,
        )
        for trial in cv_result.trials
    ]
    return from_rows(
        spark,
        results,
        f"reg_param {_infer_decimal_type(penalties)}, elastic_net int, n_rows bigint,"
        " fold_aucs array<double>, mean_auc double, is_best boolean, test_auc double",
    )


def _load_flights_with_completeness(
    spark: SparkSession, data_dir: PathLike
) -> tuple[DataFrame, int]:
    """Return all flights' model inputs with ``is_complete``, and the joined table's column count."""
    joined = load_flights_with_planes(spark, data_dir)
    is_complete = all_not_null(*TIMING_COLUMNS, *FEATURES).alias("is_complete")
    return joined.select(*_KEY, "label", *FEATURES, is_complete), len(joined.columns)


def _summarize_table_shapes(flagged_flights: DataFrame, n_columns: int) -> DataFrame:
    counts = {"before": F.count("*"), "after": count_if("is_complete")}
    return aggregate_to_rows(
        flagged_flights,
        [
            {"stage": lit(stage), "n_rows": count, "n_columns": lit(n_columns)}
            for stage, count in counts.items()
        ],
    )


def _load_complete_flights(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Load flights with complete model inputs, materialized so the join and parsing run once."""
    joined = load_flights_with_planes(spark, data_dir, required=TIMING_COLUMNS)
    return materialize(
        joined.filter(all_not_null(*FEATURES)).select(*_KEY, "label", *FEATURES)
    )


def _build_encoder() -> FeatureEncoder:
    return FeatureEncoder(FEATURES, CATEGORICAL, CategoryEncoding.ONE_HOT)


def _infer_decimal_type(values: Sequence[float]) -> str:
    """Return the narrowest SQL decimal type that holds every value without rounding."""
    scale = max(0, *(-Decimal(str(value)).as_tuple().exponent for value in values))
    return f"decimal({len(str(int(max(values)))) + scale},{scale})"
