"""Input datasets and configuration for the corpus jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabulark.filesystem import PathLike
from tabulark.sources.datasets import CsvDataset

DOCUMENTS = CsvDataset(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = CsvDataset("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = CsvDataset("benchmark", "item_id bigint, text string")
EMBEDDINGS = CsvDataset(
    "embeddings", "vec_id bigint, embedding array<float>, label int"
)

SECRET_SETTING = "spark.tabulark.pii.secret"

_DEMO_SECRET = "public trial secret"

_log = logging.getLogger(__name__)


def load_defect_labels(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Load document labels as boolean ``junk`` (quality 0) and ``toxic`` columns."""
    return LABELS.load(spark, data_dir).select(
        "doc_id",
        (col("quality") == 0).alias("junk"),
        (col("toxic") == 1).alias("toxic"),
    )


def get_pii_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, or warn and use the public demo secret."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if secret is None:
        _log.warning(
            "%s is not set, so anyone can reverse these pseudonyms.", SECRET_SETTING
        )
    return _DEMO_SECRET if secret is None else secret
