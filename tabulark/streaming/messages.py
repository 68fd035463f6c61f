"""Streaming spam scoring for incoming SMS messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulark.filesystem import PathLike, escape
from tabulark.ml.classification import load_model, save_model, score
from tabulark.plans.messages.mail import mail_labelled_union
from tabulark.plans.messages.spam import fit_spam_filter
from tabulark.sources.datasets import SMS_LINES
from tabulark.sources.records import LABELLED_SMS
from tabulark.sources.tables import list_versions
from tabulark.storage import resolve_output_folder
from tabulark.streaming.queries import (
    FILES_PER_BATCH,
    run_available_now,
    build_parquet_writer,
)


def stream_sms_spam_scores(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    source: PathLike | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    output: PathLike | None = None,
) -> DataFrame:
    """Append the spam probability of each valid SMS message to ``output/scores``.

    The first run trains the model on labelled mail and saves it to ``output/spam_filter``. Later
    runs load it, so a message gets the same score regardless of when it arrives.
    """
    model_path = resolve_output_folder(spark, output, "spam_filter")
    if list_versions(spark, model_path):
        spam_filter = load_model(spark, model_path)
    else:
        mail = mail_labelled_union(spark, data_dir).withColumnRenamed("line", "text")
        spam_filter = fit_spam_filter(mail)
        save_model(spark, spam_filter, model_path)

    lines = SMS_LINES.stream(spark, source or data_dir, files_per_batch)
    scores = score(spam_filter, LABELLED_SMS.parse(lines)).drop("text")
    scores_path = resolve_output_folder(spark, output, "scores")
    run_available_now(spark, build_parquet_writer(scores, scores_path))
    return spark.read.schema(scores.schema).parquet(escape(scores_path))
