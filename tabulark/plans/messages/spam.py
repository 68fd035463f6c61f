"""Spam filtering with unregularised logistic regression on hashed word counts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tabulark import filesystem
from tabulark.filesystem import PathLike
from tabulark.functions.statistics import share
from tabulark.ml.classification import fit_classifier, load_model, save_model, score
from tabulark.ml.encoding import WORD_BUCKETS, build_word_hasher
from tabulark.ml.metrics import auc_of_scores
from tabulark.operators.sampling import get_test_split, get_train_split, with_holdout
from tabulark.plans.messages.mail import mail_labelled_union
from tabulark.sources.datasets import SMS_LINES
from tabulark.sources.records import LABELLED_SMS
from tabulark.sources.tables import read_table, write_report
from tabulark.storage import checkpoint, create_scratch_folder


def fit_spam_filter(messages: DataFrame, buckets: int = WORD_BUCKETS) -> PipelineModel:
    """Fit the spam filter on a DataFrame with ``text`` and ``label`` columns."""
    hasher = build_word_hasher("text", buckets)
    return PipelineModel(
        [*hasher.stages, *_fit(_materialize_hashed_features(hasher, messages)).stages]
    )


def spam_classifier(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    buckets: int = WORD_BUCKETS,
    train_share: float = 0.8,
    seed: int = 17,
) -> DataFrame:
    """Fit the spam filter on the training split, score all emails and report test accuracy."""
    scored = _fit_and_score(_split_mail(spark, data_dir, train_share, seed), buckets)
    accuracy = _compute_accuracy(get_test_split(scored)).scalar()
    return scored.select(
        "label",
        "line_id",
        "split",
        "probability",
        "prediction",
        accuracy.alias("test_accuracy"),
    )


def sms_spam_classifier(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    buckets: int = WORD_BUCKETS,
    train_share: float = 0.8,
    seed: int = 17,
) -> DataFrame:
    """Train and evaluate the spam filter on SMS, using ROC AUC because of class imbalance."""
    messages = LABELLED_SMS.parse(SMS_LINES.load(spark, data_dir))
    scored = _fit_and_score(
        with_holdout(messages, ["line_id"], train_share, seed), buckets
    )
    test_auc = (
        lit(auc_of_scores(get_test_split(scored))).cast("double").alias("test_auc")
    )
    return scored.select(
        "line_id", "id", "label", "split", "probability", "prediction", test_auc
    )


def spam_saved_model_scoring(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    buckets: int = WORD_BUCKETS,
    train_share: float = 0.8,
    seed: int = 17,
    output: PathLike | None = None,
) -> DataFrame:
    """Train, evaluate and save the model to ``output``, then reload it to score email and SMS.

    The SMS messages are unseen data. ``saved_accuracy`` is the accuracy on the email test split.
    """
    model_dir = output or create_scratch_folder(spark)
    mail = _split_mail(spark, data_dir, train_share, seed)
    train_and_save_filter(mail, model_dir, buckets)

    source = when(col("label") == 1, "spam").otherwise("non_spam")
    sms = LABELLED_SMS.parse(SMS_LINES.load(spark, data_dir)).drop("id")
    unseen_sms = sms.withColumns({"split": lit("new"), "source": lit("sms")})
    return score_messages(
        mail.withColumn("source", source).unionByName(unseen_sms), model_dir
    ).select(
        "source",
        "line_id",
        "label",
        "split",
        "probability",
        "prediction",
        "saved_accuracy",
    )


def train_and_save_filter(
    messages: DataFrame, model_dir: PathLike, buckets: int = WORD_BUCKETS
) -> None:
    """Fit on the training split, then save ``spam_filter`` and a test accuracy ``report``."""
    spark = messages.sparkSession
    spam_filter = fit_spam_filter(get_train_split(messages), buckets)
    [accuracy] = _compute_accuracy(score(spam_filter, get_test_split(messages))).first()
    save_model(spark, spam_filter, filesystem.join(model_dir, "spam_filter"))
    write_report(
        spark, model_dir, [(buckets, accuracy)], "buckets int, test_accuracy double"
    )


def score_messages(messages: DataFrame, model_dir: PathLike) -> DataFrame:
    """Score the ``text`` column using the model saved in ``model_dir``, without retraining."""
    spark = messages.sparkSession
    accuracy = (
        read_table(spark, filesystem.join(model_dir, "report")).first().test_accuracy
    )
    scored = score(
        load_model(spark, filesystem.join(model_dir, "spam_filter")), messages
    )
    return scored.withColumn("saved_accuracy", lit(accuracy).cast("double"))


def _split_mail(
    spark: SparkSession, data_dir: PathLike, train_share: float, seed: int
) -> DataFrame:
    mail = mail_labelled_union(spark, data_dir).withColumnRenamed("line", "text")
    return with_holdout(mail, ["label", "line_id"], train_share, seed)


def _compute_accuracy(scored: DataFrame) -> DataFrame:
    return scored.agg(share(col("prediction") == col("label")))


def _fit_and_score(split_messages: DataFrame, buckets: int) -> DataFrame:
    hashed = _materialize_hashed_features(
        build_word_hasher("text", buckets), split_messages
    )
    return score(_fit(get_train_split(hashed)), hashed)


def _materialize_hashed_features(
    hasher: PipelineModel, messages: DataFrame
) -> DataFrame:
    """Replace message text with hashed word counts.

    The result is checkpointed because hashing costs more than any later pass over the data.
    """
    return checkpoint(hasher.transform(messages).drop("text", "word_ids"))


def _fit(hashed: DataFrame) -> PipelineModel:
    return fit_classifier(hashed, None, LogisticRegression())
