"""Email word counts and features. Each line is one message, and words are not normalised."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit, posexplode, size

from tabulark.filesystem import PathLike
from tabulark.functions.text import words
from tabulark.ml.encoding import WORD_BUCKETS, word_buckets, build_word_hasher
from tabulark.operators.frequencies import frequent_values
from tabulark.sources.datasets import NON_SPAM_LINES, SPAM_LINES


def mail_labelled_union(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Union all emails, with ``label`` 1 for spam and 0 for non-spam. Duplicates are kept."""
    spam, non_spam = (
        dataset.load(spark, data_dir).select(
            lit(label).alias("label"), "line_id", "line"
        )
        for label, dataset in ((1, SPAM_LINES), (0, NON_SPAM_LINES))
    )
    return spam.unionByName(non_spam)


def mail_words(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Explode each spam message into one row per word, with the word's position."""
    exploded_words = posexplode(words("line")).alias("word_no", "word")
    return SPAM_LINES.load(spark, data_dir).select("line_id", exploded_words)


def mail_word_counts(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Count the occurrences of each word in spam and non-spam emails."""
    return (
        _load_labelled_words(spark, data_dir)
        .groupBy("word")
        .agg(
            count_if(col("label") == 1).alias("n_spam"),
            count_if(col("label") == 0).alias("n_non_spam"),
        )
        .withColumn("n_total", col("n_spam") + col("n_non_spam"))
    )


def mail_frequent_words_approx(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    min_share: float = 0.002,
    error: float = 0.001,
) -> DataFrame:
    """Estimate the most frequent spam and non-spam words without shuffling the vocabulary."""
    frequent_words = frequent_values(
        _load_labelled_words(spark, data_dir),
        "word",
        ["label"],
        min_share=min_share,
        error=error,
    )
    return frequent_words.withColumnRenamed("total", "total_words")


def mail_hashed_features(
    spark: SparkSession, data_dir: PathLike, *, buckets: int = WORD_BUCKETS
) -> DataFrame:
    """Return each message's spam filter features: each word's hash bucket and the bucket counts."""
    hashed = build_word_hasher("line", buckets).transform(
        mail_labelled_union(spark, data_dir)
    )
    return hashed.select(
        "label",
        "line_id",
        size("word_ids").alias("n_words"),
        word_buckets(buckets).alias("word_buckets"),
        vector_to_array("features").cast("array<int>").alias("features"),
    )


def _load_labelled_words(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    mail = mail_labelled_union(spark, data_dir)
    return mail.select("label", explode(words("line")).alias("word"))
