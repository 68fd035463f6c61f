"""Corpus preprocessing pipeline that turns raw documents into training-ready tokens.

Each stage takes a SparkSession, the previous stage's output and the input directory. Its result is
materialized as Parquet on shared storage, so no stage is recomputed and an executor failure only
reruns that executor's tasks. Every stage except the last preserves its input columns. Extra columns
pass through regardless of name, texts are never truncated, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size, struct, when

from tabulark.filesystem import PathLike
from tabulark.llm.bpe import Tokenizer, with_tokens
from tabulark.llm.decontamination import drop_contaminated
from tabulark.llm.inputs import BENCHMARK, DOCUMENTS, load_defect_labels, get_pii_secret
from tabulark.llm.minhash import MinHash
from tabulark.llm.near_duplicates import remove_near_duplicates
from tabulark.llm.pii import with_pseudonyms
from tabulark.llm.quality import train_quality_model, drop_low_quality
from tabulark.storage import materialize, drop_scratch_tables

NEAR_DUPLICATES = MinHash(shingle_words=5, threshold=0.8)
BENCHMARK_WINDOW = 10


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: PathLike) -> DataFrame:
    """Drop junk and toxic documents using a classifier trained on the labelled input corpus.

    Null text is scored as empty, null metadata is a separate category, and duplicate rows are kept
    or dropped together. If there are too few labels, all documents are kept.
    """
    model = train_quality_model(
        DOCUMENTS.load(spark, sf_dir), load_defect_labels(spark, sf_dir)
    )
    return drop_low_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: PathLike
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster.

    Null ids sort last, and identical rows are reduced to one. Rows with no words are always kept.
    """
    return remove_near_duplicates(docs, NEAR_DUPLICATES)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: PathLike) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Shorter items must match in full. Rows with null text are kept, and duplicate rows are kept or
    dropped together.
    """
    return drop_contaminated(docs, BENCHMARK.load(spark, sf_dir), BENCHMARK_WINDOW)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: PathLike) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` for modified texts.

    Null text stays null, and duplicate rows produce identical output.
    """
    pseudonymised_df = with_pseudonyms(
        docs.select(struct("*").alias("row"), "text"), get_pii_secret(spark)
    )
    n_chars = when(size("pii_kinds") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return pseudonymised_df.select(updated_row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: PathLike) -> DataFrame:
    """Tokenize each text and record in ``round_trip`` whether decoding restores the original bytes.

    Returns one row per input row, including duplicates. Null text produces no tokens.
    """
    encoded_df = with_tokens(
        docs.select("doc_id", "text"), Tokenizer.from_file(), decode=True
    )
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trip"
        ),
        "token_ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii", pseudonymise),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: PathLike) -> DataFrame:
    """Run all pipeline stages on the documents in the input directory."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        drop_scratch_tables(previous_docs)
    return docs
