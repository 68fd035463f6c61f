"""Jobs that run each corpus operator over its full dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from tabulark.filesystem import PathLike
from tabulark.llm.bpe import Tokenizer, with_tokens
from tabulark.llm.decontamination import with_contamination
from tabulark.llm.inputs import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    load_defect_labels,
    get_pii_secret,
)
from tabulark.llm.language import train_language_model, with_language
from tabulark.llm.licences import scan_licences
from tabulark.llm.minhash import MinHash
from tabulark.llm.near_duplicates import find_duplicate_groups
from tabulark.llm.pii import with_pseudonyms
from tabulark.llm.quality import train_quality_model, with_quality_scores
from tabulark.llm.sharding import with_shards
from tabulark.llm.substrings import with_repeats_removed
from tabulark.llm.top_k import quantize_vector, top_inner_products
from tabulark.storage import materialize, resolve_output_folder

_RECORD_OVERHEAD = 16


def substring_dedup(
    spark: SparkSession, data_dir: PathLike, *, window: int = 35
) -> DataFrame:
    """Count the words in each document's duplicate passages and hash the remaining words."""
    documents = DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    deduplicated_text = coalesce("kept_text", lit(""))
    normalized_text = trim(
        regexp_replace(deduplicated_text, r"[ \t-\r]{2,}+|[\t-\r]", " ")
    )
    return with_repeats_removed(documents, window).select(
        "doc_id",
        "n_words",
        _count_words_in_spans("removed_spans").alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def licence_scan(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Report each document's known licence texts and notices, and their most restrictive terms."""
    return scan_licences(DOCUMENTS.load(spark, data_dir))


def quality_scores(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    max_labelled: int = 15_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Predict junk and toxicity probabilities and flag documents that pass the quality filter."""
    documents = DOCUMENTS.load(spark, data_dir)
    model = train_quality_model(
        documents, load_defect_labels(spark, data_dir), max_labelled=max_labelled
    )
    return with_quality_scores(documents, model, threshold=threshold).select(
        "doc_id", "quality_score", "accepted", "junk_probability", "toxic_probability"
    )


def exact_top_k(
    spark: SparkSession, data_dir: PathLike, *, k: int = 5, query_spacing: int = 50
) -> DataFrame:
    """Find the top ``k`` integer inner products for each query vector.

    The queries are the vectors whose id is a multiple of ``query_spacing``.
    """
    vectors = EMBEDDINGS.load(spark, data_dir).select(
        "vec_id", quantize_vector(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_spacing == 0), vectors, k
    )


def pii_pseudonyms(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Pseudonymize the PII in each document and report the kinds of PII replaced."""
    documents = DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    pseudonymized = with_pseudonyms(documents, get_pii_secret(spark))
    return pseudonymized.withColumn("n_replaced", F.size("pii_kinds").cast("bigint"))


def shard_assignment(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    shards: int = 40,
    output: PathLike | None = None,
) -> DataFrame:
    """Assign each document a shard and a position (``slot``) in it, balancing shards by bytes.

    The slot map is written to ``output/slot_map``, and a later run with the same output rebalances
    it. A document's size is its byte length plus 16 bytes of overhead. Null text is treated as
    empty, so its checksum is 0.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = length(text_bytes).cast("bigint") + _RECORD_OVERHEAD
    documents = DOCUMENTS.load(spark, data_dir)
    records = documents.select(
        "doc_id", size.alias("size"), crc32(text_bytes).alias("text_crc32")
    )
    map_root = resolve_output_folder(spark, output, "slot_map")
    sharded = with_shards(
        materialize(records), records.columns, col("size"), shards, map_root
    )
    return sharded.select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: PathLike, *, window: int = 10
) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items match."""
    documents = DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    return with_contamination(
        documents, BENCHMARK.load(spark, data_dir), window
    ).select(
        "doc_id",
        "n_words",
        _count_words_in_spans("hit_spans").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
        "longest_match",
        get("hit_spans", 0)["start"].alias("first_hit"),
    )


def language_id(
    spark: SparkSession, data_dir: PathLike, *, max_documents: int = 20_000
) -> DataFrame:
    """Predict every document's language, training on the two thirds that are not ``held_out``."""
    fold = crc32(col("doc_id").cast("string")) % 3
    documents = DOCUMENTS.load(spark, data_dir)
    model = train_language_model(
        documents.filter(fold != 1), max_documents=max_documents
    )
    texts = documents.select("doc_id", fold.eqNullSafe(1).alias("held_out"), "text")
    return with_language(texts, model).drop("text")


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    shingle_words: int = 4,
    threshold: float = 0.8,
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return find_duplicate_groups(
        DOCUMENTS.load(spark, data_dir), MinHash(shingle_words, threshold)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: PathLike, *, ranks: PathLike | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the ids and bytes."""
    documents = DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    return with_tokens(documents, Tokenizer.from_file(ranks), decode=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _count_words_in_spans(spans_col: str) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )
