"""Near-duplicate document detection with MinHash LSH.

1. Compute a signature per document, and collapse identical shingle sets into one node.
2. Bucket together the nodes whose signatures match on an entire band.
3. Within each bucket, link nodes with enough matching hashes into candidate clusters.
4. Within each cluster, verify links on the full shingle sets to form duplicate groups.

Steps 3 and 4 both use ``linking``, so a bucket or cluster of any size is distributed across tasks.
Texts stay in their ``blocks`` throughout; only the shingle sets of cluster members are shuffled.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    sha1,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from tabulark.functions.columns import column
from tabulark.llm.batches import as_bytes, with_computed_columns
from tabulark.llm.blocks import Blocks, apply_per_block
from tabulark.llm.components import left_join_aggregate
from tabulark.llm.linking import (
    MAX_BLOCK_MEMBERS,
    components_within_groups,
    payload_weight,
)
from tabulark.llm.minhash import BYTES_PER_MINHASH, MinHash, agreeing, overlapping
from tabulark.storage import materialize, drop_scratch_tables


def find_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Assign each document to a group: its connected component in the text similarity graph.

    Documents without words are never linked. Rows that share a key are each evaluated on their own
    text, and duplicate rows are preserved in the output. A null key becomes the group ID only if
    the group has no other key. Texts are compared in full, other columns are not read, and empty
    input returns no rows.

    Returns:
        The key, ``n_shingles``, ``component_id`` (the smallest key in the group) and ``kept``
        (whether the document's key equals ``component_id``).
    """
    blocks = Blocks.store(documents, text, [key])
    grouped = _with_group_representative(blocks, key, minhash, block_members)
    drop_scratch_tables(blocks.table)
    return grouped.select(
        col("own.key").alias(key),
        "n_shingles",
        col("first.key").alias("component_id"),
        col("own.key").eqNullSafe(col("first.key")).alias("kept"),
    )


def remove_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Keep exactly one row, with the smallest key, per group from ``find_duplicate_groups``.

    Ties on the key are broken by keeping the row read first. All columns are unchanged.
    """
    blocks = Blocks.store(documents, text, documents.columns)
    grouped = _with_group_representative(blocks, key, minhash, block_members)
    duplicates = grouped.filter(col("own") != col("first")).select(
        "own.block", "own.place"
    )
    schema = blocks.carried

    def filter_block(block: pa.Table, rows_to_drop: pa.Table) -> list:
        keep_mask = np.isin(block["place"], rows_to_drop["place"], invert=True)
        return block.select(schema.names).filter(keep_mask).columns

    return apply_per_block(blocks.table, duplicates, filter_block, schema).toDF(
        *documents.columns
    )


def find_duplicate_candidates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find documents that have an exact or near duplicate, based on signatures only.

    No text is stored or shuffled. Each group from ``find_duplicate_groups`` falls within one
    cluster, which may also contain somewhat less similar texts. Texts without words form a single
    cluster.

    Returns:
        A scratch table of the key and ``cluster`` (the smallest key in the cluster).
    """
    texts = documents.select(column(key).alias("key"), column(text).alias("text"))
    digest = unhex(sha1("signature")).alias("digest")
    sketches = materialize(
        _compute_signatures(texts, minhash).select("key", "signature", digest)
    )
    # Identical signatures collide in every band, so deduplicate them to avoid linking them in each.
    distinct_signatures = materialize(
        sketches.groupBy("signature")
        .agg(count("*").alias("n_texts"))
        .select("*", digest, monotonically_increasing_id().alias("node"))
    )
    clusters = _cluster_by_signature(distinct_signatures, minhash, MAX_BLOCK_MEMBERS)
    duplicates = (
        distinct_signatures.join(_add_root_nodes(clusters), "node", "left")
        .filter(col("component").isNotNull() | (col("n_texts") > 1))
        .select("digest", coalesce("component", "node").alias("component"))
    )
    members = materialize(
        sketches.join(duplicates, "digest").select("key", "component").distinct()
    )
    drop_scratch_tables(sketches, distinct_signatures, clusters)
    cluster_ids = members.groupBy("component").agg(F.min("key").alias("cluster"))
    clustered = left_join_aggregate(members, "component", cluster_ids)
    candidates = materialize(clustered.select(col("key").alias(key), "cluster"))
    drop_scratch_tables(members)
    return candidates


def _with_group_representative(
    blocks: Blocks, key: str, minhash: MinHash, block_members: int
) -> DataFrame:
    """Return each row's ``n_shingles``, ``own`` key and location, and its group's ``first`` row."""
    key_col = col(blocks.aliases[key])
    row_ref = struct(
        key_col.isNull().alias("keyless"), key_col.alias("key"), "block", "place"
    )
    sketches = materialize(
        _compute_signatures(blocks.table.select(row_ref.alias("own"), "text"), minhash)
    )
    distinct_sets = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("own").alias("own"))
        .withColumn("node", monotonically_increasing_id())
    )
    clusters = _cluster_by_signature(distinct_sets, minhash, block_members)
    groups = _verify_candidate_clusters(
        blocks, distinct_sets, clusters, minhash, block_members
    )

    members = distinct_sets.join(_add_root_nodes(groups), "node").select(
        "digest", "own", "component"
    )
    representatives = members.groupBy("component").agg(F.min("own").alias("first"))
    merged = left_join_aggregate(members, "component", representatives).select(
        "digest", "first"
    )
    representative = coalesce("first", "own").alias("first")
    by_digest = materialize(
        distinct_sets.join(merged, "digest", "left").select("digest", representative)
    )
    drop_scratch_tables(distinct_sets, clusters, groups)
    return sketches.join(by_digest, "digest", "left").select(
        "own", "n_shingles", representative
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_sketches(values: pa.Array) -> tuple:
        sets = list(minhash.shingle_sets(as_bytes(values)))
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
        return (
            [len(shingles) for shingles in sets],
            digests,
            list(minhash.signatures(sets)),
        )

    schema = "n_shingles bigint, digest binary, signature binary"
    return with_computed_columns(texts, [col("text")], compute_sketches, schema).drop(
        "text"
    )


def _cluster_by_signature(
    sketches: DataFrame, minhash: MinHash, block_members: int
) -> DataFrame:
    """Find connected components of nodes that share an LSH band and pass the signature check."""
    bands, rows = minhash.banding
    band_width = rows * BYTES_PER_MINHASH
    banded = sketches.withColumn("band", explode(sequence(lit(0), lit(bands - 1))))
    band_hashes = substring("signature", col("band") * band_width + 1, band_width)
    entries = banded.select("node", xxhash64("band", band_hashes).alias("group"))

    # Near duplicates collide in many bands, so deduplicate buckets with identical members.
    buckets = (
        entries.groupBy("group")
        .agg(count("*").alias("total"), bit_xor(xxhash64("node")).alias("members"))
        .filter(col("total") > 1)
        .groupBy("total", "members")
        .agg(F.min("group").alias("group"))
        .drop("members")
    )
    # The collected lists are bounded, as a node has at most one bucket per band. The bucket table
    # grows with the corpus, so use a sort-merge join.
    memberships = (
        entries.join(buckets.hint("merge"), "group")
        .groupBy("node")
        .agg(collect_list(struct("group", "total")).alias("groups"))
    )
    signatures = sketches.select("node", col("signature").alias("payload"))
    nodes = materialize(memberships.join(signatures, "node"))
    similar = partial(agreeing, minhash.least_agreement)
    clusters = components_within_groups(nodes, similar, block_members)
    drop_scratch_tables(nodes)
    return clusters


def _verify_candidate_clusters(
    blocks: Blocks,
    distinct_sets: DataFrame,
    clusters: DataFrame,
    minhash: MinHash,
    block_members: int,
) -> DataFrame:
    """Find connected components of nodes that share a cluster and pass the exact Jaccard check."""

    def compute_shingles(block: pa.Table, candidates: pa.Table) -> list:
        texts = block["text"].take(np.searchsorted(block["place"], candidates["place"]))
        payloads = [
            shingles.tobytes() for shingles in minhash.shingle_sets(as_bytes(texts))
        ]
        return [candidates["node"], candidates["groups"], payloads]

    members = distinct_sets.join(
        _add_root_nodes(clusters).withColumnRenamed("component", "group"), "node"
    )
    total = F.sum(payload_weight(8 * col("n_shingles"))).alias("total")
    candidates = left_join_aggregate(
        members, "group", members.groupBy("group").agg(total)
    ).select(
        "own.block",
        "own.place",
        "node",
        array(struct("group", "total")).alias("groups"),
    )
    schema = StructType([*candidates.select("node", "groups").schema]).add(
        "payload", "binary"
    )
    nodes = materialize(
        apply_per_block(blocks.texts, candidates, compute_shingles, schema)
    )
    similar = partial(overlapping, Fraction(minhash.threshold).limit_denominator(10**6))
    groups = components_within_groups(nodes, similar, block_members)
    drop_scratch_tables(nodes)
    return groups


def _add_root_nodes(components: DataFrame) -> DataFrame:
    """Add a row for the root (smallest) node of each component."""
    roots = components.select("component").distinct()
    return components.union(roots.select(col("component").alias("node"), "component"))
