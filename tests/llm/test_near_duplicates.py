import random
from contextlib import ExitStack
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tabulark.llm import linking
from tabulark.llm.components import connected_components, left_join_aggregate
from tabulark.llm.minhash import MinHash, overlapping
from tabulark.llm.near_duplicates import (
    find_duplicate_groups,
    find_duplicate_candidates,
    remove_near_duplicates,
)
from tabulark.sources.literal import from_rows
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    mutate_text,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    largest_partition_share,
    collect_rows,
    session_setting,
)


def test_connected_components_handles_paths_stars_and_degenerate_edges(spark):
    path = random.Random(1).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (900, 900),
    ]
    result_df = connected_components(
        from_rows(spark, [*edges, *edges, (1, None)], "a long, b long")
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        collect_rows(result_df),
        [pair for pair in expected.items() if pair[0] != pair[1]],
    )


@pytest.mark.usefixtures("no_broadcast", "many_partitions")
def test_skewed_join_key_is_split_across_partitions_regardless_of_session_config(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("of")
    edges_df = spark.range(90_000, numPartitions=16).select(
        xxhash64("id").alias("end"), skewed_key
    )
    settings = {
        "forceOptimizeSkewedJoin": "false",
        "advisoryPartitionSizeInBytes": "16k",
        "skewJoin.skewedPartitionThresholdInBytes": "16k",
        "skewJoin.skewedPartitionFactor": "2",
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(
                session_setting(spark, f"spark.sql.adaptive.{name}", value)
            )
        joined_df = left_join_aggregate(
            edges_df, "of", edges_df.groupBy("of").agg(F.min("end").alias("lowest"))
        )
        assert (
            largest_partition_share(joined_df.filter("lowest IS NULL OR lowest <= end"))
            < 0.15
        )


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash, errors = MinHash(), []
    for seed in range(200):
        texts = generate_text(seed, 200), mutate_text(
            generate_text(seed, 200), seed, seed % 12
        )
        shingle_sets = list(minhash.shingle_sets([text.encode() for text in texts]))
        left, right = (
            np.frombuffer(signature, "<u2")
            for signature in minhash.signatures(shingle_sets)
        )
        similarity = len(np.intersect1d(*shingle_sets)) / len(np.union1d(*shingle_sets))
        errors.append((left == right).mean() - similarity)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.04


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.95, 1.0])
def test_lsh_banding_bounds_false_negative_rate(threshold):
    minhash = MinHash(threshold=threshold)
    num_bands, rows_per_band = minhash.banding
    assert (1 - threshold**rows_per_band) ** num_bands <= minhash.miss_chance
    assert minhash.least_agreement <= threshold * num_bands * rows_per_band


def test_similarity_threshold_is_inclusive():
    shingle_sets = [
        np.arange(size, dtype=np.uint64).tobytes() for size in (5000, 4000, 3999)
    ]
    assert overlapping(
        Fraction(4, 5), shingle_sets, np.array([0]), np.array([1, 2])
    ).tolist() == [[True, False]]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("block_members", [512, 4])
def test_duplicate_groups_match_brute_force_even_when_buckets_exceed_block_size(
    spark, block_members
):
    chain = [generate_text("chain", 120)]
    for seed in range(12):
        chain.append(mutate_text(chain[-1], seed, 2))
    # These variants meet the similarity threshold with the original, but mostly not with each other.
    star = [
        generate_text("star", 120),
        *(mutate_text(generate_text("star", 120), seed, 3) for seed in range(40)),
    ]
    near_misses = [
        mutate_text(generate_text("almost", 120), seed, 3) for seed in range(30)
    ]
    texts = [
        *chain,
        *star,
        *near_misses,
        *[generate_text("copy", 30)] * 40,
        "A b",
        "a\tB ",
        "a b c",
        "é",
        "É",
    ]
    rows = list(zip(random.Random(2).sample(range(1000), len(texts)), texts))
    result_df = find_duplicate_groups(
        make_texts_df(spark, rows), MinHash(4), block_members=block_members
    )
    assert_same_rows(collect_rows(result_df), brute_force.duplicate_groups(rows, 4))


def test_keeps_one_row_per_group_with_edge_case_rows_and_conflicting_columns(spark):
    duplicates = [
        (9, generate_text(3, 60).upper()),
        (10, generate_text(1, 61)),
        (11, mutate_text(generate_text(4, 60_000), 1, 99)),
    ]
    documents_df = with_conflicting_columns(
        make_texts_df(spark, EDGE_CASE_ROWS + duplicates), "identity", "kept", "first"
    )
    deduplicated_df = remove_near_duplicates(documents_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_conflicting_columns_preserved(rows)
    assert_same_rows(
        zip(row.doc_id for row in rows), zip([1, 2, 3, 4, 5, 6, 6, None, -7, 9, 11])
    )


def test_exact_duplicates_are_clustered_without_extra_edges(spark, monkeypatch):
    edge_counts = []
    original_forests = linking._forests

    def spy(tiles, is_similar):
        edge_counts.append((edges_df := original_forests(tiles, is_similar)).count())
        return edges_df

    monkeypatch.setattr(linking, "_forests", spy)
    frequent_text = generate_text(1, 300)
    pair_text = generate_text(2, 300)
    texts = [
        *[frequent_text] * 600,
        mutate_text(frequent_text, 3, 1),
        pair_text,
        pair_text,
        generate_text(4, 300),
        None,
        " ",
    ]
    candidates_df = find_duplicate_candidates(
        make_texts_df(spark, list(enumerate(texts)))
    )
    expected = [
        *((doc_id, 0) for doc_id in range(601)),
        (601, 601),
        (602, 601),
        (604, 604),
        (605, 604),
    ]
    assert_same_rows(collect_rows(candidates_df), expected)
    assert sum(edge_counts) == 1
