"""Test each job against realistic, edge-case and empty tables."""

import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tabulark.jobs import find_jobs_in_modules
from tabulark.llm import jobs
from tabulark.llm.inputs import DOCUMENTS, SECRET_SETTING
from tests.llm.brute_force import benchmark_hits, sha256
from tests.llm.support import EDGE_CASE_ROWS, read_table_rows
from tests.support import (
    assert_matches_sql,
    assert_no_cross_join_or_row_udf,
    assert_same_rows,
    get_query_plan,
    collect_rows,
    session_setting,
    sql_file,
)

JOBS = find_jobs_in_modules(jobs)
JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_file(job).exists()]
EDGE_CASE_ROW_COUNTS = {"exact_top_k": 12, "licence_scan": len(set(EDGE_CASE_ROWS))}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, patchy_dir, name):
    assert_matches_sql(
        JOBS[name](spark, patchy_dir), sql_file(JOBS[name]).read_text(), patchy_dir
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_edge_case_and_empty_tables(
    spark, odd_corpus, empty_corpus, stored_plans, name
):
    edge_case_df, empty_df = (
        JOBS[name](spark, data_dir) for data_dir in (odd_corpus, empty_corpus)
    )
    assert_no_cross_join_or_row_udf(get_query_plan(edge_case_df), *stored_plans)
    assert len(edge_case_df.collect()) == EDGE_CASE_ROW_COUNTS.get(
        name, len(EDGE_CASE_ROWS)
    )
    assert (empty_df.collect(), empty_df.dtypes) == ([], edge_case_df.dtypes)


def test_benchmark_overlap_matches_brute_force(spark, patchy_dir):
    doc_ids, texts = zip(*read_table_rows(patchy_dir, "documents", "doc_id", "text"))
    hits = benchmark_hits(
        texts, read_table_rows(patchy_dir, "benchmark", "item_id", "text"), 10
    )
    expected = [
        (
            doc_id,
            num_words,
            len(positions),
            len(ids),
            sha256(",".join(ids)),
            bool(positions),
            min(positions, default=None),
        )
        for doc_id, (num_words, positions, ids) in zip(doc_ids, hits)
    ]
    result_df = jobs.benchmark_overlap(spark, patchy_dir)
    assert_same_rows(collect_rows(result_df.drop("longest_match")), expected)


def test_licence_scan_detects_every_notice(spark, medium_dir):
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    for row in jobs.licence_scan(spark, medium_dir).collect():
        notices = re.findall(
            r"(?m)^(?:Released|Licensed|This work|All rights).*\.$", texts[row[0]]
        )
        assert len(row.licences) == len(set(notices))


def test_quality_scores_are_accurate_on_held_out_documents(spark, large_dir, tmp_path):
    labels = pd.read_parquet(large_dir / "labels.parquet")
    labels[labels.doc_id % 4 != 0].to_parquet(tmp_path / "labels.parquet", index=False)
    (tmp_path / "documents.parquet").symlink_to(large_dir / "documents.parquet")
    scored = (
        jobs.quality_scores(spark, tmp_path)
        .toPandas()
        .merge(labels[labels.doc_id % 4 == 0])
    )
    assert ((scored.junk_probability > 0.5) == (scored.quality == 0)).mean() > 0.99
    assert scored.accepted[(scored.quality == 1) & (scored.toxic == 0)].mean() > 0.98
    assert scored.accepted[scored.toxic == 1].mean() < 0.2
    assert scored.toxic_probability.mean() == pytest.approx(
        scored.toxic.mean(), abs=0.02
    )


def test_pii_is_replaced_and_other_texts_are_unchanged(spark, medium_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d+\) 555-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    rows = jobs.pii_pseudonyms(spark, medium_dir).collect()
    for row in rows:
        assert not any(
            value in row.text for value in pii_pattern.findall(texts[row.doc_id])
        )
        assert (row.text == texts[row.doc_id]) == (row.n_replaced == 0)
    with session_setting(spark, SECRET_SETTING, "made up for this test"):
        assert jobs.pii_pseudonyms(spark, medium_dir).collect() != rows


def test_shards_are_balanced_by_byte_size(spark, patchy_dir):
    assignments = jobs.shard_assignment(spark, patchy_dir).toPandas()
    texts = read_table_rows(patchy_dir, "documents", "doc_id", "text")
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    expected = [[doc_id, len(data) + 16, zlib.crc32(data)] for doc_id, data in encoded]
    assert (
        sorted(assignments[["doc_id", "size", "text_crc32"]].values.tolist())
        == expected
    )
    sizes = assignments.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(40)) and sizes.max() < 1.01 * sizes.min()


def test_language_id_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    result_df = jobs.language_id(spark, medium_dir)
    documents_df = DOCUMENTS.load(spark, medium_dir).join(result_df, "doc_id")
    rows = documents_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98

    mislabelled_df = documents_df.withColumn(
        "lang", when(col("held_out"), "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    rerun_df = jobs.language_id(spark, tmp_path)
    assert_same_rows(
        collect_rows(rerun_df.drop("score")), collect_rows(result_df.drop("score"))
    )


def test_bpe_round_trip_matches_tiktoken(spark, patchy_dir, encoding):
    expected = []
    for doc_id, text in read_table_rows(patchy_dir, "documents", "doc_id", "text"):
        ids = np.array(encoding.encode_ordinary(text or ""), "<u4")
        expected.append((doc_id, len(ids), sha256(ids), sha256(text or "")))
    assert_same_rows(collect_rows(jobs.bpe_round_trip(spark, patchy_dir)), expected)
