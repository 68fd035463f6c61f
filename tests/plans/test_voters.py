import re

import numpy as np

from tabulark.plans.voters.votes import voter_title_values, voters_clean
from tabulark.sources.tables import read_table
from tests.support import assert_same_rows, get_query_plan, collect_rows, sql_rows

NAMED_VOTES_QUERY = "SELECT * FROM voters WHERE voter_name IS NOT NULL"


def test_cleaning_splits_names_and_assigns_unique_ids_to_duplicates(spark, odd_dir):
    cleaned_df = voters_clean(spark, odd_dir)
    expected = []
    for vote in sql_rows(NAMED_VOTES_QUERY, odd_dir):
        tokens = re.split("[ \t\n\v\f\r]", vote[2])
        expected.append((*vote, tokens, tokens[0], tokens[-1], " ".join(tokens[:-1])))
    assert_same_rows(collect_rows(cleaned_df.drop("row_id")), expected)
    row_ids = {row.row_id for row in cleaned_df.collect()}
    assert len(row_ids) == len(expected) and min(row_ids) >= 0
    assert "Python" not in get_query_plan(cleaned_df)


def test_cleaning_logs_two_timed_counts_and_unpersists(spark, small_dir, caplog):
    cleaned_df = voters_clean(spark, small_dir)
    assert [record.args[0] for record in caplog.records] == [cleaned_df.count()] * 2
    assert not cleaned_df.storageLevel.useMemory


def test_cleaning_accepts_custom_given_name_rule(spark, odd_dir):
    cleaned_rows = voters_clean(
        spark, odd_dir, rule=lambda tokens: "+".join(tokens)
    ).collect()
    assert all(
        row.first_and_middle_name == "+".join(row.splits) for row in cleaned_rows
    )


def test_random_val_depends_on_title_and_seed(spark, medium_dir):
    result_df = voter_title_values(spark, medium_dir, seed=3)
    assert_same_rows(
        collect_rows(result_df.drop("random_val")),
        sql_rows(NAMED_VOTES_QUERY, medium_dir),
    )
    votes = result_df.toPandas()
    other_votes = votes[votes.title != "Councilmember"]
    assert (other_votes.random_val == 2 * (other_votes.title == "Mayor")).all()

    samples = np.sort(votes.random_val[votes.title == "Councilmember"])
    assert 0 <= samples[0] and samples[-1] < 1 and len(set(samples)) == len(samples)
    assert np.abs(samples - np.linspace(0, 1, len(samples))).max() <= 3 / np.sqrt(
        len(samples)
    )
    assert collect_rows(voter_title_values(spark, medium_dir, seed=3)) == collect_rows(
        result_df
    )
    assert collect_rows(voter_title_values(spark, medium_dir, seed=4)) != collect_rows(
        result_df
    )


def test_report_contains_both_counts_and_durations(spark, small_dir, tmp_path):
    cleaned_df = voters_clean(spark, small_dir, output=tmp_path)
    report = read_table(spark, tmp_path / "report").collect()
    assert [(row.n_rows, row.seconds > 0) for row in report] == [
        (cleaned_df.count(), True)
    ] * 2
