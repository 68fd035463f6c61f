"""Compare job output with the DuckDB reference query for every job that has one."""

import pytest

from tabulark.jobs import discover_jobs
from tests.support import (
    assert_matches_sql,
    assert_no_cross_join_or_row_udf,
    get_query_plan,
    sql_file,
)

JOBS = {name: job for name, job in discover_jobs().items() if sql_file(job).exists()}

parametrize_jobs = pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)


@parametrize_jobs
def test_matches_sql_on_realistic_data(spark, medium_dir, stored_plans, job):
    result_df = job(spark, medium_dir)
    assert_no_cross_join_or_row_udf(get_query_plan(result_df), *stored_plans)
    assert_matches_sql(result_df, sql_file(job).read_text(), medium_dir)


@parametrize_jobs
@pytest.mark.usefixtures("no_broadcast", "many_partitions")
def test_matches_sql_on_edge_cases_with_shuffle_joins(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), sql_file(job).read_text(), odd_dir)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), sql_file(job).read_text(), empty_dir)
