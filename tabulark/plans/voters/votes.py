"""Clean and aggregate vote records, which have only string columns, no ID and many duplicates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    monotonically_increasing_id,
    rand,
    when,
)

from tabulark.filesystem import PathLike
from tabulark.functions.columns import all_not_null
from tabulark.functions.text import (
    NamePartsRule,
    join_all_but_last,
    apply_rule,
    first_element,
    last_element,
    split_name,
)
from tabulark.operators.cleaning import deduplicate_with_counts
from tabulark.sources.datasets import VOTERS
from tabulark.sources.delimited import Dialect
from tabulark.sources.tables import write_report
from tabulark.storage import cached, timed_count

log = logging.getLogger(__name__)

# Titles that the jobs handle as special cases.
COUNCIL_MEMBER = "Councilmember"
MAYOR = "Mayor"


def with_name_parts(votes: DataFrame, rule: NamePartsRule | None = None) -> DataFrame:
    """Tokenize ``voter_name`` into ``splits`` and add the derived name columns.

    ``first_and_middle_name`` joins all tokens but the last, or is computed by ``rule`` if given.
    """
    given_names = (
        join_all_but_last("splits") if rule is None else apply_rule(rule, "splits")
    )
    return votes.withColumn("splits", split_name("voter_name")).withColumns(
        {
            "first_name": first_element("splits"),
            "last_name": last_element("splits"),
            "first_and_middle_name": given_names,
        }
    )


def voters_csv_load(
    spark: SparkSession, data_dir: PathLike, *, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read vote CSV files as strings, preserving whitespace, zeros, quotes and line breaks."""
    return VOTERS.read_files(spark, VOTERS.raw_files(data_dir), dialect)


def voters_clean(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    rule: NamePartsRule | None = None,
    output: PathLike | None = None,
) -> DataFrame:
    """Drop votes with a null name, then add name parts and a unique ``row_id`` that may have gaps.

    The result is cached, counted twice and unpersisted. Both timings are logged and written to
    ``output/report`` to show the speedup from caching.
    """
    cleaned = with_name_parts(_load_named_votes(spark, data_dir), rule).withColumn(
        "row_id", monotonically_increasing_id()
    )
    with cached(cleaned):
        timings = [
            (*timed_count(cleaned), source) for source in ("the input", "the cache")
        ]
    for timing in timings:
        log.info("Counted %d votes in %.3f seconds from %s", *timing)
    write_report(spark, output, timings, "n_rows bigint, seconds double, source string")
    return cleaned


def voters_distinct_rows(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Deduplicate vote records and count the occurrences of each."""
    return deduplicate_with_counts(VOTERS.load(spark, data_dir))


def voter_title_values(
    spark: SparkSession, data_dir: PathLike, *, seed: int = 0
) -> DataFrame:
    """Add ``random_val`` to named votes: [0, 1) for council members, 2 for mayors, else 0."""
    title = col("title")
    fixed_value = when(title == MAYOR, 2.0).otherwise(0.0)
    value = when(title == COUNCIL_MEMBER, rand(seed)).otherwise(fixed_value)
    return _load_named_votes(spark, data_dir).withColumn("random_val", value)


def voter_name_counts(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Count votes, votes as mayor and distinct vote dates, grouped by given and family name."""
    return (
        with_name_parts(_load_named_votes(spark, data_dir))
        .groupBy("first_and_middle_name", "last_name")
        .agg(
            count("*").alias("n_votes"),
            count_if(col("title") == MAYOR).alias("n_as_mayor"),
            count_distinct("vote_date").alias("n_dates"),
        )
    )


def voter_short_names(
    spark: SparkSession, data_dir: PathLike, *, rule: NamePartsRule | None = None
) -> DataFrame:
    """Return each distinct name with its vote count and a short name from a Python ``rule``.

    The default rule abbreviates given names to initials. Votes are aggregated first, so the UDF
    runs only once per distinct name.
    """

    def abbreviate_given_names(tokens: list[str]) -> str:
        *given_names, last_name = [token for token in tokens if token] or [""]
        return " ".join([*(f"{name[0]}." for name in given_names), last_name])

    name_counts = (
        _load_named_votes(spark, data_dir)
        .groupBy("voter_name")
        .agg(count("*").alias("n_votes"))
    )
    short_name = apply_rule(rule or abbreviate_given_names, split_name("voter_name"))
    return name_counts.withColumn("short_name", short_name)


def _load_named_votes(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    return VOTERS.load(spark, data_dir).filter(all_not_null("voter_name"))
