"""Test that streaming output is independent of micro-batch boundaries, restarts and replays."""

import datetime
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabulark.plans.flights.inputs import load_flights_with_timings
from tabulark.plans.ratings.inputs import load_all_ratings
from tabulark.sources.datasets import AIRPORTS, FLIGHTS, RATING_LINES, SMS_LINES
from tabulark.sources.records import LABELLED_SMS, RATING
from tabulark.sources.tables import list_versions
from tabulark.streaming.flights import (
    stream_daily_airport_delays,
    stream_flights_dedup,
    stream_route_counts,
)
from tabulark.streaming.messages import stream_sms_spam_scores
from tabulark.streaming.ratings import stream_latest_ratings
from tabulark.streaming.tables import MergeOnReadTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    pairwise_auc,
    collect_rows,
)

PARTS = 4


class IncrementalFeed:
    """Write a table to a landing folder in parts and run a streaming job on the available files."""

    def __init__(self, spark, folder, dataset, work_dir):
        self.spark = spark
        self.folder = folder
        self.work = work_dir
        self.table = pq.read_table(folder / f"{dataset.name}.parquet")
        self.landing = work_dir / f"{dataset.name}.parquet"
        self.landing.mkdir()

    def deliver(self, *parts):
        for part in parts:
            rows = self.table.take(list(range(part, len(self.table), PARTS)))
            pq.write_table(rows, self.landing / f"{part}.parquet")

    def run(self, job):
        return job(
            self.spark,
            self.folder,
            source=self.work,
            files_per_batch=1,
            output=self.work,
        )

    def run_with_interruptions(self, job):
        """Process one part, restart, crash just after the next batch is written, then resume."""
        self.deliver(2)
        self.run(job)
        self.deliver(0, 3, 1)
        original_apply = MergeOnReadTable.apply

        def apply_and_crash(*args):
            original_apply(*args)
            raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(MergeOnReadTable, "apply", apply_and_crash)
            with pytest.raises(StreamingQueryException, match="power cut"):
                self.run(job)
        return self.run(job)

    def quarantined(self):
        return collect_rows(self.spark.read.parquet(str(self.work / "quarantine")))


def test_route_counts_match_sql_after_restarts(spark, odd_dir, tmp_path):
    routes_df = IncrementalFeed(
        spark, odd_dir, FLIGHTS, tmp_path
    ).run_with_interruptions(stream_route_counts)
    agg_exprs = "count(*) AS n, sum(distance)::BIGINT AS total_distance"
    assert_matches_sql(
        routes_df,
        f"SELECT origin, dest, {agg_exprs} FROM flights GROUP BY ALL",
        odd_dir,
    )


def test_accepts_single_file_as_stream_source(spark, small_dir):
    routes = stream_route_counts(spark, small_dir).collect()
    assert sum(route.n for route in routes) == FLIGHTS.load(spark, small_dir).count()


def test_deduplicates_flights_across_batches(spark, odd_dir, tmp_path):
    deduped_df = IncrementalFeed(
        spark, odd_dir, FLIGHTS, tmp_path
    ).run_with_interruptions(stream_flights_dedup)
    assert_matches_sql(
        deduped_df, "SELECT DISTINCT * EXCLUDE (record_id) FROM flights", odd_dir
    )


def get_flight_date(flight):
    try:
        date = datetime.date(flight.flight_year, flight.flight_month, flight.flight_day)
    except (TypeError, ValueError):
        return None
    return date if date.year >= 1900 else None


def test_late_data_updates_daily_totals_and_invalid_dates_are_quarantined(
    spark, odd_dir, tmp_path
):
    feed = IncrementalFeed(spark, odd_dir, FLIGHTS, tmp_path)
    daily_delays_df = feed.run_with_interruptions(stream_daily_airport_delays)

    airport_names = {
        row.faa: row.airport_name for row in AIRPORTS.load(spark, odd_dir).collect()
    }
    labels_by_key = defaultdict(list)
    for flight in load_flights_with_timings(spark, odd_dir).collect():
        labels_by_key[get_flight_date(flight), flight.dest].append(flight.label)
    expected = [
        (
            date,
            dest,
            airport_names.get(dest),
            len(labels),
            len(labels) - labels.count(None),
            labels.count(1),
        )
        for (date, dest), labels in labels_by_key.items()
        if date
    ]
    assert_same_rows(collect_rows(daily_delays_df), expected)
    invalid_date_rows = [
        row
        for row in FLIGHTS.load(spark, odd_dir).collect()
        if not get_flight_date(row)
    ]
    assert_same_rows(feed.quarantined(), invalid_date_rows)


def test_upsert_keeps_highest_line_id_regardless_of_arrival_order(
    spark, odd_dir, tmp_path
):
    feed = IncrementalFeed(spark, odd_dir, RATING_LINES, tmp_path)
    latest_df = feed.run_with_interruptions(stream_latest_ratings)

    history = defaultdict(list)
    for line_id, user, item, rating in sorted(
        load_all_ratings(spark, odd_dir).collect()
    ):
        history[user, item].append((rating, line_id))
    expected = [
        (*key, *versions[-1], len(versions)) for key, versions in history.items()
    ]
    assert_same_rows(collect_rows(latest_df), expected)
    assert_same_rows(collect_rows(feed.run(stream_latest_ratings)), expected)
    rejected_df = RATING.rejects(RATING_LINES.load(spark, odd_dir))
    assert_same_rows(feed.quarantined(), collect_rows(rejected_df))


def test_spam_scoring_reuses_saved_model_across_runs(spark, large_dir, tmp_path):
    feed = IncrementalFeed(spark, large_dir, SMS_LINES, tmp_path)
    for parts in ((0, 1), (2, 3)):
        feed.deliver(*parts)
        scored_df = feed.run(stream_sms_spam_scores)
    assert len(list_versions(spark, tmp_path / "spam_filter")) == 1

    messages_df = LABELLED_SMS.parse(SMS_LINES.load(spark, large_dir))
    passthrough_cols = ["line_id", "id", "label"]
    assert_same_rows(
        collect_rows(scored_df.select(passthrough_cols)),
        collect_rows(messages_df.select(passthrough_cols)),
    )
    scores = scored_df.join(messages_df.select("line_id", "text"), "line_id").toPandas()
    assert (scores.groupby("text").probability.nunique() == 1).all()
    assert pairwise_auc(scores.label, scores.probability) >= 0.88


@pytest.mark.parametrize(
    "job, dataset",
    [
        (stream_daily_airport_delays, FLIGHTS),
        (stream_flights_dedup, FLIGHTS),
        (stream_sms_spam_scores, SMS_LINES),
    ],
)
def test_empty_source_produces_empty_table(spark, empty_dir, tmp_path, job, dataset):
    assert IncrementalFeed(spark, empty_dir, dataset, tmp_path).run(job).isEmpty()
    assert not spark.streams.active


@pytest.mark.parametrize("job", [stream_route_counts, stream_sms_spam_scores])
def test_output_path_can_contain_glob_characters(spark, small_dir, tmp_path, job):
    counts = [
        job(spark, small_dir, output=tmp_path / name).count()
        for name in ("out[1]", "out")
    ]
    assert counts[0] == counts[1] > 0
