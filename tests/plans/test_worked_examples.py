"""Test the basic jobs on small inputs whose results can be verified by hand."""

from tabulark.plans.flights import reports
from tabulark.plans.listings.addresses import address_self_join
from tabulark.plans.messages import mail
from tabulark.plans.ratings import summaries
from tabulark.sources.datasets import (
    FLIGHTS,
    LISTINGS,
    NON_SPAM_LINES,
    RATING_LINES,
    SPAM_LINES,
)
from tests.support import number_lines, collect_rows, write_dataset

PAIRS = [(1, 2), (3, 4), (3, 6), (4, 5)]


def values(df, column):
    return [row[column] for row in df.collect()]


def test_distance_reports_filter_limit_aggregate_and_sort(spark, tmp_path):
    write_dataset(
        tmp_path, FLIGHTS, [{"record_id": n, "distance": n} for n in range(1, 11)]
    )
    cubes_df = reports.even_distance_cubes(spark, tmp_path)
    assert values(cubes_df, "distance_cubed") == [8, 64, 216, 512, 1000]
    assert values(reports.flights_preview(spark, tmp_path, count=2), "distance") == [
        1,
        2,
    ]
    assert collect_rows(reports.flight_distance_total(spark, tmp_path)) == [
        (10, 10, 55, 5.5)
    ]
    sorted_df = reports.flights_sorted_by_distance(spark, tmp_path)
    assert values(sorted_df, "distance") == list(range(10, 0, -1))


def test_tokenizes_and_unions_mail_lines(spark, tmp_path):
    # Synthetic messages.
    write_dataset(tmp_path, SPAM_LINES, number_lines(["act now", "you have won"]))
    write_dataset(tmp_path, NON_SPAM_LINES, number_lines(["act now", "see you"]))
    assert values(mail.mail_words(spark, tmp_path), "word") == [
        "act",
        "now",
        "you",
        "have",
        "won",
    ]
    assert values(mail.mail_labelled_union(spark, tmp_path), "label") == [1, 1, 0, 0]


def test_sums_counts_and_collects_values_by_key(spark, tmp_path):
    write_dataset(
        tmp_path, RATING_LINES, number_lines(f"9,{key},{value}" for key, value in PAIRS)
    )
    totals_df = summaries.item_rating_totals(spark, tmp_path).drop("mean_rating")
    assert sorted(collect_rows(totals_df)) == [(1, 1, 2), (3, 2, 10), (4, 1, 5)]

    write_dataset(
        tmp_path, RATING_LINES, number_lines(f"{key},{value},1" for key, value in PAIRS)
    )
    item_lists_df = summaries.user_item_lists(spark, tmp_path)
    assert sorted(collect_rows(item_lists_df)) == [
        (1, [2], 1),
        (3, [4, 6], 2),
        (4, [5], 1),
    ]


def test_self_join_returns_all_ordered_pairs_for_duplicate_key(spark, tmp_path):
    listings = [
        {"streetaddress": str(key), "listing_no": value} for key, value in PAIRS
    ]
    pairs_df = address_self_join(spark, write_dataset(tmp_path, LISTINGS, listings))
    expected = [(2, 2), (4, 4), (4, 6), (5, 5), (6, 4), (6, 6)]
    assert sorted(collect_rows(pairs_df.select("left_no", "right_no"))) == expected


def test_lookup_keeps_latest_value_per_key(spark, tmp_path):
    flights = [
        {"record_id": n, "tailnum": str(k), "dest": str(v)}
        for n, (k, v) in number_lines(PAIRS)
    ]
    lookup_df = reports.plane_last_destination(
        spark, write_dataset(tmp_path, FLIGHTS, flights)
    )
    assert dict(lookup_df.select("tailnum", "dest").collect()) == {
        "1": "2",
        "3": "6",
        "4": "5",
    }
