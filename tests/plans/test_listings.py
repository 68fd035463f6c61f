import math

import pytest

from tabulark.plans.listings import cleaning, exploration
from tabulark.sources.datasets import LISTINGS
from tabulark.sources.tables import read_table
from tests.support import (
    collect_rows,
    sql_rows,
    is_within_sampling_error,
    write_dataset,
)


def test_explore_reports_column_types(spark, small_dir, caplog, tmp_path):
    exploration.listings_explore(spark, small_dir, output=tmp_path)
    assert (
        collect_rows(read_table(spark, tmp_path / "report"))
        == LISTINGS.load(spark, small_dir).dtypes
    )
    assert "listing_no bigint, streetnumbernumeric int" in caplog.text


def test_half_sample_is_uniform_and_preserves_values(spark, large_dir):
    listings = sql_rows(
        "SELECT listing_no, livingarea, salescloseprice FROM listings", large_dir
    )
    sample = collect_rows(exploration.listings_half_sample(spark, large_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= set(listings)
    for subset in (
        listings,
        listings[:500],
        listings[::2],
        [row for row in listings if not row[2]],
    ):
        assert is_within_sampling_error(
            len(set(subset) & set(sample)), len(subset), 0.5
        )


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_approx_quantiles_are_observed_prices_within_rank_tolerance(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    prices_query = """
        SELECT city, list(salescloseprice) FROM listings WHERE salescloseprice NOTNULL GROUP BY 1
    """
    prices = {city: sorted(values) for city, values in sql_rows(prices_query, folder)}
    estimates = exploration.city_price_quantiles_approx(spark, folder).collect()
    assert {row.city: row.n_prices for row in estimates} == {
        c: len(p) for c, p in prices.items()
    }
    for row in estimates:
        rank_tolerance = 0.01 * row.n_prices + 1
        for name, quantile in exploration.QUANTILES.items():
            min_rank = max(math.ceil(quantile * row.n_prices - rank_tolerance), 1)
            max_rank = math.floor(quantile * row.n_prices + rank_tolerance)
            assert row[name] in prices[row.city][min_rank - 1 : max_rank]


@pytest.mark.parametrize(
    "prices, reasons",
    [([5, 0, None], ["no_bounds", "no_log", "no_log"]), ([7] * 9, ["low"] * 9)],
    ids=["one price", "equal prices"],
)
def test_all_listings_are_outliers_without_price_variance(
    spark, tmp_path, prices, reasons
):
    listings = [
        {"listing_no": n, "salescloseprice": price} for n, price in enumerate(prices)
    ]
    outliers_df = cleaning.listings_price_outliers(
        spark, write_dataset(tmp_path, LISTINGS, listings)
    )
    assert [row.reason for row in sorted(outliers_df.collect())] == reasons
