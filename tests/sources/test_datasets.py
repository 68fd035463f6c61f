"""Test that raw files and Parquet tables load the same rows. All file contents are synthetic."""

import re

import pytest
from tabulark.plans.flights.files import flight_files_catalog, flight_report_from_paths
from tabulark.plans.flights.lateness import flights_with_planes
from tabulark.plans.listings.cleaning import listings_clean
from tabulark.plans.listings.exploration import listings_explore
from tabulark.plans.voters.votes import voters_csv_load
from tabulark.sources.datasets import (
    DEPARTURES,
    FLIGHTS,
    LISTINGS,
    PLANES,
    SMS_LINES,
    SPAM_LINES,
    DatasetLocations,
)
from tabulark.sources.delimited import Dialect, write_delimited
from tabulark.sources.records import LABELLED_SMS
from tests.support import assert_same_rows, number_lines, collect_rows, session_setting


@pytest.mark.parametrize(
    "job, inputs",
    [
        (flights_with_planes, [FLIGHTS, PLANES]),
        (listings_explore, [LISTINGS]),
        (listings_clean, [LISTINGS]),
    ],
)
def test_csv_and_parquet_inputs_give_same_results(
    spark, small_dir, tmp_path, job, inputs
):
    for dataset in inputs:
        # The CSV files don't distinguish empty strings from nulls.
        df = dataset.load(spark, small_dir).replace("", None)
        df.write.parquet(str(tmp_path / "tables" / f"{dataset.name}.parquet"))
        dialect = Dialect(null_token=dataset.null_token)
        write_delimited(df, tmp_path / "files" / f"{dataset.name}.csv", dialect)
    csv_df = job(spark, tmp_path / "files")
    parquet_df = job(spark, tmp_path / "tables")
    assert csv_df.dtypes == parquet_df.dtypes
    assert_same_rows(collect_rows(csv_df), collect_rows(parquet_df))


def test_maps_header_aliases_and_assigns_record_ids(spark, tmp_path):
    content = "year,month,air_time,distance\n2014,12,NA,954\n2014,1,7,NA"
    (tmp_path / "flights.csv").write_text(content)
    flights_df = FLIGHTS.load(spark, tmp_path)
    assert flights_df.columns == [
        "record_id",
        "flight_year",
        "flight_month",
        "air_time",
        "distance",
    ]
    assert sorted(collect_rows(flights_df)) == [
        (1, 2014, 12, "NA", 954),
        (2, 2014, 1, "7", None),
    ]


def test_loads_uppercase_dotted_and_undeclared_columns(spark, tmp_path):
    (tmp_path / "listings.csv").write_text(
        "No.,CLASS,LISTPRICE,Lot.Acres\n4,01,139900,0.28\n"
    )
    listings_df = LISTINGS.load(spark, tmp_path)
    assert dict(listings_df.dtypes) == {
        "listing_no": "bigint",
        "property_class": "string",
        "listprice": "bigint",
        "lot.acres": "double",
    }
    assert collect_rows(listings_df) == [(4, "01", 139900, 0.28)]


def test_loads_voter_columns_as_strings(spark, tmp_path):
    (tmp_path / "voters.csv").write_text(
        'DATE,TITLE,VOTER_NAME\n0042,NA," a\n""b"""\n,,\n'
    )
    votes_df = voters_csv_load(spark, tmp_path)
    assert votes_df.columns == ["vote_date", "title", "voter_name"]
    assert collect_rows(votes_df) == [("0042", "NA", ' a\n"b"'), (None, None, None)]


def test_line_ids_follow_file_name_and_offset_across_input_splits(spark, tmp_path):
    folder = tmp_path / "spam_lines.txt"
    folder.mkdir()
    files = {
        "a": ["short", ""],
        "b": [f"line {n % 50}" for n in range(3000)],
        "c": ["", "last"],
    }
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines) + "\n")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        actual = collect_rows(SPAM_LINES.load(spark, tmp_path))
    assert sorted(actual) == number_lines(
        line for lines in files.values() for line in lines
    )


def test_missing_dataset_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="planes.parquet"):
        PLANES.load(spark, tmp_path)


def test_every_sms_line_is_parsed_or_rejected(spark, odd_dir):
    lines_df = SMS_LINES.load(spark, odd_dir)
    valid_pattern = re.compile(r'([0-9]{1,9});([^;"]+|"[^"]+");([01])')
    matches = {
        line_id: valid_pattern.fullmatch(line) for line_id, line in lines_df.collect()
    }
    expected = [
        (n, int(m[1]), m[2].strip('"'), int(m[3])) for n, m in matches.items() if m
    ]
    assert_same_rows(collect_rows(LABELLED_SMS.parse(lines_df)), expected)
    rejected_ids = {row.line_id for row in LABELLED_SMS.rejects(lines_df).collect()}
    assert rejected_ids == {line_id for line_id, match in matches.items() if not match}


def test_loads_from_explicit_path_regardless_of_file_name(spark, small_dir, tmp_path):
    (tmp_path / "mail.bin").write_bytes((small_dir / "spam_lines.parquet").read_bytes())
    (tmp_path / "inbox").mkdir()
    for name in ("inbox/a.parquet", "inbox/b", "inbox/_SUCCESS"):
        (tmp_path / name).write_text(name)

    def load_lines(path):
        return collect_rows(
            SPAM_LINES.load(
                spark, DatasetLocations(small_dir, spam_lines=tmp_path / path)
            )
        )

    assert load_lines("mail.bin") == collect_rows(
        SPAM_LINES.load(spark, DatasetLocations(small_dir))
    )
    for path in ("inbox", "in*/[ab]*"):
        assert sorted(load_lines(path)) == [(1, "inbox/a.parquet"), (2, "inbox/b")]
    with pytest.raises(FileNotFoundError, match="nothing"):
        load_lines("nothing*")
    with pytest.raises(FileNotFoundError, match="more input"):
        SMS_LINES.load(spark, DatasetLocations(spam_lines=tmp_path))


def test_flight_report_joins_datasets_from_separate_paths(spark, tmp_path):
    contents = {
        "flights": "dest,tailnum,distance\nA,N1,10\nA,N2,\nA,N3,5\n,,\n",
        "planes": 'tailnum,manufacturer\nN1,"Acme,\nInc"\nN2,"Acme,\nInc"\n',
        "airports": "faa,name\nA,NA\n",
    }
    for name, text in contents.items():
        (tmp_path / name[0]).write_text(text)
    paths = DatasetLocations(**{name: tmp_path / name[0] for name in contents})
    expected = [
        ("A", "Acme,\nInc", "NA", 2, 10),
        ("A", None, "NA", 1, 5),
        (None,) * 3 + (1, None),
    ]
    assert_same_rows(collect_rows(flight_report_from_paths(spark, paths)), expected)
