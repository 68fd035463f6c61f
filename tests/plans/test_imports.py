"""Test that ingestion either stores each raw line as a typed row or quarantines it unchanged."""

import pytest

from tabulark.plans.people.validation import people_validated_import
from tabulark.plans.points.clusters import points_load
from tabulark.plans.ratings.summaries import ratings_load
from tabulark.sources.datasets import PEOPLE_LINES, POINT_LINES, RATING_LINES
from tabulark.sources.tables import read_table
from tests.support import collect_rows


@pytest.mark.parametrize(
    "job, dataset, table",
    [
        (people_validated_import, PEOPLE_LINES, "people"),
        (points_load, POINT_LINES, "points"),
        (ratings_load, RATING_LINES, "ratings"),
    ],
)
def test_rerun_overwrites_output_and_quarantine(
    spark, small_dir, odd_dir, tmp_path, job, dataset, table
):
    for folder in (small_dir, odd_dir):
        job(spark, folder, output=tmp_path)
    lines_by_id = dict(dataset.load(spark, odd_dir).collect())
    accepted, rejected = (
        read_table(spark, tmp_path / name).collect() for name in (table, "quarantine")
    )
    assert sorted(row.line_id for row in accepted + rejected) == sorted(lines_by_id)
    assert rejected and all(row.line == lines_by_id[row.line_id] for row in rejected)


def test_people_csv_import_quarantines_invalid_rows_with_reason(spark, tmp_path):
    # Synthetic records, not real people.
    (tmp_path / "people_lines.csv").write_text(
        '"Cole, Ann",31,Aton\nBo,old,Bton\nCy,4\n'
    )
    people_validated_import(spark, tmp_path, output=tmp_path)
    assert collect_rows(read_table(spark, tmp_path / "people")) == [
        (1, "Cole, Ann", 31, "Aton")
    ]
    assert sorted(collect_rows(read_table(spark, tmp_path / "quarantine"))) == [
        (2, "Bo,old,Bton", "bad_age"),
        (3, "Cy,4", "malformed"),
    ]
