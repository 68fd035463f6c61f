import inspect

import pytest

from tabulark.cli import main
from tabulark.jobs import discover_jobs
from tabulark.sources.delimited import MULTILINE_SETTING
from tabulark.sources.tables import read_table
from tests.support import session_setting


def test_list_shows_every_job_with_one_line_summary(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(
        inspect.getdoc(job).splitlines()[0].endswith(".")
        for job in discover_jobs().values()
    )


def test_describe_shows_job_options(capsys):
    main(["describe", "listings_half_sample"])
    assert "--set fraction=0.5" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_run_shows_preview_and_passes_options(small_dir, capsys):
    main(
        [
            "run",
            "shortest_flight_from_origin",
            str(small_dir),
            "--set",
            "origin=nowhere",
        ]
    )
    assert "|0|NULL|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "job, file, content, option, shown",
    [
        (
            "voters_csv_load",
            "voters",
            "a;b\n1;2\n",
            "dialect={'separator': ';'}",
            "|1|2|",
        ),
    ],
)
def test_run_preserves_option_types(
    tmp_path, capsys, job, file, content, option, shown
):
    (tmp_path / f"{file}.csv").write_text(content)
    main(["run", job, str(tmp_path), "--set", option])
    assert shown in capsys.readouterr().out.replace(" ", "")


def test_conf_flag_sets_session_config(spark, small_dir):
    with session_setting(spark, MULTILINE_SETTING, "true"):
        main(
            [
                "run",
                "flights_preview",
                str(small_dir),
                "--conf",
                f"{MULTILINE_SETTING}=false",
            ]
        )
        assert spark.conf.get(MULTILINE_SETTING) == "false"


@pytest.mark.usefixtures("spark")
def test_input_flag_sets_dataset_path(tmp_path, capsys):
    (tmp_path / "ratings.csv").write_text("1,7,4\n2,7,5\n")
    main(
        [
            "run",
            "item_rating_totals",
            "--input",
            f"rating_lines={tmp_path / 'ratings.csv'}",
        ]
    )
    assert "|7|2|9.0|" in capsys.readouterr().out.replace(" ", "")


def test_run_writes_result_and_quarantine_tables(spark, tmp_path):
    (tmp_path / "point_lines.txt").write_text("1\t2\nbroken\n3\t4\n")
    main(["run", "points_load", str(tmp_path), "--output", str(tmp_path / "out")])
    counts = [
        read_table(spark, tmp_path / "out" / name).count()
        for name in ("result", "quarantine")
    ]
    assert counts == [2, 1]


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "."], ["long_flights", ".", "--set", "a=1"]]
)
def test_run_rejects_unknown_job_or_option(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
