import random

import pytest

from tabulark.sources.delimited import Dialect, read_delimited, write_delimited
from tabulark.sources.literal import from_rows
from tests.support import assert_same_rows, collect_rows, write_gzip

SPECIAL_TOKENS = [
    "a",
    " ",
    ",",
    ";",
    '"',
    "\\",
    "\t",
    "\n",
    "\r",
    "\r\n",
    "é",
    "😀",
    "#",
    "NA",
    "\ufeff",
]


@pytest.mark.parametrize(
    "dialect, alphabet",
    [
        (Dialect(), SPECIAL_TOKENS),
        (Dialect(separator=";", null_token="NA"), SPECIAL_TOKENS),
        (Dialect(line_end="\n"), [*SPECIAL_TOKENS, "\x00"]),
    ],
)
def test_round_trip_preserves_special_characters(spark, tmp_path, dialect, alphabet):
    rng = random.Random(1)
    texts = [
        None,
        *("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(500)),
    ]
    rows = [
        (None, None),
        *((rng.choice(texts), rng.choice(texts)) for _ in range(3000)),
    ]
    write_delimited(
        from_rows(spark, rows, "a string, b string"), tmp_path / "out", dialect
    )

    null_tokens = ("", dialect.null_token)
    expected = [
        [None if value in null_tokens else value for value in row] for row in rows
    ]
    assert_same_rows(
        collect_rows(read_delimited(spark, tmp_path / "out", dialect)), expected
    )


def test_null_token_enables_numeric_type_inference(spark, tmp_path):
    path = tmp_path / "delays.csv"
    path.write_text("CODE,delay\n007,5\n010,NA\n")
    assert read_delimited(spark, path).dtypes == [
        ("CODE", "string"),
        ("delay", "string"),
    ]
    assert collect_rows(read_delimited(spark, path, infer_types=True)) == [
        (7, "5"),
        (10, "NA"),
    ]
    typed_df = read_delimited(
        spark, path, Dialect(null_token="NA"), infer_types=True, text_columns=["code"]
    )
    assert collect_rows(typed_df) == [("007", 5), ("010", None)]


def test_explicit_schema_is_applied_by_position(spark, tmp_path):
    path = tmp_path / "messages.csv"
    path.write_bytes(b'1;"a;b";0\r\nx;text;1\r\n')
    df = read_delimited(
        spark,
        path,
        Dialect(separator=";", header=False),
        schema="id int, text string, label int",
    )
    assert collect_rows(df) == [(1, "a;b", 0), (None, "text", 1)]


def test_reads_gzip_files_matching_glob(spark, tmp_path):
    for name, number in (
        ("part-1.txt.gz", 1),
        ("part-2.txt.gz", 2),
        ("other.txt.gz", 3),
    ):
        write_gzip(tmp_path / name, f"n\n{number}\n")
    assert sorted(collect_rows(read_delimited(spark, tmp_path / "part-*.txt.gz"))) == [
        ("1",),
        ("2",),
    ]


def test_schema_and_infer_types_are_mutually_exclusive(spark, tmp_path):
    with pytest.raises(ValueError, match="not both"):
        read_delimited(spark, tmp_path, schema="a int", infer_types=True)


def test_large_partition_is_split_into_files_at_record_boundaries(spark, tmp_path):
    dialect = Dialect(multiline=True)
    folder = tmp_path / "notes"
    df = spark.range(600_000, numPartitions=1).selectExpr("id", "'two\\nlines' AS note")
    write_delimited(df, folder, dialect)
    counts_df = (
        read_delimited(spark, folder, dialect)
        .groupBy("_metadata.file_name", "note")
        .count()
    )
    expected = [("two\nlines", 500_000), ("two\nlines", 100_000)]
    assert_same_rows(collect_rows(counts_df.select("note", "count")), expected)
