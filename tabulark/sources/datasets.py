"""Input dataset definitions and path resolution.

A dataset named ``flights`` is read from ``flights.parquet`` if it exists, and otherwise from
``flights.csv`` or ``flights.txt``. Each may be a file or a folder of files, optionally compressed.
Every job also accepts ``DatasetLocations`` instead of an input folder to override dataset paths.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tabulark import filesystem
from tabulark.filesystem import PathLike
from tabulark.sources.delimited import Dialect, read_delimited, cast_to_schema
from tabulark.sources.lines import read_lines, with_file_order_row_number

_PARQUET_MAGIC = b"PAR1"


class DatasetLocations(os.PathLike):
    """Per-dataset path overrides (file, folder or glob), with a default folder for the rest.

    File names are arbitrary: the format, Parquet or raw text, is detected from the content.
    """

    def __init__(self, folder: PathLike | None = None, **paths: PathLike) -> None:
        self.folder = folder
        self.paths = {name: os.fspath(path) for name, path in paths.items()}

    def __fspath__(self) -> str:
        if self.folder is None:
            raise FileNotFoundError(
                f"The job needs more input than {sorted(self.paths)}"
            )
        return os.fspath(self.folder)


@dataclass(frozen=True)
class Dataset:
    """A raw text dataset with one record per line."""

    name: str
    columns: str = "line_id bigint, line string"

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def load(self, spark: SparkSession, data_dir: PathLike) -> DataFrame:
        """Load the dataset from its path override or the input folder, detecting the format."""
        if (path := self.own_location(data_dir)) is not None:
            if not filesystem.glob_paths(spark, path):
                raise FileNotFoundError(f"There are no files of {self.name} at {path}")
            is_parquet = (
                filesystem.read_leading_bytes(spark, path, len(_PARQUET_MAGIC))
                == _PARQUET_MAGIC
            )
            return (
                spark.read.parquet(path) if is_parquet else self.read_files(spark, path)
            )
        parquet_path = filesystem.join(data_dir, f"{self.name}.parquet")
        if filesystem.glob_paths(spark, parquet_path):
            return spark.read.parquet(parquet_path)
        if filesystem.glob_paths(spark, self.raw_files(data_dir)):
            return self.read_files(spark, self.raw_files(data_dir))
        raise FileNotFoundError(
            f"{os.fspath(data_dir)} has no {self.name}.parquet, .csv or .txt"
        )

    def stream(
        self, spark: SparkSession, data_dir: PathLike, files_per_batch: int
    ) -> DataFrame:
        """Read the dataset's Parquet files as a stream, using the declared schema."""
        reader = spark.readStream.schema(self.columns).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # A glob pattern lets the path be either a single file or a folder.
        path = self.own_location(data_dir) or filesystem.join(
            data_dir, self.name + ".{parquet}"
        )
        return reader.parquet(path)

    def raw_files(self, data_dir: PathLike) -> str:
        """Return the glob pattern for the dataset's raw files."""
        default_pattern = self.name + ".{csv,txt}{,.gz,.bz2}"
        return self.own_location(data_dir) or filesystem.join(data_dir, default_pattern)

    def own_location(self, data_dir: PathLike) -> str | None:
        """Return the path override for this dataset, if any."""
        return (
            data_dir.paths.get(self.name)
            if isinstance(data_dir, DatasetLocations)
            else None
        )

    def read_files(self, spark: SparkSession, path: PathLike) -> DataFrame:
        """Read the dataset from raw files."""
        return read_lines(spark, path)


@dataclass(frozen=True)
class CsvDataset(Dataset):
    """A dataset of CSV files with a header row.

    Attributes:
        numbered_by: The row number column, generated in file order if missing from the input.
        null_token: The string that represents a null value.
        infer_types: Whether to infer column types, including those of undeclared columns.
        headers: A mapping from lowercase header aliases to column names.
    """

    numbered_by: str | None = None
    null_token: str = ""
    infer_types: bool = False
    headers: Mapping[str, str] = field(default_factory=dict)

    def read_files(
        self,
        spark: SparkSession,
        path: PathLike,
        dialect: Dialect | None = None,
        *,
        infer_types: bool = False,
    ) -> DataFrame:
        """Read the dataset from CSV, always casting declared columns to their schema types."""
        infer_types = infer_types or self.infer_types
        dialect = dialect or Dialect(null_token=self.null_token)
        schema = self.schema
        text_columns = {
            column.name for column in schema if column.dataType == StringType()
        }
        text_columns |= {
            header for header, name in self.headers.items() if name in text_columns
        }
        df = read_delimited(
            spark, path, dialect, infer_types=infer_types, text_columns=text_columns
        )
        names = [
            self.headers.get(header.lower(), header.lower()) for header in df.columns
        ]
        if self.numbered_by is not None and self.numbered_by not in names:
            df, names = with_file_order_row_number(df, self.numbered_by), [
                self.numbered_by,
                *names,
            ]
        return cast_to_schema(df.toDF(*names), schema)


AIRPORTS = CsvDataset(
    "airports",
    "faa string, airport_name string, lat double, lon double, alt int, tz int",
    headers={"name": "airport_name"},
)
FLIGHTS = CsvDataset(
    "flights",
    "record_id bigint, flight_year int, flight_month int, flight_day int, dep_time string,"
    " dep_delay string, arr_delay string, carrier string, tailnum string, flight int,"
    " origin string, dest string, air_time string, distance int",
    numbered_by="record_id",
    headers={"year": "flight_year", "month": "flight_month", "day": "flight_day"},
)
PLANES = CsvDataset(
    "planes",
    "tailnum string, year_built string, manufacturer string, plane_model string, engines int,"
    " seats int",
    headers={"year": "year_built", "model": "plane_model"},
)
DEPARTURES = CsvDataset(
    "departures",
    "record_id bigint, mon int, dom int, dow int, carrier string, flight int, org string,"
    " mile int, depart double, duration int, delay int",
    numbered_by="record_id",
    null_token="NA",
)
LISTINGS = CsvDataset(
    "listings",
    "listing_no bigint, streetnumbernumeric int, streetaddress string, unitnumber string,"
    " city string, property_class string, listprice bigint, salescloseprice bigint,"
    " livingarea int, bedrooms int, yearbuilt int, assumablemortgage string, remarks string",
    numbered_by="listing_no",
    infer_types=True,
    headers={"no.": "listing_no", "class": "property_class"},
)
VOTERS = CsvDataset(
    "voters",
    "vote_date string, title string, voter_name string",
    headers={"date": "vote_date"},
)

NON_SPAM_LINES = Dataset("non_spam_lines")
PEOPLE_LINES = Dataset("people_lines")
POINT_LINES = Dataset("point_lines")
RATING_LINES = Dataset("rating_lines")
SMS_LINES = Dataset("sms_lines")
SPAM_LINES = Dataset("spam_lines")
