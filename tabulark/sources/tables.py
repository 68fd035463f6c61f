"""Versioned outputs that reruns can replace without deleting data.

Each write goes to a new numbered folder in ``_versions`` under the output root and is committed by
creating a marker. A run that fails mid-write therefore leaves the previous version intact.

After a table commit, the previous version's files move back to their version folder and the new
files move into the root, so any Parquet reader sees only the current rows there. ``read_table``
returns the current rows even if a run was interrupted during this swap.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabulark import filesystem
from tabulark.filesystem import PathLike
from tabulark.session import run_concurrently
from tabulark.sources.literal import from_rows
from tabulark.storage import resolve_output_folder

_COMMIT_MARKERS_DIR = "_committed"
_VERSIONS_DIR = "_versions"
_PUBLISHED_FILE_PATTERN = re.compile(r"(v\d+-[0-9a-f]{32})-(part-.*)")


class Version(NamedTuple):
    number: int
    path: str


def list_versions(spark: SparkSession, root: PathLike) -> list[Version]:
    """Return the committed versions under ``root``, oldest first."""
    return sorted(
        Version(
            int(name[1:].partition("-")[0]), filesystem.join(root, _VERSIONS_DIR, name)
        )
        for name in filesystem.list_directory(
            spark, filesystem.join(root, _COMMIT_MARKERS_DIR)
        )
        if name.startswith("v")
    )


def get_latest_version_path(spark: SparkSession, root: PathLike) -> str:
    """Return the path of the latest committed version under ``root``."""
    versions = list_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"Nothing has been stored in {root}")
    return versions[-1].path


def publish_version(
    spark: SparkSession,
    root: PathLike,
    write_fn: Callable[[str], None],
    number: int | None = None,
) -> str:
    """Write and commit the next or given version using ``write_fn``, and return its path."""
    if number is None:
        number = (
            max((version.number for version in list_versions(spark, root)), default=0)
            + 1
        )
    path = filesystem.generate_unique_path(
        filesystem.join(root, _VERSIONS_DIR), f"v{number:06d}"
    )
    write_fn(path)
    filesystem.create_marker(
        spark, filesystem.join(root, _COMMIT_MARKERS_DIR, posixpath.basename(path))
    )
    return path


def delete_version(spark: SparkSession, root: PathLike, version: Version) -> None:
    """Delete a version and its commit marker, if this run created them."""
    marker = filesystem.join(
        root, _COMMIT_MARKERS_DIR, posixpath.basename(version.path)
    )
    for path in (marker, version.path):
        filesystem.remove_if_created_this_run(spark, path)


def write_table(rows: DataFrame, root: PathLike) -> DataFrame:
    """Replace the Parquet table at ``root`` with ``rows`` and read back the new version."""
    spark = rows.sparkSession
    path = publish_version(spark, root, rows.write.parquet)
    for match in filter(
        None,
        map(_PUBLISHED_FILE_PATTERN.fullmatch, filesystem.list_directory(spark, root)),
    ):
        archive_path = filesystem.join(root, _VERSIONS_DIR, *match.groups())
        filesystem.move_file(spark, filesystem.join(root, match.string), archive_path)
    prefix = filesystem.join(root, posixpath.basename(path))
    for name in filesystem.list_directory(spark, path):
        if name.startswith("part-"):
            filesystem.move_file(spark, filesystem.join(path, name), f"{prefix}-{name}")
    return spark.read.schema(rows.schema).parquet(
        *_list_version_files(spark, root, path)
    )


def write_tables(output: PathLike | None, **tables: DataFrame) -> list[DataFrame]:
    """Replace multiple tables concurrently, each under its name in the job's output folder."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, resolve_output_folder(spark, output, name))
        for name, df in tables.items()
    ]
    return run_concurrently(spark, writes)


def write_report(
    spark: SparkSession, output: PathLike | None, rows: Iterable[Sequence], schema: str
) -> None:
    """Write a small table of run metrics to ``output/report``, if ``output`` is set."""
    if output is not None:
        write_table(
            from_rows(spark, rows, schema).coalesce(1),
            filesystem.join(output, "report"),
        )


def read_table(
    spark: SparkSession, root: PathLike, version: int | None = None
) -> DataFrame:
    """Read the latest or given version of a table written to ``root`` by ``write_table``."""
    path = (
        get_latest_version_path(spark, root)
        if version is None
        else dict(list_versions(spark, root))[version]
    )
    return spark.read.parquet(*_list_version_files(spark, root, path))


def _list_version_files(
    spark: SparkSession, root: PathLike, version_path: str
) -> list[str]:
    """List a version's files in its folder and the root. A glob makes Spark log a stack trace."""
    locations = (
        (version_path, "part-"),
        (root, f"{posixpath.basename(version_path)}-part-"),
    )
    return [
        filesystem.escape(filesystem.join(folder, name))
        for folder, prefix in locations
        for name in filesystem.list_directory(spark, folder)
        if name.startswith(prefix)
    ]
