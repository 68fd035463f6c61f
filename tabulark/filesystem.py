"""Path utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

PathLike = str | os.PathLike[str]

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

# Only paths registered here may be deleted.
_paths_created_this_run: set[str] = set()


def join(directory: PathLike, *parts: str) -> str:
    """Join path components onto a directory path or URI."""
    return posixpath.join(os.fspath(directory), *parts)


def escape(path: PathLike) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a pattern."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", os.fspath(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of files and directories matching a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_directory(spark: SparkSession, directory: PathLike) -> list[str]:
    """Return a directory's sorted entry names, or ``[]`` if it is missing. Globs are not expanded."""
    fs, hadoop_path = _resolve_hadoop_path(spark, os.fspath(directory))
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def read_leading_bytes(spark: SparkSession, pattern: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from the first non-empty data file found for a glob pattern.

    Matching directories are searched recursively. Returns empty bytes if no file is found.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)

    def find_first_data_file(statuses):
        for status in statuses:
            if status.getPath().getName().startswith(("_", ".")):
                continue
            candidate = (
                find_first_data_file(fs.listStatus(status.getPath()))
                if status.isDir()
                else status
            )
            if candidate is not None and candidate.getLen():
                return candidate
        return None

    file_status = find_first_data_file(fs.globStatus(hadoop_path) or [])
    if file_status is None:
        return b""
    with closing(fs.open(file_status.getPath())) as stream:
        return bytes(stream.readNBytes(num_bytes))


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def move_file(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file within the same file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"Could not move {source} to {destination}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()
    _paths_created_this_run.add(path)


def generate_unique_path(parent: PathLike, prefix: str) -> str:
    """Generate a unique path under ``parent`` and register it as created by this run."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    _paths_created_this_run.add(path)
    return path


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    temp_dir = generate_unique_path(parent, prefix)
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def remove_if_created_this_run(spark: SparkSession, path: str) -> None:
    """Delete a path only if this run created it as a marker or via ``generate_unique_path``."""
    if path in _paths_created_this_run:
        _paths_created_this_run.discard(path)
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
