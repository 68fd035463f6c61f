"""Helpers for configuring a Spark session and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from statistics import median_high
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Per-session class loaders slow down code generation, and there is only one session.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("tabulark")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Estimate total on-heap storage memory across executors; 0 until they have reported it."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [executor.totalOnHeapStorageMemory() for executor in executors]
    # The list includes the driver, which runs tasks only when it is the sole entry.
    return median_high(storage_bytes or [0]) * max(len(storage_bytes) - 1, 1)


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Actions inherit the caller's job group and scheduler pool, so they can be cancelled together.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers or max(len(actions), 1)) as pool:
        return list(pool.map(lambda action: action(), actions))
