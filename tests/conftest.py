"""Shared fixtures for the Spark session and test data directories."""

import logging
import os
from pathlib import Path

import pytest

from tabulark.session import build_session
from tests import odd_tables
from tests.support import get_query_plan, session_setting, write_dataset


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "6g",
        # As on a cluster, tasks cannot import the package from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    logging.getLogger("tabulark").setLevel(logging.INFO)
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for dataset, rows in odd_tables.TABLES:
        write_dataset(data_dir, dataset, rows)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for dataset, _ in odd_tables.TABLES:
        write_dataset(data_dir, dataset, [])
    return data_dir


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test partitions are not merged into one."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the query plans of writes and checkpoints, which the final plan does not show."""
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan(method):
        def wrapper(df):
            plans.append(get_query_plan(df))
            return method(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", capture_plan(dataframe_cls.checkpoint)
    )
    return plans
