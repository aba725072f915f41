"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from faultlens.operators.lookup import BROADCAST_SETTING
from faultlens.operators.ordered import HOT_GROUP_SETTING
from faultlens.session import build_session
from faultlens.sources.topic import FolderTopic
from tests.odd_tables import write_edge_case_tables

# Without these settings, thousands of tiny tasks spend much of their time on page faults in newly allocated memory.
SMALL_JOB_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:+UseTransparentHugePages",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session whose time zone has a half-hour UTC offset and a DST transition within the sample data."""
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        **SMALL_JOB_SETTINGS,
    }
    with build_session("faultlens-tests", "local[*]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """Return a session that forces the large-data code paths: skew handling for every group and no broadcast joins."""
    session = spark.newSession()
    session.conf.set(HOT_GROUP_SETTING, "0")
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the data folder {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Return the path to a dataset large enough to measure the accuracy of estimates and models."""
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")
