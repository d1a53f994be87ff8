"""Shared Spark session and directory fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tidemark import Warehouse, build_session
from tidemark.runtime import MIN_SLICE_ROWS, RANGE_BYTES, SMALL_INPUT_BYTES


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A local session. The JVM's optimising JIT compiler is disabled, as it only slows the many tiny test jobs."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tidemark-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}"
            ),
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "metastore"),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """A session that forces large-table query plans (slicing, salting, staging, shuffles) on a few dozen rows.

    Its time zone observes daylight saving time, which also exposes any dependence on the session time zone.
    """
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, "0")
    session.conf.set(MIN_SLICE_ROWS, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def ranged_spark(spark) -> SparkSession:
    """A session with a small range size, so a stored table of a few thousand rows spans several key ranges."""
    session = spark.newSession()
    session.conf.set(RANGE_BYTES, "40000")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def any_spark(request) -> SparkSession:
    """Run a test with both ``spark`` and ``spark_at_scale``, for results that must not depend on the query plan."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
