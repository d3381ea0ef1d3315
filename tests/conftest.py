"""Shared fixtures for Spark sessions and input data directories."""

import os
import uuid

import pytest
from pyspark.sql import SparkSession

from landfall import settings
from landfall.session import session_builder
from landfall.sources.warehouse import Warehouse
from tests import awkward
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a small local session that retries a failed task once.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    return (
        session_builder("landfall-tests")
        .master("local[*,2]")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC -Xmn400m")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Create a session that forces the code paths for large data.

    Broadcast joins and partition coalescing are disabled, and the hot key threshold and per-task
    edge limit are low. ANSI mode is also off, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_THRESHOLD_CONF, "0")
    session.conf.set(settings.HOT_KEY_THRESHOLD_CONF, "10")
    session.conf.set(settings.MAX_EDGES_PER_TASK_CONF, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor to its sample data directory."""
    return lambda scale="sf0.01": f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the small edge case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write every input table with no rows and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse at a path that requires quoting."""
    return Warehouse(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "the team's tables")
    )
