"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from cellferry.settings import session_settings
from cellferry.sources.files import Location
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import LARGE_TABLE_PLANS

# Disable deadlines because load from the Spark JVM makes test timings unreliable.
hypothesis.settings.register_profile("beside_spark", deadline=None, derandomize=True)
hypothesis.settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the smallest generated dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small edge-case versions of the generated tables and return their directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def large_table_plans(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_TABLE_PLANS):
        yield


@pytest.fixture(params=["small table plans", "large table plans"])
def either_plans(request) -> None:
    """Run a test once with the default query plans and once with those for large, skewed tables."""
    if request.param == "large table plans":
        request.getfixturevalue("large_table_plans")


@pytest.fixture(params=["generated", "awkward"])
def tables_dir(request) -> str:
    """Parametrize over generated tables with default plans and edge-case tables with large-table plans."""
    if request.param == "generated":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("large_table_plans")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)
