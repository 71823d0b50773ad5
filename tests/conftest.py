"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries failed tasks once and uses a time zone with DST."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the dataset with 2,000 profiles."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small dataset with edge-case values, nulls, duplicates and hot keys."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write the edge-case tables with no rows, except for ``copy_settings``."""
    output_dir = tmp_path_factory.mktemp("empty")
    awkward_tables.write(output_dir, empty=True)
    return str(output_dir)
