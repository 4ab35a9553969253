"""Fixtures shared by all tests."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import example
from tests.awkward import write_edge_case_tables
from wardhouse.plans.build import build_warehouse
from wardhouse.session import create_session
from wardhouse.sources.scratch import CHECKPOINT_DIR_SETTING
from wardhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone with daylight saving time, to expose timezone-dependent behavior."""
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    os.environ.setdefault("_JAVA_OPTIONS", "-Xms2g -Xmx4g -XX:+UseParallelGC")
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample tables at scales sf0.001, sf0.01 and sf0.1."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def awkward_folder(sample_data, tmp_path_factory) -> str:
    """Return a directory of the sf0.001 tables with nulls, ties, hot keys and inconsistent formatting injected."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(sample_data / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def example_build(spark, tmp_path_factory):
    """Build the full example warehouse once and return its location and build report."""
    root = tmp_path_factory.mktemp("example")
    location = root / "warehouse"
    return location, build_warehouse(
        example.write_export(root / "raw"),
        Warehouse(spark, str(location)),
        example.AS_OF,
    )


@pytest.fixture
def built(spark, example_build, tmp_path) -> Warehouse:
    """Return a per-test copy of the example warehouse."""
    return Warehouse(spark, str(shutil.copytree(example_build[0], tmp_path / "built")))
