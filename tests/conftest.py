"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def root(tmp_path: Path) -> str:
    """Return a storage path that doesn't exist yet."""
    return str(tmp_path / "lake")


@pytest.fixture(scope="session")
def awkward_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory of tables containing nulls, duplicates, boundary values and malformed text."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def folder(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Return the directory of each dataset that every job is tested against: sample, edge-case and empty."""
    if request.param == "sample":
        return str(request.getfixturevalue("data_dir") / "sf0.01")
    if request.param == "awkward":
        return request.getfixturevalue("awkward_folder")
    return write_tables(tmp_path_factory.mktemp("empty"), {})
