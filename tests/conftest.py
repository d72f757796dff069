"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from bitacora.session import start_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a session in a time zone whose DST transition skips midnight, to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def data_dir(tmp_path):
    """Create an empty directory for per-test input data."""
    (tmp_path / "data").mkdir()
    return tmp_path / "data"


@pytest.fixture
def out_dir(tmp_path):
    return tmp_path / "out"
