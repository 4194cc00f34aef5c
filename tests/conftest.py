"""Shared fixtures for the Spark session and study directories."""

import os

import pytest

from panelsmith.session import build_session
from tests.awkward import EDGE_CASE_TABLES
from tests.support import write_study


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_study():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_study():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_study(tmp_path_factory):
    return write_study(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)
