"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory of sample tables for each scale factor."""

import os

import pytest

from lorehouse.session import build_session
from lorehouse.sources.lake import Lake
from lorehouse.sources.warehouse import Warehouse
from tests.awkward import EdgeCaseDataGenerator
from tests.catalogue import write_tables
from tests.comparing import as_on_a_large_cluster


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Some tests simulate shuffle output loss in every job, which can exceed Spark's default stage retry limit.
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write edge-case tables and return their directory. Set ``AWKWARD_SEED`` to generate different data."""
    tables = EdgeCaseDataGenerator(int(os.environ.get("AWKWARD_SEED", "0"))).tables()
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_cluster(spark):
    with as_on_a_large_cluster(spark):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
