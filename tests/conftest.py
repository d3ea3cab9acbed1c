"""Shared pytest fixtures for the Spark session and test data directories."""

import os

import pytest

from edgeloom import build_session
from edgeloom.operators import matrix, spreading
from edgeloom.operators.adjacency import Adjacency
from tests import odd_tables
from tests.side_by_side import ParallelTestRunner


class DataDirectories(dict):
    """Map dataset names to generated directories or, on demand, to those in ``TEST_DATA_DIR``."""

    GIVEN = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}

    def __missing__(self, name):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip(
                f"set TEST_DATA_DIR to the folder that holds {self.GIVEN[name]}"
            )
        return os.path.join(os.environ["TEST_DATA_DIR"], self.GIVEN[name])


def pytest_configure(config):
    config.pluginmanager.register(ParallelTestRunner())


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("edgeloom tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data(spark, tmp_path_factory):
    """Return the test data directories, keyed by dataset name."""
    return DataDirectories(
        odd=odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.ROWS_BY_TABLE),
        empty=odd_tables.write(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def alone():
    """Run the requesting test exclusively, with no other tests in parallel."""


@pytest.fixture(params=["whole state", "changes only"])
def either_kind_of_burst(request, monkeypatch):
    """Run a test in full-state mode (small graphs) and delta mode (large, nearly converged ones)."""
    if request.param == "changes only":
        monkeypatch.setattr(spreading, "MIN_RESTING_ROWS", 0)
        monkeypatch.setattr(spreading, "MIN_RESTING_SHARE", 0)


@pytest.fixture
def on_matrix(monkeypatch):
    """Force the matrix code path for any graph size, and fail if messages are sent as rows."""
    monkeypatch.setattr(matrix, "MIN_MATRIX_EDGES", 0)
    monkeypatch.setattr(
        Adjacency, "fan_out", lambda *_: pytest.fail("messages were sent as rows")
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark SQL settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
