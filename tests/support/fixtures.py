"""Pytest fixtures for the Spark session and test data directories."""

import os

import pytest

from laplake.session import start_session
from laplake.sources.lake import Lake
from tests.support.rough import write_fuzzed_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a local session in a time zone with DST. Results must not depend on the time zone."""
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def lake(spark):
    """Create an empty temporary lake."""
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return a directory of realistic tables large enough to test a model on held-out sessions."""
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Return a directory of small fuzzed tables that consist mostly of edge cases."""
    return write_fuzzed_tables(tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every table exists but is empty."""
    return write_fuzzed_tables(tmp_path_factory.mktemp("empty"), empty=True)


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
