"""Shared fixtures for the Spark session and sample data."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from fundlens.runtime import build_session, temporary_setting

pytest.register_assert_rewrite("tests.support")


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
    }
    session = build_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing samples of all twelve raw datasets."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    """Return the directory of the smallest sample, used to test job behaviour."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    """Return the directory of a sample large enough to measure model and estimate accuracy."""
    return sample_folder("sf0.1")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            temporary_setting(spark, name, value)
        )
