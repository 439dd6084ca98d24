"""Fixtures for the shared Spark session, the sample datasets and synthetic edge-case tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.helpers import LARGE_SCALE_SETTINGS, settings, start_spark
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_spark(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Make Spark plan queries as it would for large tables, for the duration of one test."""
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def supplied() -> str:
    """Return the folder of a realistic sample dataset with about 1,500 applicants."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def supplied_large() -> str:
    """Return the folder of the larger sample dataset, with about 15,000 applicants."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder of small synthetic tables covering the sources' data quality issues."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["supplied", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data folders."""
    return request.getfixturevalue(request.param)


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"
