from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyward.sources.warehouse import Warehouse
from tests.sample_data import make_dirty_tables, write_tables
from tests.support import LARGE_DATA_SETTINGS, create_local_session, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_dirty_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def large_routes(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_route(request: pytest.FixtureRequest) -> None:
    """Run a test twice: on the code path for small data and on the one for large, skewed data."""
    if request.param == "large":
        request.getfixturevalue("large_routes")
