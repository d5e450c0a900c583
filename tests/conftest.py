"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from larder.session import start_session
from tests.odd_rows import write_dirty_tables


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, so favor fast JIT compilation and small allocations.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.unix.domain.socket.enabled": "true",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_data(small_data, tmp_path_factory) -> str:
    """The smallest dataset with extra nulls, duplicates, skewed keys and handwritten edge-case rows."""
    return write_dirty_tables(small_data, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session", params=["data", "rough_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)
