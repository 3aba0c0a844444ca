"""Shared fixtures for the Spark session, sample data, and config overrides that force the large-data code paths."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from deskmart.session import build_session
from deskmart.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(
        "deskmart-tests", local_cores=os.cpu_count(), settings=settings
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark options, and restore the original values after the test."""
    original_conf = {}

    def set_option(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def bytes_read(spark: SparkSession) -> Callable[[], int]:
    """Return a function that reports how many bytes the session has read from files since the test began."""
    get_statistics = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getAllStatistics

    def get_total_bytes() -> int:
        return sum(fs_stats.getBytesRead() for fs_stats in get_statistics())

    initial_bytes = get_total_bytes()
    return lambda: get_total_bytes() - initial_bytes


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.temporary(spark)
