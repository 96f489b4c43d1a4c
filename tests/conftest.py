"""Shared fixtures for the local SparkSession, input data directories and config overrides."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from homestand.operators.ordering import MAX_GROUP_ROWS_SETTING
from homestand.session import local_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so use one with a large UTC offset.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Tests are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1",
    }
    session = local_session(4, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def generated_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of all input tables, populated with the edge-case rows from :mod:`tests.odd_tables`."""
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(spark, str(data_dir))
    return str(data_dir)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values, restoring them after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def limit_groups(configure) -> Callable[[int], None]:
    """Return a function that sets the row threshold for oversized groups and disables AQE partition coalescing."""

    def set_max_group_rows(max_rows: int) -> None:
        configure(MAX_GROUP_ROWS_SETTING, max_rows)
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")

    return set_max_group_rows
