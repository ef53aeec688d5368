"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from quotemill.session import build_session, setting
from tests.building import write_tables
from tests.settings import NON_UTC_SETTINGS, SMALL_TASK_SETTINGS
from tests.unruly_feed import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "work"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("unruly"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    yield from _with_settings(spark, SMALL_TASK_SETTINGS)


@pytest.fixture
def foreign_zone(spark: SparkSession) -> Iterator[None]:
    yield from _with_settings(spark, NON_UTC_SETTINGS)


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(setting(spark, key, value))
        yield
