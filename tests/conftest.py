"""Shared test fixtures. TEST_DATA_DIR points to the directory containing the sample tables."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from guildhall import Target, build_session
from guildhall.storage.scratch import SHARED_FOLDER_SETTING
from tests.support.awkward_data import generate_edge_case_tables
from tests.support.raw_tables import deliver
from tests.support.sessions import few_rows_as_many


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving time, which must not affect any result."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # The tests run thousands of tiny plans, for which the optimizing JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the code paths normally used only for large groups."""
    with few_rows_as_many(spark):
        yield


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_sample_dir() -> str:
    """Return the path to the small sample dataset."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the medium sample dataset."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to the large sample dataset."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with nulls, ties, duplicates and hot keys, and return their directory."""
    return deliver(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty source tables and return their directory."""
    return deliver(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def raw(tmp_path: Path) -> Callable[..., str]:
    """``raw(offers=[...], user=[...])`` appends rows to the test's tables and returns their directory."""
    return partial(deliver, tmp_path / "raw")


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> Target:
    """Return an empty dev target."""
    return Target(spark, str(tmp_path / "target"))
