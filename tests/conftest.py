"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from airlag.session import BROADCAST_BYTES, ROWS_PER_SLICE, build_session
from airlag.sources.outputs import OutputFolder
from tests import sample_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # Disable the JVM's optimizing compiler to speed up the suite's thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that sets Spark config values, and unset them after the test."""
    overridden_keys = set()

    def set_conf(overrides: dict[str, str]) -> None:
        overridden_keys.update(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tight_limits(settings) -> None:
    """Lower the size thresholds so small inputs exercise the large-data paths: salted joins and sliced ranking."""
    settings({BROADCAST_BYTES: "0", ROWS_PER_SLICE: "150"})


@pytest.fixture
def output(spark: SparkSession, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return sample_data.write_tables(
        tmp_path_factory.mktemp("odd"), **sample_data.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return sample_data.write_tables(tmp_path_factory.mktemp("empty"))
