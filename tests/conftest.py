"""Shared fixtures for the Spark session and source directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stormsieve.operators.sizing import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from stormsieve.session import build_session
from tests.odd_tables import DICTIONARY, generate_retail_rows, generate_telemetry_rows
from tests.support import write_dictionary, write_logs, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the time zone. This one has a DST transition in the test data.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small tables exercise the plans for large data."""
    settings = {
        ROWS_PER_TASK_SETTING: "40",
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["usual_limits", "tiny_limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    """Run a test once with the plans for small data and once with those for large data."""
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")


@pytest.fixture(scope="session")
def sample_source() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(
        tmp_path_factory.mktemp("odd"),
        **generate_retail_rows(),
        **generate_telemetry_rows(),
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def source(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_source")


@pytest.fixture(scope="session")
def odd_logs(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_logs(
        tmp_path_factory.mktemp("logs"), generate_telemetry_rows()["log_lines"]
    )


@pytest.fixture(scope="session")
def odd_dictionary(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dictionary(
        tmp_path_factory.mktemp("dictionary") / "names.csv", DICTIONARY
    )
