"""Shared fixtures for Spark sessions and input directories."""

import os
from pathlib import Path

import pytest

from tests.made_up import edge_case_tables
from tests.support import AT_SCALE, session_with, write_tables
from vouchguard.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with daylight saving, so every test also checks time zone independence."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Spark session configured so that small inputs exercise the large-input code paths."""
    return session_with(spark, AT_SCALE)


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request):
    """Parametrize a test over both Spark sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in edge_case_tables()}
    )
