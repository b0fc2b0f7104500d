"""Spark session and data directory fixtures shared by all tests."""

import os
import time

import pyarrow.parquet as pq
import pytest

from tallyhouse.schemas import INPUT_TABLES
from tallyhouse.session import build_session
from tests.builders import arrow_table, make_dirty_lines


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark converts collected timestamps to the Python process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_dir(size):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{size}"


@pytest.fixture(scope="session")
def tiny_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Create a data directory with dirty invoice lines and all other input tables empty."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, schema in INPUT_TABLES.items():
        rows = make_dirty_lines(600, seed=1) if name == "invoice_lines" else []
        pq.write_table(arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def setting(spark):
    """Override a Spark session setting for one test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
