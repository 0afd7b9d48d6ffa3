"""Fixtures for the shared Spark session and the sample loan books under ``TEST_DATA_DIR``."""

import os
import time

import pytest

from lendloom.plans.book import LoanBook
from lendloom.runtime import (
    BROADCAST_BYTES_SETTING,
    TASK_ROWS_SETTING,
    session_settings,
)
from lendloom.session import build_session
from lendloom.sources.releases import Releases
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def book(spark, data_dir):
    return LoanBook(spark, data_dir)


@pytest.fixture
def out(spark, tmp_path):
    return Releases(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return made_up.write_loan_book(tmp_path_factory.mktemp("small-book"))


@pytest.fixture(scope="session")
def small_book(spark, small_dir):
    return LoanBook(spark, small_dir)


@pytest.fixture(scope="session")
def small_matrix(small_book):
    """Return the small book's feature matrix, plus ZIP code and state, as a pandas DataFrame."""
    address_df = small_book.raw.select("id", "zip_code", "addr_state")
    return small_book.matrix.join(address_df, "id").toPandas()


@pytest.fixture(params=["in one task", "spread over tasks"])
def at_any_size(request, spark):
    """Run a test twice: with default settings, then forcing the distributed large-data paths."""
    distributed_settings = {
        TASK_ROWS_SETTING: "0",
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(
        spark, distributed_settings if request.param == "spread over tasks" else {}
    ):
        yield
