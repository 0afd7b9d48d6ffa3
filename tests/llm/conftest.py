"""Reduce partition counts for the corpus tests, whose operators run many small jobs."""

import pytest

from lendloom.runtime import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    with session_settings(spark, settings):
        yield
