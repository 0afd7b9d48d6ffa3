"""Helpers for running Arrow kernels with low Python worker memory overhead on executors."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendloom.llm.kernels.tasks import Kernel, each_group, then_release_memory

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    Spark's default of 10,000 rows suits small rows. With documents it produces large batches, and
    the JVM and the Python worker each hold several copies of them.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Run ``mapInArrow`` on small batches, then release the worker's unused memory."""
    use_small_batches(df.sparkSession)
    return df.mapInArrow(partial(then_release_memory, kernel), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Emulate ``applyInArrow`` for an integer key without starting a second worker pool."""
    sorted_df = df.repartition(key).sortWithinPartitions(key)
    return map_batches(sorted_df, partial(each_group, key, func), schema)
