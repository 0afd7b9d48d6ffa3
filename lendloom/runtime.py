"""Cluster-safe utilities: reliable checkpoints, size-checked collects and concurrent jobs."""

from __future__ import annotations

import gc
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from lendloom.errors import LendloomError, SizeLimitError
from lendloom.functions import sql

MAX_CONCURRENT_JOBS = 8

# Session settings for the maximum number of aggregated rows sorted in a single task and the maximum
# broadcast size in bytes. Above either limit, operators fall back to a fully distributed plan.
TASK_ROWS_SETTING = "spark.lendloom.maxRowsPerTask"
BROADCAST_BYTES_SETTING = "spark.lendloom.maxBroadcastBytes"
_DEFAULT_LIMITS = {TASK_ROWS_SETTING: 250_000, BROADCAST_BYTES_SETTING: 32 << 20}

# Number of salt buckets per join key in a shuffled lookup, to spread skewed keys across tasks.
LOOKUP_SALTS = 1024

# With less input than this per core, Spark leaves cores idle.
_BYTES_PER_CORE = 32 << 20


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all executors share this machine's disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that outlives any executor, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise LendloomError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="lendloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/lendloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow DataFrame so its rows and partitions survive executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def get_size_limit(spark: SparkSession, setting: str) -> int:
    """Return the configured value of a size limit setting, or its default."""
    return int(spark.conf.get(setting, str(_DEFAULT_LIMITS[setting])))


def checkpoint_and_check_size(frame: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed DataFrame and whether it is within the per-task row limit."""
    checkpointed_df = checkpoint(frame)
    return checkpointed_df, checkpointed_df.count() <= get_size_limit(
        frame.sparkSession, TASK_ROWS_SETTING
    )


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Checkpoint a join's narrow side and broadcast it if small, to avoid shuffling the other."""
    checkpointed_df = checkpoint(frame)
    return (
        broadcast(checkpointed_df)
        if fits_broadcast(checkpointed_df)
        else checkpointed_df
    )


def fits_broadcast(frame: DataFrame) -> bool:
    """Check the estimated size, including string and nested values, against the broadcast limit."""
    size_exprs = [str(8 + 8 * len(frame.columns))]
    for field in frame.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({sql.name(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(
                f"coalesce(4L * octet_length(to_json({sql.name(field.name)})), 0)"
            )
    [(size_bytes,)] = frame.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).collect()
    return size_bytes <= get_size_limit(frame.sparkSession, BROADCAST_BYTES_SETTING)


def join_lookup(df: DataFrame, lookup_df: DataFrame, *join_keys: str) -> DataFrame:
    """Left-join a lookup table that has one row per key, handling key skew in ``df``.

    A small lookup table is broadcast. Otherwise ``df`` is salted by a hash of its integer columns,
    and each lookup row is replicated only for the salts that occur with its key. The salted join
    reads ``df`` twice, so it should already be materialized.
    """
    checkpointed_df = checkpoint(lookup_df)
    if fits_broadcast(checkpointed_df):
        return df.join(broadcast(checkpointed_df), list(join_keys), "left")
    integer_cols = [
        sql.name(f.name) for f in df.schema if isinstance(f.dataType, IntegralType)
    ]
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(lit(0), *integer_cols), lit(LOOKUP_SALTS))
    )
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(checkpointed_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], "left").drop("_salt")


def repartition_if_small(frame: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition ``frame`` across all cores if ``source_df`` is small, or return it unchanged.

    Spark sizes tasks by bytes rather than CPU cost, so it would otherwise parse a few megabytes of
    compressed text in a single task.
    """
    if frame.isStreaming:
        return frame
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    paths = [unquote(path) for path in source_df.inputFiles()]
    if not 0 < len(paths) < num_cores:
        return frame
    file_sizes = (
        frame.sparkSession.read.format("binaryFile")
        .load(paths)
        .select("length")
        .collect()
    )
    is_small = sum(row.length for row in file_sizes) < num_cores * _BYTES_PER_CORE
    return frame.repartition(num_cores) if is_small else frame


def materialize(
    frame: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a wide DataFrame as Parquet to enable column pruning and predicate pushdown."""
    path = new_work_dir(frame.sparkSession, prefix)
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of an iterative fit, then unpersist it."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def release_finished_jobs(sc: SparkContext) -> None:
    """Run Python and JVM garbage collection to free the closures and results of finished jobs.

    Spark retains them until GC runs, so a loop of many short jobs would otherwise fill the JVM heap.
    """
    gc.collect()
    sc._jvm.System.gc()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising ``SizeLimitError`` above ``max_rows`` instead of truncating."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise SizeLimitError(f"{description}: more than {max_rows:,} rows")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows via Arrow, so the optimizer knows its exact size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct)


def run_timed(func: Callable[..., Any], *args: Any) -> tuple[Any, float]:
    """Call ``func`` and return its result and the elapsed seconds, rounded to one decimal."""
    start_time = time.monotonic()
    return func(*args), round(time.monotonic() - start_time, 1)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Submit independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
