"""Common output directory, checkpoint and state store setup for streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendloom.runtime import is_local, session_settings
from lendloom.sources.releases import Releases

# Duplicate and late rows can arrive at any time and must still be handled correctly, so streams use
# no watermark and state never expires. RocksDB keeps state on disk and checkpoints only changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its output and checkpoint under ``path`` and resumes from there.

    With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Without one, it
    processes all available data and then stops.
    """

    spark: SparkSession
    path: str
    interval: str | None = None

    def _series(self, name: str) -> Releases:
        return Releases(self.spark, f"{self.path}/{name}")

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        settings = dict(STATE_STORE_SETTINGS)
        if is_local(self.spark):
            # Each partition opens a state store, and local mode needs at most one per core.
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            n_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(
                min(shuffle_partitions, n_cores)
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_settings(self.spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.path}/checkpoint"
            )
