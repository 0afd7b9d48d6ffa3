"""A Parquet table with one row per key, maintained by streaming upserts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from lendloom.operators.reshape import get_latest_per_key
from lendloom.runtime import create_small_df
from lendloom.sources.releases import Release, Releases


class _Run(NamedTuple):
    """A sorted run of rows with unique keys. Its path is relative to the releases directory."""

    path: str
    rows: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table where each upsert publishes only the changed rows, as a new run.

    Later runs override earlier ones for the same key. Runs are compacted once ``merge_at`` of
    similar size have accumulated, and a run is rewritten only when the newer runs together are at
    least as large. Upsert cost therefore scales with the changes rather than the table size.
    Upserts are idempotent. The latest release's report lists the active runs. Files are sorted by
    key, so a filter on a few keys reads only the Parquet pages that may contain them.
    """

    releases: Releases
    key: str
    schema: str
    merge_at: int = 10

    def read(self) -> DataFrame:
        return self._merge(self._runs())

    def upsert(self, updates_df: DataFrame) -> None:
        with self.upserting(updates_df):
            pass

    @contextmanager
    def upserting(self, updates_df: DataFrame) -> Iterator[tuple[Release, DataFrame]]:
        """Yield the uncommitted release and upserted rows so related tables can commit with them."""
        runs = self._runs()
        with self.releases.publish() as release:
            changes_df = release.write(
                "changes", updates_df.sortWithinPartitions(self.key)
            )
            runs.append(_Run(f"{release.name}/changes.parquet", changes_df.count()))
            if runs_to_compact := self._due(runs):
                compacted_df = release.write(
                    "merged", self._merge(runs_to_compact).orderBy(self.key)
                )
                runs[-len(runs_to_compact) :] = [
                    _Run(f"{release.name}/merged.parquet", compacted_df.count())
                ]
            release.write_report({"runs": runs})
            yield release, changes_df

    def _runs(self) -> list[_Run]:
        latest_release = self.releases.find_latest()
        return (
            [_Run(*run) for run in latest_release.report()["runs"]]
            if latest_release
            else []
        )

    def _due(self, runs: list[_Run]) -> list[_Run]:
        """Return the runs to compact, or an empty list if none qualify.

        Selects the longest suffix of at least ``merge_at`` runs whose oldest run has no more rows
        than the newer ones combined.
        """
        suffixes = (runs[start:] for start in range(len(runs) - self.merge_at + 1))
        return next(
            (
                suffix
                for suffix in suffixes
                if 2 * suffix[0].rows <= sum(r.rows for r in suffix)
            ),
            [],
        )

    def _merge(self, runs: list[_Run]) -> DataFrame:
        spark = self.releases.spark
        if not runs:
            return create_small_df(spark, [], self.schema)
        base_path, *change_paths = (f"{self.releases.path}/{run.path}" for run in runs)
        base_df = spark.read.schema(self.schema).parquet(base_path)
        if not change_paths:
            return base_df
        # Release directories are numbered, so sorting by file path orders runs by recency.
        changes_df = (
            spark.read.schema(self.schema)
            .parquet(*change_paths)
            .select("*", "_metadata.file_path")
        )
        latest_df = get_latest_per_key(changes_df, [self.key], ["file_path"]).drop(
            "file_path"
        )
        return base_df.join(latest_df, self.key, "left_anti").unionByName(latest_df)
