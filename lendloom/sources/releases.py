"""Store job output as versioned, immutable releases.

A job writes its tables to a new directory and writes a completion marker last. Readers use the
latest complete directory. As a result, multiple tables are replaced atomically, a job can read the
release it is about to replace, and a crash requires no recovery. Cleanup of superseded releases is
left to the storage retention policy.

The ``_index`` directory holds one small file per version with that release's name, and must not be
deleted. The latest version is found by binary search over the index, which avoids a directory
listing regardless of the number of releases. Releases that predate the index are found by listing
and treated as the oldest.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import basename
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lendloom.errors import MissingInputError
from lendloom.runtime import collect_bounded, new_work_dir
from lendloom.sources import files
from lendloom.sources.tables import Tables

_COMPLETE_MARKER = "_COMPLETE"
_REPORT_FILE = "report.json"

MAX_REPORT_ROWS = 10_000


def collect_report_sections(
    tables: Mapping[str, DataFrame],
) -> dict[str, list[dict[str, Any]]]:
    """Collect summary tables into sections of a JSON report."""
    return {
        name: [row.asDict() for row in collect_bounded(df, MAX_REPORT_ROWS, name)]
        for name, df in tables.items()
    }


class Release(Tables):
    """The output tables of a single job run, with an optional JSON report."""

    @property
    def name(self) -> str:
        return basename(self.path)

    def write_report(self, report: dict[str, Any]) -> None:
        files.write_json(self.spark, f"{self.path}/{_REPORT_FILE}", report)

    def report(self) -> dict[str, Any]:
        return files.read_json(self.spark, f"{self.path}/{_REPORT_FILE}")


@dataclass(frozen=True)
class Releases:
    """All releases of a job, stored under one directory."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Releases:
        """Create an empty series in the shared work directory, for jobs with no output path."""
        return cls(spark, new_work_dir(spark, purpose))

    def complete(self) -> Iterator[Release]:
        """Iterate over completed releases, newest first."""
        paths = (f"{self.path}/{name}" for name in self._names())
        completed = (
            path
            for path in paths
            if files.exists(self.spark, f"{path}/{_COMPLETE_MARKER}")
        )
        return (Release(self.spark, path) for path in completed)

    def find_latest(self) -> Release | None:
        return next(self.complete(), None)

    def latest(self) -> Release:
        if release := self.find_latest():
            return release
        raise MissingInputError(f"no complete release in {self.path}")

    @contextmanager
    def publish(self) -> Iterator[Release]:
        """Yield a new release that becomes visible to readers only if the block succeeds."""
        version = self._last_number() + 1
        # If two writers pick the same version, the second fails to create the index entry. On
        # storage that cannot detect the conflict, the suffix still gives each its own directory.
        release = Release(
            self.spark, f"{self.path}/release-{version:09d}-{uuid.uuid4().hex[:8]}"
        )
        files.write_text(self.spark, self._entry(version), release.name)
        yield release
        files.write_text(self.spark, f"{release.path}/{_COMPLETE_MARKER}", "")

    def _names(self) -> Iterator[str]:
        """Yield names newest first, listing the directory only once the index is exhausted."""
        indexed_names = set()
        for version in range(self._last_number(), 0, -1):
            indexed_names.add(name := files.read_text(self.spark, self._entry(version)))
            yield name
        listed_names = files.list_names_descending(self.spark, f"{self.path}/release-*")
        yield from (name for name in listed_names if name not in indexed_names)

    def _entry(self, version: int) -> str:
        return f"{self.path}/_index/{version}"

    def _last_number(self) -> int:
        def is_unused(version: int) -> bool:
            return not files.exists(self.spark, self._entry(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )
