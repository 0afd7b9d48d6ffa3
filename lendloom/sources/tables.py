"""Batch and streaming access to a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendloom.errors import MissingInputError
from lendloom.runtime import run_concurrently
from lendloom.sources import files

# Fixed table schemas. They avoid a schema inference job per read and let a stream start empty.
SCHEMAS = {
    "loan_scores": """
        loan_id bigint, scored_at timestamp, p_raw double, p_champion double, p_challenger double
    """,
    "loan_updates": """
        update_id bigint, loan_id bigint, updated_at timestamp, received_at timestamp,
        loan_status string, last_pymnt_d string, out_prncp double, total_rec_prncp double,
        recoveries double, collection_recovery_fee double
    """,
    "score_requests": """
        request_id bigint, caller_id bigint, sent_at timestamp, received_at timestamp, body string
    """,
    "request_outcomes": "request_id bigint, reported_at timestamp, loan_status string",
    "extract_lines": "file_id bigint, line_no bigint, csv_text string",
    "extract_manifest": """
        file_id bigint, url string, size_bytes bigint, sha256 string, rows_requested bigint,
        fetched_at timestamp
    """,
    "column_contract": """
        column_name string, column_no bigint, value_type string, category string, reason string
    """,
    "model_card": """
        model_name string, trained_at timestamp, lgd double, train_default_rate double,
        card_intercept double, tree_base double, calibration_x array<double>,
        calibration_y array<double>,
        points_scale struct<base_points double, base_odds double, points_to_double double>
    """,
    "model_features": """
        feature string, kind string, default_number double, default_level string,
        known_levels array<string>
    """,
    "model_scorecard": """
        feature string, card_rank bigint, coefficient double,
        bins array<struct<label string, low double, high double, weight double>>
    """,
    "model_trees": """
        tree_no bigint,
        nodes array<struct<
            feature string, threshold double, left_levels array<string>, missing_left boolean,
            left_node int, right_node int, leaf_value double
        >>
    """,
}


@dataclass(frozen=True)
class Tables:
    """A directory that stores each table as a file or subdirectory named ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.location(name))

    def read(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self._existing(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        location = self._existing(name)
        if files.is_file(self.spark, location):
            # The file source requires a directory or a glob, so express a single file as a glob.
            location = f"{self.path}/{{{name}}}.parquet"
        return reader.parquet(location)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new table and return a DataFrame that reads it back."""
        # Write a local DataFrame to a single file to preserve row order.
        writer = (df.coalesce(1) if df.isLocal() else df).write
        path = self.location(name)
        reader = self.spark.read.schema(df.schema)
        writer.parquet(path, partitionBy=list(partition_by) or None)
        if partition_by and not any(
            files.list_names_descending(self.spark, f"{path}/*=*")
        ):
            # An empty partitioned write creates no data files, so add one for schema inference.
            df.limit(0).write.parquet(path, mode="append")
        return reader.parquet(path)

    def write_all(
        self, dfs: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return DataFrames that read them back.

        If building a DataFrame triggers Spark jobs, pass a callable so those run concurrently too.
        """

        def write_table(name: str) -> DataFrame:
            source = dfs[name]
            return self.write(
                name, source if isinstance(source, DataFrame) else source()
            )

        written_dfs = run_concurrently(
            self.spark, *[partial(write_table, name) for name in dfs]
        )
        return dict(zip(dfs, written_dfs, strict=True))

    def _existing(self, name: str) -> str:
        if not self.has(name):
            raise MissingInputError(f"no table {name} in {self.path}")
        return self.location(name)
