"""Streaming jobs over scoring requests: loan decisions and hourly service health metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, expr
from pyspark.sql.streaming import StreamingQuery

from lendloom.functions.dates import utc_hour
from lendloom.models.bundle import Model
from lendloom.operators.applications import DECISION_COLUMNS, decide
from lendloom.operators.requests import parse_requests
from lendloom.sources.keyed_table import KeyedTable
from lendloom.sources.model_store import load_model, save_model
from lendloom.streaming.base import StreamJob

_ENVELOPE_COLUMNS = ("request_id", "caller_id", "received_at")
_RESPONSE_COLUMNS = (*DECISION_COLUMNS, "reason_details")
_MONITORED_COLUMNS = ("recommendation", "probability_of_default", "fields_defaulted")

_RESPONSE_SCHEMA = """
    request_id bigint, caller_id bigint, received_at timestamp, probability_of_default double,
    breakeven_probability double, expected_value double, recommendation string,
    scorecard_points double, fields_supplied int, fields_defaulted int, reasons array<string>,
    model_trained_at timestamp,
    reason_details array<struct<feature string, bin_label string, points_lost double>>,
    body string, errors array<string>, outcome string
"""
_HOURLY_HEALTH_SCHEMA = """
    hour_start timestamp, n_requests bigint, n_invalid bigint, n_late bigint, n_approved bigint,
    mean_probability double, mean_fields_defaulted double
"""


class _PinnedModelStream(StreamJob):
    """A stream that pins the model from its first run and ignores any model passed on restart."""

    def _answered(
        self, requests_df: DataFrame, model: Model, response_cols: Sequence[str]
    ) -> DataFrame:
        """Return deduplicated requests with ``response_cols``, which are null for invalid ones."""
        if pinned_release := self._series("model").find_latest():
            model = load_model(pinned_release)
        else:
            with self._series("model").publish() as release:
                save_model(model, release)
        keep_cols = [*requests_df.columns, "is_valid", "errors"]
        response_exprs = [
            f"IF(is_valid, {name}, NULL) AS {name}" for name in response_cols
        ]
        return decide(
            parse_requests(requests_df), model, keep_cols, answers=response_cols
        ).selectExpr(*keep_cols, *response_exprs)


class DecisionStream(_PinnedModelStream):
    """Processes each request exactly once, even with duplicate or late delivery.

    Decisions and quarantined requests are two partitions of one file sink, so they commit together.
    """

    def start(self, requests_df: DataFrame, model: Model) -> StreamingQuery:
        responses_df = self._answered(requests_df, model, _RESPONSE_COLUMNS).selectExpr(
            *_ENVELOPE_COLUMNS,
            *_RESPONSE_COLUMNS,
            "IF(is_valid, NULL, body) AS body",
            "errors",
            "IF(is_valid, 'decided', 'quarantined') AS outcome",
        )
        writer = responses_df.writeStream.format("parquet").partitionBy("outcome")
        return self._start(writer.option("path", f"{self.path}/answers"))

    def decisions(self) -> DataFrame:
        return self._answers("decided").select(*_ENVELOPE_COLUMNS, *_RESPONSE_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._answers("quarantined").select(*_ENVELOPE_COLUMNS, "body", "errors")

    def _answers(self, outcome: str) -> DataFrame:
        responses_df = self.spark.read.schema(_RESPONSE_SCHEMA).parquet(
            f"{self.path}/answers"
        )
        return responses_df.filter(col("outcome") == outcome)


class RequestHealthStream(_PinnedModelStream):
    """Maintains hourly metrics on volume, invalid and late requests, approvals and defaults."""

    def start(self, requests_df: DataFrame, model: Model) -> StreamingQuery:
        hour_start = utc_hour(coalesce("sent_at", "received_at")).alias("hour_start")
        hourly_df = (
            self._answered(requests_df, model, _MONITORED_COLUMNS)
            .groupBy(hour_start)
            .agg(
                count("*").alias("n_requests"),
                expr("count_if(NOT is_valid) AS n_invalid"),
                expr("count_if(received_at > sent_at + INTERVAL 1 HOUR) AS n_late"),
                expr("count_if(recommendation = 'approve') AS n_approved"),
                avg("probability_of_default").alias("mean_probability"),
                avg("fields_defaulted").alias("mean_fields_defaulted"),
            )
        )
        writer = hourly_df.writeStream.outputMode("update")
        return self._start(
            writer.foreachBatch(lambda batch_df, _: self._table.upsert(batch_df))
        )

    def hours(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self._series("hours"), "hour_start", _HOURLY_HEALTH_SCHEMA)
