"""Queries that run a streaming job over all available data and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendloom.runtime import new_work_dir
from lendloom.sources.model_store import load_model
from lendloom.sources.tables import Tables
from lendloom.streaming.requests import DecisionStream, RequestHealthStream
from lendloom.streaming.scores import ScoreDriftStream
from lendloom.streaming.servicing import LoanStatusStream, OutcomeCalibrationStream


def decision_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one decision per valid request in the stream."""
    tables = Tables(spark, data_dir)
    job = DecisionStream(spark, new_work_dir(spark, "decisions"))
    job.start(tables.stream("score_requests"), load_model(tables)).awaitTermination()
    return job.decisions().drop("reason_details")


def request_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly traffic and quality metrics for the scoring service."""
    tables = Tables(spark, data_dir)
    job = RequestHealthStream(spark, new_work_dir(spark, "health"))
    job.start(tables.stream("score_requests"), load_model(tables)).awaitTermination()
    return job.hours()


def score_drift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the logged scores for each quarter after the training window."""
    tables = Tables(spark, data_dir)
    job = ScoreDriftStream(spark, new_work_dir(spark, "score-drift"))
    job.start(
        tables.stream("loan_scores"), tables.read("loan_scores")
    ).awaitTermination()
    return job.drift()


def loan_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's current servicing status."""
    tables = Tables(spark, data_dir)
    job = LoanStatusStream(spark, new_work_dir(spark, "statuses"))
    job.start(tables.stream("loan_updates")).awaitTermination()
    return job.statuses()


def outcome_calibration_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed defaults for the loans resolved so far."""
    tables = Tables(spark, data_dir)
    job = OutcomeCalibrationStream(spark, new_work_dir(spark, "outcomes"))
    job.start(
        tables.stream("loan_updates"), tables.read("loan_scores")
    ).awaitTermination()
    return job.calibration()
