"""Streaming tests with out-of-order data, multiple batches, duplicates, a restart and a replay."""

from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendloom.errors import MissingInputError
from lendloom.plans import sql, streams
from lendloom.runtime import session_settings, create_small_df
from lendloom.sources.tables import SCHEMAS, Tables
from lendloom.streaming import servicing
from lendloom.streaming.requests import RequestHealthStream
from lendloom.streaming.scores import ScoreDriftStream
from lendloom.streaming.servicing import LoanStatusStream, OutcomeCalibrationStream
from tests.support import assert_matches_sql


@pytest.fixture
def run_roughly(spark, data_dir, tmp_path):
    def run(job_cls, source_name, *inputs, restart_with=None):
        rows = pq.read_table(f"{data_dir}/{source_name}.parquet")
        shuffled = rows.take(np.random.default_rng(6).permutation(len(rows)))
        overlapping_batches = (
            shuffled[: len(rows) * 6 // 10],
            shuffled[len(rows) * 4 // 10 :],
        )
        (tmp_path / f"{source_name}.parquet").mkdir()
        job = job_cls(spark, str(tmp_path / "job"))
        for batch_id, batch in enumerate(overlapping_batches):
            pq.write_table(
                batch, tmp_path / f"{source_name}.parquet" / f"{batch_id}.parquet"
            )
            job.start(
                Tables(spark, str(tmp_path)).stream(source_name), *inputs
            ).awaitTermination()
            if batch_id == 0:
                # Simulate a crash between writing a batch and committing it.
                for commit_file in Path(job.path, "checkpoint", "commits").iterdir():
                    commit_file.unlink()
                inputs = [restart_with] if restart_with else inputs
        return job

    return run


def make_retrained_model(model):
    return replace(model, trees=replace(model.trees, base=model.trees.base + 1))


def test_late_requests_are_counted_in_event_time_hour(run_roughly, book, data_dir):
    job = run_roughly(
        RequestHealthStream,
        "score_requests",
        book.model,
        restart_with=make_retrained_model(book.model),
    )
    assert_matches_sql(
        job.hours(), sql.build_statement("request_health_stream"), data_dir
    )


def test_health_stream_counts_edge_cases_without_computing_points_or_reasons(
    spark, book, tmp_path, capsys
):
    # Synthetic requests: a duplicated late request, a null body and an empty body.
    sent_at = datetime(2020, 1, 1, 9, tzinfo=UTC)
    received_at = datetime(2020, 1, 1, 11, tzinfo=UTC)
    late_request = (
        1,
        None,
        sent_at,
        received_at,
        '{"loan_amnt": 9000, "annual_inc": "45000"}',
    )
    rows = [
        late_request,
        late_request,
        (2, 7, None, received_at, None),
        (3, 7, received_at, received_at, ""),
    ]
    tables = Tables(spark, str(tmp_path))
    job = RequestHealthStream(spark, str(tmp_path / "job"))
    tables.write(
        "score_requests", create_small_df(spark, rows, SCHEMAS["score_requests"])
    )
    with session_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        query = job.start(tables.stream("score_requests"), book.model)
        query.awaitTermination()
        query.explain()
    plan = capsys.readouterr().out
    first_hour, second_hour = sorted(job.hours().collect())
    assert (*first_hour[1:5], first_hour.mean_fields_defaulted) == (1, 0, 1, 0, 101)
    assert second_hour[1:] == (2, 2, 0, 0, None, None)
    assert (
        "p_trees" in plan and "p_scorecard" not in plan and "reason_details" not in plan
    )


def test_late_scores_are_counted_in_event_time_quarter(run_roughly, book, data_dir):
    job = run_roughly(ScoreDriftStream, "loan_scores", book.tables.read("loan_scores"))
    assert_matches_sql(job.drift(), sql.build_statement("score_drift_stream"), data_dir)


def test_stale_update_does_not_overwrite_newer_status(run_roughly, data_dir):
    job = run_roughly(LoanStatusStream, "loan_updates")
    assert_matches_sql(
        job.statuses(), sql.build_statement("loan_status_stream"), data_dir
    )


@pytest.mark.parametrize("named", [0, 10_000])
def test_corrections_retract_previous_loan_contribution(
    run_roughly, book, data_dir, monkeypatch, named
):
    monkeypatch.setattr(servicing, "MAX_NAMED_LOANS", named)
    job = run_roughly(
        OutcomeCalibrationStream, "loan_updates", book.tables.read("loan_scores")
    )
    assert_matches_sql(
        job.calibration(), sql.build_statement("outcome_calibration_stream"), data_dir
    )


def test_decision_stream_raises_without_model(spark, small_dir):
    with pytest.raises(MissingInputError, match="no model"):
        streams.decision_stream(spark, small_dir)
