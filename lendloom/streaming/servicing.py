"""Streaming jobs over the servicing feed, which contains late, duplicate and corrected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from lendloom.functions import sql
from lendloom.functions.dates import quarter_label, utc_date
from lendloom.operators.population import charged_off_label, is_resolved
from lendloom.operators.reshape import deduplicate_by_key, union_all
from lendloom.operators.scores import filter_valid_scores
from lendloom.operators.servicing import get_latest_updates
from lendloom.runtime import broadcast_if_small, materialize, create_small_df
from lendloom.sources.keyed_table import KeyedTable
from lendloom.streaming.base import StreamJob

_STATUS_SCHEMA = """
    loan_id bigint, update_id bigint, updated_at timestamp, loan_status string, last_pymnt_d string,
    out_prncp double, total_rec_prncp double, recoveries double, collection_recovery_fee double,
    n_updates bigint
"""
_OUTCOME_SCHEMA = "loan_id bigint, score_quarter string, p double, outcome int"

# For batches up to this size, loan IDs are pushed down so the Parquet reader skips unrelated pages.
MAX_NAMED_LOANS = 1_000

# A resolved loan's contribution to its quarter's totals. Decimal sums make retractions exact.
_DECIMAL_TYPE = "decimal(38, 20)"
_CONTRIBUTION_EXPRS = {
    "n_resolved": ("1", "bigint"),
    "n_charged_off": ("outcome", "bigint"),
    "predicted": ("p", _DECIMAL_TYPE),
    "squared_error": ("(p - outcome) * (p - outcome)", _DECIMAL_TYPE),
}


class LoanStatusStream(StreamJob):
    """Maintains each loan's latest servicing state. Older updates never overwrite newer ones."""

    def start(self, updates_df: DataFrame) -> StreamingQuery:
        latest_df = get_latest_updates(
            deduplicate_by_key(updates_df, "update_id"), count("*").alias("n_updates")
        )
        writer = latest_df.writeStream.outputMode("update")
        return self._start(
            writer.foreachBatch(lambda batch_df, _: self._table.upsert(batch_df))
        )

    def statuses(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self._series("statuses"), "loan_id", _STATUS_SCHEMA)


class OutcomeCalibrationStream(StreamJob):
    """Tracks predicted versus observed defaults per score quarter as loans resolve or reopen.

    Each micro-batch retracts its loans' previous contributions and adds their current ones. Loan
    outcomes and totals are published in the same release, so replaying a batch is idempotent.
    """

    def start(self, updates_df: DataFrame, scores_df: DataFrame) -> StreamingQuery:
        # Deduplicate scores once, ahead of the per-batch joins, and sort them for lookups.
        valid_scores_df = filter_valid_scores(
            scores_df.select("loan_id", "scored_at", "p_champion"), ["p_champion"]
        )
        valid_scores_df = materialize(
            valid_scores_df.orderBy("loan_id"), "usable-scores"
        )

        def process_batch(batch_df: DataFrame, _: int) -> None:
            statuses_df = broadcast_if_small(batch_df.select("loan_id", "loan_status"))
            loan_filter = _build_loan_prefilter(statuses_df)
            outcomes_df = (
                valid_scores_df.filter(loan_filter)
                .join(statuses_df, "loan_id")
                .select(
                    "loan_id",
                    quarter_label(utc_date("scored_at")).alias("score_quarter"),
                    col("p_champion").alias("p"),
                    when(is_resolved(), charged_off_label()).alias("outcome"),
                )
            )
            previous_df = self._table.read().filter(loan_filter)
            totals_df = self._totals()
            with self._table.upserting(outcomes_df) as (release, upserted_df):
                replaced_df = previous_df.join(upserted_df, "loan_id", "left_semi")
                contributions_df = union_all(
                    [
                        totals_df,
                        _compute_contributions(upserted_df, 1),
                        _compute_contributions(replaced_df, -1),
                    ]
                )
                sum_exprs = [F.sum(name).alias(name) for name in _CONTRIBUTION_EXPRS]
                release.write(
                    "totals", contributions_df.groupBy("score_quarter").agg(*sum_exprs)
                )

        writer = get_latest_updates(updates_df).writeStream.outputMode("update")
        return self._start(writer.foreachBatch(process_batch))

    def calibration(self) -> DataFrame:
        return (
            self._totals()
            .filter("n_resolved > 0")
            .selectExpr(
                "score_quarter",
                "n_resolved",
                "n_charged_off",
                "n_charged_off / n_resolved AS default_rate",
                "double(predicted) / n_resolved AS mean_predicted",
                "double(squared_error) / n_resolved AS brier",
            )
        )

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self._series("outcomes"), "loan_id", _OUTCOME_SCHEMA)

    def _totals(self) -> DataFrame:
        if release := self._table.releases.find_latest():
            return release.read("totals")
        return _compute_contributions(
            create_small_df(self.spark, [], _OUTCOME_SCHEMA), 1
        )


def _build_loan_prefilter(loans_df: DataFrame) -> Column:
    """Return an IN predicate on the loan IDs, or an always-true one if there are too many."""
    loan_ids = [row.loan_id for row in loans_df.take(MAX_NAMED_LOANS + 1)]
    if len(loan_ids) > MAX_NAMED_LOANS:
        return lit(True)
    return F.expr(f"loan_id IN ({sql.literals(loan_ids or [None])})")


def _compute_contributions(outcomes_df: DataFrame, sign: int) -> DataFrame:
    signed_exprs = [
        f"CAST({sign} * {expr} AS {dtype}) AS {name}"
        for name, (expr, dtype) in _CONTRIBUTION_EXPRS.items()
    ]
    return outcomes_df.filter("outcome IS NOT NULL").selectExpr(
        "score_quarter", *signed_exprs
    )
