"""Apply updates from the servicing feed, where each row is a point-in-time snapshot of a loan."""

from __future__ import annotations

from datetime import UTC, date, datetime, time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from lendloom.config import LABEL, MISSING, Calendar
from lendloom.functions.dates import utc_date
from lendloom.operators import population
from lendloom.operators.reshape import Subtotals
from lendloom.runtime import broadcast_if_small

SERVICING_FIELDS = (
    "loan_status",
    "last_pymnt_d",
    "out_prncp",
    "total_rec_prncp",
    "recoveries",
    "collection_recovery_fee",
)


class RefreshResult(NamedTuple):
    loans: DataFrame
    changes: DataFrame


def get_latest_updates(updates_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each loan's latest update by ``updated_at``.

    Ties are broken by ``update_id``, so a correction supersedes the original. Using a plain
    aggregation allows partial aggregation before the shuffle and supports streaming.
    """
    latest_update = F.max(struct("updated_at", "update_id", *SERVICING_FIELDS)).alias(
        "latest"
    )
    latest_df = updates_df.groupBy("loan_id").agg(latest_update, *aggregates)
    fields = [
        f"latest.{name}" for name in ("update_id", "updated_at", *SERVICING_FIELDS)
    ]
    return latest_df.select("loan_id", *fields, *latest_df.columns[2:])


def get_updates_as_of(updates_df: DataFrame, as_of: date) -> DataFrame:
    """Return the latest update per loan ``id`` before the start of ``as_of`` (UTC)."""
    effective_df = updates_df.filter(
        col("updated_at") < lit(datetime.combine(as_of, time(), UTC))
    )
    servicing_struct = struct(*SERVICING_FIELDS).alias("restated")
    latest_df = get_latest_updates(effective_df).select(
        col("loan_id").alias("id"), "update_id", servicing_struct
    )
    return broadcast_if_small(latest_df)


def apply_updates(raw_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Apply ``get_updates_as_of`` output to raw loans and add ``update_id`` (null if no update)."""
    updated_cols = {
        name: expr(f"IF(update_id IS NULL, {name}, restated.{name})")
        for name in SERVICING_FIELDS
    }
    return (
        raw_df.join(latest_df, "id", "left").withColumns(updated_cols).drop("restated")
    )


def refresh_population(
    raw_df: DataFrame, loans_df: DataFrame, updates_df: DataFrame, calendar: Calendar
) -> RefreshResult:
    """Refresh a stored population to a later snapshot.

    The population rules are reapplied to every loan, because a later delivery may have changed its
    raw row. The merged loans do not have a time split yet.
    """
    old_labels_df = loans_df.select("id", col(LABEL).alias("old_label"))
    updated_df = apply_updates(raw_df, get_updates_as_of(updates_df, calendar.snapshot))
    merged_df = population.build_population(updated_df.select(raw_df.columns), calendar)
    current_df = updated_df.join(old_labels_df, "id", "left")

    is_eligible = population.is_resolved() & population.is_matured(calendar.snapshot)
    labelled_df = population.with_issue_date_and_term(current_df).withColumn(
        "new_label", when(is_eligible, population.charged_off_label())
    )
    change_kind = (
        when(isnull("old_label"), "added")
        .when(isnull("new_label"), "removed")
        .otherwise("relabelled")
    )
    changes_df = labelled_df.filter("old_label IS DISTINCT FROM new_label").select(
        "id",
        change_kind.alias("change_kind"),
        "old_label",
        "new_label",
        "loan_status",
        "update_id",
    )
    return RefreshResult(merged_df, changes_df)


def compute_roll_rates(raw_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Compute month-end status transition rates for the loans updated in each month.

    Updates are first reduced to one row per loan and month to keep window partitions small.
    """
    month = trunc(utc_date("updated_at"), "month").alias("month")
    month_end_df = updates_df.groupBy("loan_id", month).agg(
        max_by("loan_status", struct("updated_at", "update_id")).alias("to_status")
    )
    initial_status_df = raw_df.selectExpr("id AS loan_id", "loan_status AS opening")
    history_df = month_end_df.join(initial_status_df, "loan_id").fillna(
        MISSING, ["opening", "to_status"]
    )
    previous_status = lag("to_status").over(
        Window.partitionBy("loan_id").orderBy("month")
    )
    transitions_df = (
        history_df.withColumn("from_status", coalesce(previous_status, "opening"))
        .groupBy("month", "from_status", "to_status")
        .agg(count("*").alias("n_loans"))
    )
    subtotals = Subtotals(transitions_df, "month")
    with_totals_df = subtotals.attach(
        subtotals.rows, ["month", "from_status"], n_from="sum(n_loans)"
    )
    return with_totals_df.selectExpr(
        *transitions_df.columns, "n_loans / n_from AS roll_rate"
    )
