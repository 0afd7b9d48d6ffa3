"""Select the modelling population and split it into training and test sets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, quarter, when, xxhash64, year

from lendloom.config import (
    CALENDAR,
    CHARGED_OFF_STATUSES,
    LABEL,
    REPAID_STATUSES,
    SEED,
    Calendar,
)
from lendloom.functions.dates import month_number, parse_month
from lendloom.functions.text import extract_first_integer
from lendloom.operators.reshape import select_with_pushdown_barrier


def is_resolved() -> Column:
    """Return whether ``loan_status`` is terminal (repaid or charged off)."""
    return col("loan_status").isin(*REPAID_STATUSES, *CHARGED_OFF_STATUSES)


def charged_off_label() -> Column:
    """Return 1 for a charged-off ``loan_status`` and 0 otherwise."""
    return when(col("loan_status").isin(*CHARGED_OFF_STATUSES), 1).otherwise(0)


def is_matured(snapshot_date: date) -> Column:
    """Return whether the term has elapsed by the snapshot, or null if issue date or term is null.

    Unmatured loans are resolved only if they ended early, so their default rate is biased.
    """
    return col("term_months") <= month_number(lit(snapshot_date)) - month_number(
        "issue_date"
    )


def with_issue_date_and_term(raw_df: DataFrame) -> DataFrame:
    """Add ``issue_date`` and ``term_months``, with null for unparseable values."""
    parsed_cols = [
        parse_month("issue_d").alias("issue_date"),
        extract_first_integer("term").alias("term_months"),
    ]
    return select_with_pushdown_barrier(raw_df, ["*"], parsed_cols)


def build_population(raw_df: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Filter to resolved, matured loans and add label and date columns, keeping all raw columns."""
    loans_df = with_issue_date_and_term(raw_df.filter(is_resolved())).filter(
        is_matured(calendar.snapshot)
    )
    return loans_df.withColumn(
        "first_credit_date", parse_month("earliest_cr_line")
    ).withColumns(
        {
            LABEL: charged_off_label(),
            "vintage_month": col("issue_date"),
            "vintage_year": year("issue_date"),
            "vintage_quarter": quarter("issue_date"),
            "credit_history_months": month_number("issue_date")
            - month_number("first_credit_date"),
            "scheduled_end_date": add_months("issue_date", col("term_months")),
        }
    )


def is_test(calendar: Calendar = CALENDAR) -> Column:
    """Return whether a loan was issued after the training window."""
    return col("issue_date") >= lit(calendar.test_start)


def with_time_split(loans_df: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Add ``split``: 'test', 'calibrate' for the last months of the training window, else 'fit'.

    One column-pruned scan finds the last training month, so each row is compared with a literal.
    """
    issue_month = month_number("issue_date")
    last_train_month = (
        loans_df.filter(~is_test(calendar)).agg(F.max(issue_month)).first()[0]
    )
    is_calibration = (
        issue_month > lit(last_train_month).cast("int") - calendar.calibration_months
    )
    split = (
        when(is_test(calendar), "test")
        .when(is_calibration, "calibrate")
        .otherwise("fit")
    )
    return loans_df.withColumn("split", split)


def assign_random_split(test_fraction: float = 0.25, seed: int = SEED) -> Column:
    """Assign 'test' or 'train' deterministically from a hash of the seed and the loan's ``id``."""
    return when(
        _seeded_hash("split", seed) < _hash_threshold(test_fraction), "test"
    ).otherwise("train")


def sample(loans_df: DataFrame, sample_size: int, seed: int = SEED) -> DataFrame:
    """Return a deterministic uniform sample of exactly ``sample_size`` loans, or all if fewer.

    Selects the loans with the smallest hashes. Only hash values under a prefilter threshold are
    sorted to find the cutoff, so the wide rows are filtered without a shuffle.
    """
    row_count = loans_df.count()
    if row_count <= sample_size:
        return loans_df
    id_hash = _seeded_hash("sample", seed)
    candidates_df = loans_df.filter(
        id_hash <= _hash_threshold((2 * sample_size + 100) / row_count)
    )
    smallest_hashes_df = (
        candidates_df.select(id_hash.alias("draw")).orderBy("draw").limit(sample_size)
    )
    return loans_df.filter(
        id_hash <= lit(smallest_hashes_df.agg(F.max("draw")).first()[0])
    )


def _seeded_hash(namespace: str, seed: int) -> Column:
    """Return a uniform 64-bit hash of ``id``. It is one-to-one on bigints, so IDs never collide."""
    return xxhash64(lit(f"{namespace}:{seed}"), col("id").cast("bigint"))


def _hash_threshold(fraction: float) -> int:
    return min(int(fraction * 2**64), 2**64 - 1) - 2**63
