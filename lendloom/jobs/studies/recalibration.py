"""Measure calibration drift and whether quarterly recalibration reduces it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from lendloom.config import LABEL
from lendloom.functions.dates import month_number
from lendloom.models.calibration import CalibrationMap
from lendloom.operators.reshape import union_all
from lendloom.runtime import run_concurrently, materialize


def rolling_recalibration(
    scored: DataFrame, score_col: str, window_months: int = 12
) -> DataFrame:
    """Compare the fixed calibration with one fitted on a trailing window, per test quarter.

    Loans are scanned once and aggregated by month and score. All maps are fitted on those counts.
    """
    month = month_number("issue_date").alias("month")
    counts = scored.groupBy("split", "vintage", month, col(score_col).alias("p")).agg(
        count("*").alias("n"), F.sum(LABEL).alias("n_bad")
    )
    # Partition by quarter so that partition pruning limits each fit to its own window.
    counts = counts.withColumn("first_month", expr("month - month % 3"))
    counts = materialize(counts, "score-counts", partition_by=["first_month"])
    test_counts = counts.filter("split = 'test'")
    quarters = test_counts.select("first_month").distinct().collect()

    def recalibrate_quarter(first_month: int) -> DataFrame:
        start = first_month - window_months
        end = first_month - 1
        window_counts = counts.filter(
            f"first_month BETWEEN {start - 2} AND {end} AND month >= {start}"
        )
        n_window = lit(window_counts.agg(F.sum("n")).first()[0] or 0).cast("bigint")
        quarter_counts = test_counts.filter(
            col("first_month") == first_month
        ).withColumn("n_window", n_window)
        return CalibrationMap.fit_counts(window_counts, "p").apply(
            quarter_counts, "p", "rolling"
        )

    fixed_calibration, *recalibrated_quarters = run_concurrently(
        scored.sparkSession,
        lambda: CalibrationMap.fit_counts(counts.filter("split = 'calibrate'"), "p"),
        *[partial(recalibrate_quarter, *quarter) for quarter in quarters],
    )
    empty_df = test_counts.limit(0).selectExpr("*", "0L AS n_window", "0D AS rolling")
    calibrated = fixed_calibration.apply(
        union_all([empty_df, *recalibrated_quarters]), "p", "fixed"
    )

    n, n_bad = col("n"), col("n_bad")
    probability_cols = {name: col(name) for name in ("fixed", "rolling")}

    def mean_per_loan(total: Column, name: str) -> Column:
        return (F.sum(total) / F.sum(n)).alias(name)

    return calibrated.groupBy("vintage").agg(
        F.sum(n).alias("n_loans"),
        F.max("n_window").alias("n_window"),
        mean_per_loan(n_bad, "observed_rate"),
        *[mean_per_loan(n * p, f"mean_{name}") for name, p in probability_cols.items()],
        *[
            mean_per_loan(n_bad * (1 - p) ** 2 + (n - n_bad) * p**2, f"brier_{name}")
            for name, p in probability_cols.items()
        ],
    )
