"""Loss given default (LGD) and loan profitability calculations."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    try_divide,
    when,
)

from lendloom.config import LABEL
from lendloom.functions import money, sql
from lendloom.functions.dates import parse_month, quarter_label
from lendloom.functions.scoring import clip
from lendloom.operators.distribution import Distribution
from lendloom.operators.reshape import stack_segments

_QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))
_LGD_SUMMARY_EXPRS = (
    "n AS n_charged_off",
    "lgd_mean",
    "quantiles[0] AS lgd_q25",
    "quantiles[1] AS lgd_median",
    "quantiles[2] AS lgd_q75",
)
_MEAN_LGD_SQL = "sum(n * loss) / sum(n)"


def default_losses(loans_df: DataFrame) -> DataFrame:
    """Return charged-off loans with their loss and recovery rates relative to funded principal.

    A loan with missing repayment, recovery or fee data is treated as a total loss.
    """
    funded, principal, recovered, fee = (
        expr(sql.finite_or_null(name))
        for name in (
            "funded_amnt",
            "total_rec_prncp",
            "recoveries",
            "collection_recovery_fee",
        )
    )
    loss = clip(1 - (principal + recovered - fee) / funded, 0.0, 1.0)
    return loans_df.filter((col(LABEL) == 1) & (funded > 0)).withColumns(
        {"loss": coalesce(loss, lit(1.0)), "recovery_rate": recovered / funded}
    )


def mean_lgd(loans_df: DataFrame) -> float | None:
    """Return the mean LGD, or None if no loan was charged off."""
    return default_losses(loans_df).agg(avg("loss")).first()[0]


def lgd_summary(loans_df: DataFrame) -> DataFrame:
    """Return one row with the LGD mean and quartiles, and the mean recovery rate."""
    counts_df = (
        default_losses(loans_df)
        .groupBy("loss")
        .agg(
            count("*").alias("n"),
            F.sum("recovery_rate").alias("recovery_sum"),
            count("recovery_rate").alias("recovery_count"),
        )
    )
    summary_df = Distribution(counts_df, [], "loss").quantiles(
        _QUARTILES,
        lgd_mean=_MEAN_LGD_SQL,
        recovery_rate_mean="try_divide(sum(recovery_sum), sum(recovery_count))",
    )
    return summary_df.selectExpr(*_LGD_SUMMARY_EXPRS, "recovery_rate_mean")


def lgd_by_segment(loans_df: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Return the LGD mean and quartiles for each value of each segment column."""
    by = ["segment_by", "segment"]
    losses_df = stack_segments(
        default_losses(loans_df), segment_cols, *by, keep=["loss"]
    )
    summary_df = Distribution.of(losses_df, by, "loss").quantiles(
        _QUARTILES, lgd_mean=_MEAN_LGD_SQL
    )
    return summary_df.selectExpr(*by, *_LGD_SUMMARY_EXPRS)


def point_in_time_lgd(loans_df: DataFrame) -> DataFrame:
    """Compare the cumulative mean LGD of loans closed by each quarter end with the latest mean.

    The close date is the latest of the scheduled end, last payment and settlement dates.
    Recoveries are undated, so they are assumed known at close. The unpartitioned windows process
    only one row per quarter.
    """
    close_date = greatest(
        "scheduled_end_date", *map(parse_month, ("last_pymnt_d", "settlement_date"))
    )
    quarterly_df = (
        default_losses(loans_df)
        .groupBy(quarter_label(close_date).alias("matured_by"))
        .agg(count("*").alias("n"), F.sum("loss").alias("lost"))
    )
    lgd_df = quarterly_df.selectExpr(
        "matured_by",
        "sum(n) OVER (ORDER BY matured_by) AS n_charged_off",
        "sum(lost) OVER (ORDER BY matured_by) / sum(n) OVER (ORDER BY matured_by) AS lgd_known",
    )
    return lgd_df.selectExpr(
        "*", "lgd_known - max_by(lgd_known, matured_by) OVER () AS error"
    )


def price_loans(loans_df: DataFrame, lgd: float | None) -> DataFrame:
    """Add exposure, scheduled interest, default loss, break-even probability and modelled profit.

    Loans with a null or non-finite funded amount or installment are dropped. The result is empty
    if ``lgd`` is None.
    """
    exposure = expr(sql.finite_or_null("funded_amnt"))
    payment = expr(sql.finite_or_null("installment"))
    is_priceable = exposure.isNotNull() & payment.isNotNull() & lit(lgd is not None)
    payoffs_df = loans_df.filter(is_priceable).withColumns(
        {
            "exposure": exposure,
            "interest_if_paid": money.scheduled_interest(
                exposure, payment, col("term_months")
            ),
            "loss_if_default": lit(lgd) * exposure,
        }
    )
    interest = col("interest_if_paid")
    loss = col("loss_if_default")
    return payoffs_df.withColumns(
        {
            "breakeven_p": money.breakeven_probability(interest, loss),
            "profit": when(col(LABEL) == 1, -loss).otherwise(interest),
        }
    )


def with_decision(priced_df: DataFrame, score_col: str) -> DataFrame:
    """Add ``expected_value`` and ``approved`` based on the default probability in ``score_col``."""
    p = col(score_col)
    value = money.expected_value(p, col("interest_if_paid"), col("loss_if_default"))
    return priced_df.withColumns(
        {"expected_value": value, "approved": p < col("breakeven_p")}
    )


def breakeven_summary(priced_df: DataFrame) -> DataFrame:
    """Return a one-row summary of break-even probability quantiles and zero-interest loans."""
    counts_df = priced_df.groupBy("breakeven_p").agg(
        count("*").alias("n"), expr("count_if(interest_if_paid = 0) AS n_zero")
    )
    percentiles = {"min": 0, "p05": 5, "median": 50, "p95": 95, "max": 100}
    summary_df = Distribution(counts_df, [], "breakeven_p").quantiles(
        [Fraction(percentile, 100) for percentile in percentiles.values()],
        n_zero_interest="coalesce(sum(n_zero), 0)",
    )
    return summary_df.selectExpr(
        "n AS n_loans",
        *[
            f"quantiles[{index}] AS breakeven_{name}"
            for index, name in enumerate(percentiles)
        ],
        "n_zero_interest",
        "try_divide(n_zero_interest, n) AS share_zero_interest",
    )


def compare_cash_to_modelled_profit(
    priced_df: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Compare modelled profit, used to evaluate policies, with actual cash profit per segment.

    Modelled profit assumes no prepayment and a constant LGD.
    """
    receipts = "total_rec_prncp + total_rec_int + total_rec_late_fee + recoveries"
    cash_profit = expr(
        sql.finite_or_null(f"{receipts} - collection_recovery_fee - exposure")
    )
    cash_df = priced_df.withColumn("cash", cash_profit).filter("cash IS NOT NULL")
    interest_cols = ["total_rec_int", "interest_if_paid"]
    collected, scheduled = (
        F.sum(when(col(LABEL) == 0, col(name))) for name in interest_cols
    )
    keep = [LABEL, "profit", "cash", *interest_cols]
    return (
        stack_segments(cash_df, segment_cols, "segment_by", "segment", keep)
        .groupBy("segment_by", "segment")
        .agg(
            count("*").alias("n_loans"),
            F.sum("profit").alias("modelled_profit"),
            F.sum("cash").alias("cash_profit"),
            try_divide(collected, scheduled).alias("interest_collected_share"),
        )
    )
