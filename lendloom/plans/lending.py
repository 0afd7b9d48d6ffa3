"""Queries on the models' financial impact: losses, break-evens, policies and the promotion gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendloom.operators import drift, economics, gate, policy
from lendloom.operators.metrics import ScoreCurve
from lendloom.operators.population import is_test
from lendloom.plans.book import LoanBook
from lendloom.runtime import run_concurrently

CHAMPION = "p_champion"
CHALLENGER = "p_challenger"
LGD_SEGMENTS = ("term_months", "grade", "vintage_year")
GEOGRAPHY_COLUMNS = ("addr_state", "zip_code")
REQUESTED_CUTOFFS = (0.123, 0.28, 0.5)


def lgd_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loss given default (LGD) from repayments on charged-off loans."""
    return economics.lgd_summary(LoanBook(spark, data_dir).population)


def lgd_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loss given default by term, grade and vintage year."""
    return economics.lgd_by_segment(LoanBook(spark, data_dir).population, LGD_SEGMENTS)


def lgd_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate LGD as of each quarter to measure look-ahead bias in the current estimate."""
    return economics.point_in_time_lgd(LoanBook(spark, data_dir).population)


def cash_profit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much scheduled interest and a pooled LGD overstate actual cash profit."""
    book = LoanBook(spark, data_dir)
    priced_df = economics.price_loans(book.population, book.lgd)
    return economics.compare_cash_to_modelled_profit(priced_df, LGD_SEGMENTS)


def loan_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test loan's exposure, payoffs, break-even, expected value, decision and profit."""
    return economics.with_decision(
        LoanBook(spark, data_dir).priced_test, CHAMPION
    ).select(
        *("id", "exposure", "interest_if_paid", "loss_if_default", "breakeven_p"),
        *("expected_value", "approved", "profit"),
    )


def breakeven_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the spread of break-even probabilities to show why no one cutoff suits all loans."""
    return economics.breakeven_summary(LoanBook(spark, data_dir).priced_test)


def profit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approvals, defaults and profit at 201 cutoffs."""
    return policy.sweep(LoanBook(spark, data_dir).priced_test, CHAMPION)


def cutoff_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain of strict, moderate and lenient cutoffs over an approve-all policy."""
    return policy.what_if(profit_sweep(spark, data_dir), REQUESTED_CUTOFFS)


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five lending policies on the same test loans."""
    book = LoanBook(spark, data_dir)
    scored_df, lgd = _scores_and_lgd(book, book.test_loans)
    priced_df = economics.price_loans(scored_df, lgd)
    youden_cutoff, hindsight_cutoff = run_concurrently(
        spark,
        lambda: ScoreCurve.of(scored_df, [], CHAMPION).youden().first().threshold,
        lambda: policy.best_cutoff(policy.sweep(priced_df, CHAMPION)),
    )
    return policy.compare_policies(priced_df, CHAMPION, youden_cutoff, hindsight_cutoff)


def cutoff_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the best fixed cutoff: select it on earlier quarters and apply it to the next."""
    return policy.backtest(LoanBook(spark, data_dir).priced_test, CHAMPION)


def shadow_swap_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the swap set: loans where the champion and challenger decisions differ."""
    return policy.swap_set(LoanBook(spark, data_dir).priced_test, CHAMPION, CHALLENGER)


def geography_approval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit approval rates by state and ZIP code, which are prohibited as model features."""
    decisions_df = economics.with_decision(
        LoanBook(spark, data_dir).priced_test, CHAMPION
    )
    return policy.approval_audit(decisions_df, CHAMPION, GEOGRAPHY_COLUMNS)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the challenger with the champion on AUC and profit."""
    book = LoanBook(spark, data_dir)
    return gate.compare_models(
        *_scores_and_lgd(book, book.test_loans), CHAMPION, CHALLENGER
    )


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide and record whether the challenger may replace the champion."""
    book = LoanBook(spark, data_dir)
    scored_df, lgd = _scores_and_lgd(book, book.population)
    train_df = scored_df.filter(~is_test())
    test_df = scored_df.filter(is_test())
    comparison, score_drift = run_concurrently(
        spark,
        lambda: gate.compare_models(test_df, lgd, CHAMPION, CHALLENGER),
        lambda: drift.score_stability(train_df, test_df, CHAMPION, "vintage"),
    )
    result = gate.promotion_gate(comparison, score_drift)
    return book.publish("gate", result.to_frame(spark)).drop("tolerance")


def _scores_and_lgd(
    book: LoanBook, loans_df: DataFrame
) -> tuple[DataFrame, float | None]:
    scored_df, lgd = run_concurrently(
        book.spark, lambda: book.hold_scores(loans_df), lambda: book.lgd
    )
    return scored_df, lgd
