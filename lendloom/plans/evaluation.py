"""Queries that evaluate logged model scores against actual loan outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from lendloom.config import LABEL
from lendloom.operators import metrics
from lendloom.operators.metrics import ScoreCurve, stack_models
from lendloom.operators.reshape import stack_segments
from lendloom.operators.scores import LOGGED_MODELS
from lendloom.plans.book import LoanBook

SEGMENTS = ("grade", "purpose", "home_ownership", "verification_status")


def scored_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each loan's logged probabilities together with its outcome."""
    book = LoanBook(spark, data_dir)
    scored_df = book.with_scores(book.loans)
    columns = ["id", "split", "vintage", LABEL, *LOGGED_MODELS.values()]
    return book.publish("scored_book", scored_df.select(columns))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set ranking and calibration metrics for each model and a constant baseline."""
    book = LoanBook(spark, data_dir)
    fit_rate = (
        book.with_scores(book.loans.filter("split = 'fit'")).agg(avg(LABEL)).first()[0]
    )
    models = {**LOGGED_MODELS, "baseline": lit(fit_rate).cast("double")}
    return (
        ScoreCurve.of(stack_models(book.scored_test, models), ["model"])
        .metrics()
        .drop("n_bad")
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC and precision-recall curves."""
    return _test_curves(spark, data_dir).points()


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes Youden's J for each model."""
    return _test_curves(spark, data_dir).youden()


def calibration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates in 20 buckets per model."""
    return _test_curves(spark, data_dir).calibration_buckets()


def performance_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's ranking and calibration metrics for each test quarter."""
    scored_df = LoanBook(spark, data_dir).scored_test
    return metrics.compute_performance_metrics(
        scored_df, ["vintage"], "p_champion"
    ).drop("brier")


def performance_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare champion and challenger by grade, purpose, home ownership and verification status."""
    models = {name: LOGGED_MODELS[name] for name in ("champion", "challenger")}
    group_cols = ["segment_by", "segment"]
    scored_df = LoanBook(spark, data_dir).scored_test
    segmented_df = stack_segments(
        scored_df, SEGMENTS, *group_cols, keep=[LABEL, *models.values()]
    )
    return metrics.compute_performance_metrics(
        stack_models(segmented_df, models, keep=group_cols), [*group_cols, "model"]
    )


def pricing_gap_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much calibration reduces the gap between predicted and observed defaults."""
    return metrics.compute_pricing_gap(
        LoanBook(spark, data_dir).scored_test, "p_raw", "p_champion"
    )


def approx_rank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUC and KS per model and split from histograms, with a guaranteed error bound."""
    book = LoanBook(spark, data_dir)
    scores_df = stack_models(
        book.with_scores(book.loans), LOGGED_MODELS, keep=["split"]
    )
    return metrics.approximate_ranking_metrics(
        scores_df, ["model", "split"]
    ).withColumnRenamed("n", "n_loans")


def _test_curves(spark: SparkSession, data_dir: str) -> ScoreCurve:
    return ScoreCurve.of(
        stack_models(LoanBook(spark, data_dir).scored_test, LOGGED_MODELS), ["model"]
    )
