"""Queries that measure score and feature drift relative to the training window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendloom.functions.dates import quarter_label
from lendloom.operators import applications, drift
from lendloom.operators.drift import Baseline
from lendloom.operators.features import FeatureSet, project
from lendloom.plans.book import LoanBook
from lendloom.sources.model_store import load_inputs

TOP_SHIFTED_COUNT = 12
EVENT_FEATURES = FeatureSet(numeric=("value",), categorical=("event_type",))
EVENT_BASELINE_DAYS = 10


def score_psi_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of the champion's scores per test quarter."""
    book = LoanBook(spark, data_dir)
    return drift.score_stability(
        book.scored_training, book.scored_test, "p_champion", "vintage"
    )


def characteristic_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and test vintages."""
    book = LoanBook(spark, data_dir)
    return drift.characteristic_analysis(
        *book.training_and_test_features(), book.features
    )


def numeric_psi_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each numeric feature's PSI by bin."""
    book = LoanBook(spark, data_dir)
    train_df, test_df = book.training_and_test_features()
    baseline = Baseline.freeze(train_df, FeatureSet(book.features.numeric))
    return baseline.numeric_bins(baseline.count_bins(test_df))


def categorical_psi_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each categorical feature's PSI by level, including new and absent levels."""
    book = LoanBook(spark, data_dir)
    return drift.level_terms(
        *book.training_and_test_features(), book.features.categorical
    )


def top_shifted_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 most drifted features per test quarter to show when each shift occurred."""
    book = LoanBook(spark, data_dir)
    train_df, test_df = book.training_and_test_features()
    baseline = Baseline.freeze(train_df, book.features)
    bin_counts = baseline.count_bins(
        test_df.withColumn("vintage", quarter_label("issue_date")), ["vintage"]
    )
    return drift.most_shifted(
        baseline.stability(bin_counts, ["vintage"]), "vintage", TOP_SHIFTED_COUNT
    )


def approx_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric feature drift using approximate deciles."""
    book = LoanBook(spark, data_dir)
    return drift.approximate_stability(
        *book.training_and_test_features(), book.features.numeric
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often requests supply each feature and how its values drift from training."""
    book = LoanBook(spark, data_dir)
    train_df, _ = book.training_and_test_features()
    return applications.supplied_drift(
        book.valid_requests, train_df, load_inputs(book.tables)
    )


def event_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in event values and types, applying the same monitor to non-loan data."""
    events_df = project(
        LoanBook(spark, data_dir).tables.read("events"), EVENT_FEATURES, keep=["ts"]
    )
    daily_drift_df = drift.daily_stability(
        events_df, "ts", EVENT_FEATURES, EVENT_BASELINE_DAYS
    )
    return daily_drift_df.withColumnRenamed("day", "event_day")
