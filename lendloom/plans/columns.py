"""Queries that audit the source columns against the data contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendloom.operators import features, leakage, profiling
from lendloom.plans.book import LoanBook


def permitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source and derived columns are eligible as model features."""
    book = LoanBook(spark, data_dir)
    return features.feature_eligibility(book.raw, book.contract)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column as empty, constant, an identifier or varying."""
    book = LoanBook(spark, data_dir)
    return profiling.column_profile(book.raw, book.contract)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each column by issue year."""
    return profiling.cardinality_by_year(LoanBook(spark, data_dir).raw)


def text_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month, term and employment length values that fail to parse."""
    return profiling.find_unparseable_values(LoanBook(spark, data_dir).raw)


def single_column_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of the outcome columns with the worst target leakage."""
    book = LoanBook(spark, data_dir)
    return leakage.single_column_auc(book.population, book.contract)


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's univariate AUC to detect misclassified outcome columns."""
    book = LoanBook(spark, data_dir)
    return leakage.screen(book.population, book.contract)
