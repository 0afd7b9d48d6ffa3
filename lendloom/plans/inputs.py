"""Queries on model features: values, coverage, encodings and default values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendloom.operators import features, levels, profiling
from lendloom.operators.evidence import Evidence
from lendloom.plans.book import LoanBook


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loan in the population with its split, label and all permitted features."""
    return LoanBook(spark, data_dir).matrix.drop("vintage_year")


def feature_coverage_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's coverage by vintage year."""
    book = LoanBook(spark, data_dir)
    features_df = features.feature_matrix(
        book.population, book.contract, book.features, ["vintage_year"]
    )
    return profiling.coverage_by_year(features_df, book.features)


def category_alignment(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the fit split's category levels as ``levels`` in ``out`` and encode every loan."""
    book = LoanBook(spark, data_dir)
    categorical_cols = book.features.categorical
    levels_df = book.publish(
        "levels", levels.fit_levels(book.fit_matrix, categorical_cols), out
    )
    return levels.encode_levels(
        book.matrix, levels_df, categorical_cols, key=["id", "split"]
    )


def feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's median or mode on the fit split."""
    book = LoanBook(spark, data_dir)
    return Evidence(book.fit_matrix, book.features).defaults()
