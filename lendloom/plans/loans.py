"""Queries on the modelling population: eligibility, splits and changes over time."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lendloom.config import CALENDAR, LABEL
from lendloom.jobs import warehouse
from lendloom.operators import population, servicing, vintages
from lendloom.plans.book import LoanBook

SAMPLE_SIZE = 1_000
NEXT_YEAR_CALENDAR = replace(
    CALENDAR, snapshot=CALENDAR.snapshot.replace(year=CALENDAR.snapshot.year + 1)
)


def loan_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved, matured loans with their label, dates and split."""
    return LoanBook(spark, data_dir).loans.select(
        *(
            "id",
            "issue_date",
            "term_months",
            "first_credit_date",
            LABEL,
            "vintage_month",
        ),
        *(
            "vintage_year",
            "vintage_quarter",
            "credit_history_months",
            "scheduled_end_date",
            "split",
        ),
    )


def population_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans removed by each population filter, without building a warehouse."""
    book = LoanBook(spark, data_dir)
    return vintages.funnel(book.raw, book.population)


def maturity_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the resolved loans kept and dropped by the maturity filter, per vintage year."""
    return vintages.maturity_attrition(LoanBook(spark, data_dir).raw)


def default_rate_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by issue month, quarter and year."""
    return vintages.default_rates(LoanBook(spark, data_dir).population)


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in default rates when the maturity filter is not applied."""
    return vintages.survivorship_bias(LoanBook(spark, data_dir).raw)


def default_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-to-default survival curve per term, including censored (open) loans."""
    return vintages.survival_curve(LoanBook(spark, data_dir).raw)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, date range and default rate of each time-based split."""
    return vintages.split_summary(LoanBook(spark, data_dir).loans)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign loans to a reproducible random 75/25 train/test split."""
    split_col = population.assign_random_split().alias("side")
    return LoanBook(spark, data_dir).population.select(
        "id", LABEL, "vintage_year", split_col
    )


def population_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 1,000 loans for trial runs."""
    sample_df = population.sample(LoanBook(spark, data_dir).loans, SAMPLE_SIZE)
    return sample_df.select("id", "issue_date", "term_months", LABEL, "split")


def population_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the population, advance its snapshot a year and list added, removed or changed loans."""
    book = LoanBook(spark, data_dir)
    releases = book.output("population")
    with releases.publish() as release:
        stored_loans = warehouse.store_loans(release, book.population)
    updates_df = book.tables.read("loan_updates")
    return warehouse.refresh_loans(
        book.raw, stored_loans, updates_df, NEXT_YEAR_CALENDAR, releases
    ).read("changes")


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly roll rates between loan statuses, an early indicator of defaults."""
    book = LoanBook(spark, data_dir)
    return servicing.compute_roll_rates(book.raw, book.tables.read("loan_updates"))
