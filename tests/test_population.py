"""Tests for selecting, splitting and refreshing the loan population."""

from collections import defaultdict
from datetime import date
from statistics import mean, median

from lendloom.config import LABEL
from lendloom.operators import population
from lendloom.plans import loans as plans
from tests.made_up import make_loans_df
from tests.support import assert_same_rows, collect_by_key


def test_population_includes_only_resolved_and_matured_loans(spark):
    raw = make_loans_df(
        spark,
        {"issue_d": "Mar-2016"},
        {"loan_status": "Does not meet the credit policy. Status:Charged Off"},
        {"issue_d": "Apr-2016"},
        {"loan_status": "Default"},
        {"loan_status": "Fully Paid "},
        {"term": None},
        {"term": "2147483647 months"},
    )
    loans = population.build_population(raw).select("id", LABEL, "scheduled_end_date")
    assert_same_rows(
        loans.collect(), [(1, 0, date(2019, 3, 1)), (2, 1, date(2015, 1, 1))]
    )


def test_calibration_window_ends_at_latest_training_loan(spark):
    expected_splits = {
        "Jun-2012": "fit",
        "Jul-2012": "calibrate",
        "Jun-2013": "calibrate",
        "Jan-2015": "test",
    }
    loans = population.build_population(
        make_loans_df(spark, *[{"issue_d": month} for month in expected_splits])
    )
    assert (
        dict(population.with_time_split(loans).select("issue_d", "split").collect())
        == expected_splits
    )
    assert population.with_time_split(loans.filter("id = 4")).first().split == "test"


def test_random_split_is_unbiased_and_deterministic_per_loan(
    spark, small_dir, small_book
):
    rows = plans.random_split(spark, small_dir).collect()
    groups = defaultdict(list)
    for row in rows:
        for group in ("all", row[LABEL], row.vintage_year):
            groups[group].append(row.side == "test")
    assert all(
        abs(mean(is_test) - 0.25) < 2 / len(is_test) ** 0.5
        for is_test in groups.values()
    )
    subset = small_book.population.filter("grade = 'A'").repartition(5)
    assert set(subset.select("id", population.assign_random_split()).collect()) < {
        (r.id, r.side) for r in rows
    }


def test_sample_has_exact_size_and_is_uniform_and_deterministic(
    spark, small_dir, small_book
):
    sampled = collect_by_key(plans.population_sample(spark, small_dir), "id")
    all_loans = small_book.loans.select("id", "split", LABEL).collect()
    median_id = median(row.id for row in all_loans)
    assert len(sampled) == 1_000
    for indicator in (
        lambda r: r[LABEL],
        lambda r: r.split == "fit",
        lambda r: r.id < median_id,
    ):
        assert (
            abs(
                mean(map(indicator, sampled.values())) - mean(map(indicator, all_loans))
            )
            <= 0.05
        )
    repartitioned_sample = population.sample(
        small_book.loans.select("id").repartition(7), 1_000
    )
    assert {row.id for row in repartitioned_sample.collect()} == set(sampled)
    assert population.sample(small_book.loans, 10**6).count() == len(all_loans)
