"""Tests for exact order statistics over single and multiple slices."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, udf

from lendloom.operators import distribution
from lendloom.operators.distribution import Distribution, quantile_levels
from lendloom.operators.tallies import BinEdges, count_near_quantiles, count_values
from lendloom.runtime import TASK_ROWS_SETTING, session_settings, create_small_df
from tests.support import collect_by_key

RNG = np.random.default_rng(1)
GROUPS = {
    "one value holds most rows": np.r_[np.full(900, 5.0), RNG.normal(5, 3, 400)],
    "all in a narrow range": 0.1 + RNG.random(500) * 1e-9,
    "whole ranks": np.arange(31.0),
    "a pair": np.array([-1.0, 1.0]),
    "alone": np.array([2.5]),
}


@pytest.fixture
def values(spark, at_any_size, monkeypatch):
    monkeypatch.setattr(distribution, "SLICE_ROWS", 16)
    rows = [
        (group, float(value)) for group, samples in GROUPS.items() for value in samples
    ]
    return Distribution.of(
        create_small_df(spark, rows, "grp string, value double"), ["grp"], "value"
    )


@pytest.mark.parametrize(
    "levels", [quantile_levels(10), [Fraction(1, 20), Fraction(2, 3)]]
)
def test_quantiles_match_numpy(values, levels):
    actual = collect_by_key(values.quantiles(levels), "grp")
    for group, samples in GROUPS.items():
        assert actual[group].n == len(samples)
        expected = np.quantile(samples, [float(level) for level in levels])
        assert actual[group].quantiles == pytest.approx(expected, rel=1e-13, abs=1e-15)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_are_inclusive_cumulative_counts(values, descending):
    rows = values.running_totals("n", descending=descending).collect()
    assert len(rows) == sum(len(set(samples)) for samples in GROUPS.values())
    for row in rows:
        samples = GROUPS[row.grp]
        in_window = samples >= row.value if descending else samples <= row.value
        assert (row.n_through, row.n_total) == (in_window.sum(), len(samples))


def test_dividing_values_are_equal_frequency_boundaries(values):
    actual = values.dividing_values(8).collect()
    for group, samples in GROUPS.items():
        boundaries = np.quantile(samples, np.arange(1, 8) / 8, method="inverted_cdf")
        assert {row.value for row in actual if row.grp == group} == set(boundaries) - {
            samples.max()
        }


def test_empty_input_returns_zero_count_and_null_quantiles(spark, at_any_size):
    empty_dist = Distribution.of(
        create_small_df(spark, [], "value double"), [], "value"
    )
    assert tuple(empty_dist.quantiles(quantile_levels(2)).first()) == (0, [None] * 3)


@pytest.mark.parametrize(
    ("upper_inclusive", "on_edges"), [(True, [1, 2]), (False, [2, 3])]
)
def test_bin_assignment_respects_edge_inclusivity(spark, upper_inclusive, on_edges):
    rows = [("x", value) for value in (-1e9, 1.0, 2.0, 1e9, None)]
    binned = BinEdges({"x": [1.0, 2.0]}, upper_inclusive).assign(
        create_small_df(spark, rows, "feature string, value double")
    )
    assert [row.bin_no for row in binned.collect()] == [1, *on_edges, 3, None]


def test_large_input_counts_match_exact_counts_in_single_pass(spark):
    edge_cases = [None, 0.0, -0.0, np.nan, -np.nan, 2.5, 2.5, -1e300]
    rows = [
        (edge_cases[i % len(edge_cases)], 1 + i * 1e-9, None, i % 3 // 2)
        for i in range(400)
    ]
    loans = create_small_df(
        spark, rows, "odd double, close double, blank double, y int"
    )
    columns = loans.columns[:-1]
    rows_read = spark.sparkContext.accumulator(0)

    @udf("double")
    def count_reads(value):
        rows_read.add(1)
        return value

    def collect_sorted(counts):
        return sorted(
            map(repr, counts.select("feature", "value", "n", "n_bad").collect())
        )

    with session_settings(spark, {TASK_ROWS_SETTING: "399"}):
        actual = count_near_quantiles(
            loans.withColumn("close", count_reads("close")), columns, [4], "y"
        )
        actual = collect_sorted(actual.withColumn("value", col("value") + 0.0))
    assert actual == collect_sorted(count_values(loans, columns, "double", label="y"))
    assert rows_read.value == len(rows)
