"""Tests for the population stability index (PSI) and sketch-based approximations."""

import numpy as np
import pytest
from lendloom.plans import columns, scorecards, stability
from tests import brute_force
from tests.support import collect_by_key

RNG = np.random.default_rng(4)
NORMAL_SAMPLES = RNG.normal(size=2_001).tolist()


def assert_near_deciles(edges, values):
    assert edges == sorted(edges) and set(edges) <= set(values)
    for decile, edge in enumerate(edges, start=1):
        target_rank = decile * len(values) / 10
        tolerance = 0.001 * len(values) + 1
        assert (values < edge).sum() <= target_rank + tolerance and (
            values <= edge
        ).sum() >= target_rank - tolerance


def test_approx_deciles_are_within_rank_tolerance(
    spark, small_dir, small_book, small_matrix
):
    actual = collect_by_key(
        scorecards.approx_bin_edges(spark, small_dir), "feature", "decile"
    )
    for feature in small_book.features.numeric:
        values = small_matrix[small_matrix.split == "fit"][feature].dropna()
        rows = [actual[key] for key in sorted(actual) if key[0] == feature]
        assert [row.n_values for row in rows] == [len(values)] * (
            9 if len(values) else 0
        )
        assert_near_deciles([row.edge for row in rows], values)


def test_psi_is_exact_over_approx_deciles(spark, small_dir, small_book, small_matrix):
    splits = [
        small_matrix[small_matrix.split != "test"],
        small_matrix[small_matrix.split == "test"],
    ]
    actual = collect_by_key(stability.approx_feature_drift(spark, small_dir), "feature")
    assert set(actual) == {
        f
        for f in small_book.features.numeric
        if min(s[f].count() for s in splits) >= 100
    }
    for feature, row in actual.items():
        baseline, comparison = (split[feature].dropna() for split in splits)
        assert_near_deciles(row.edges, baseline)
        bins = [-np.inf, *sorted(set(row.edges)), np.inf]
        assert (row.n_baseline, row.n_later) == (len(baseline), len(comparison))
        assert row.psi == pytest.approx(
            brute_force.psi(*(np.histogram(v, bins)[0] for v in (baseline, comparison)))
        )


def test_approx_distinct_counts_are_within_five_percent(spark, small_dir, small_book):
    raw = small_book.raw.toPandas()
    by_year = raw.groupby(raw.issue_d.str.extract(r"^ *[A-Za-z]{3}-(\d{4}) *$")[0])
    actual = collect_by_key(
        columns.approx_column_cardinality(spark, small_dir),
        "vintage_year",
        "column_name",
    )
    assert len(actual) == len(by_year) * len(raw.columns)
    for (year, column), row in actual.items():
        values = by_year.get_group(str(year))[column]
        assert row.n_values == values.count()
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05)
