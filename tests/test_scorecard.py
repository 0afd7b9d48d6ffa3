"""Tests for the scorecard and related analyses against a pandas reference implementation."""

import math

import numpy as np
import pytest

from lendloom.config import LABEL
from lendloom.models.scorecard import Bin, Characteristic, Scorecard
from lendloom.operators.evidence import Binning, Evidence
from lendloom.operators.features import FeatureSet
from lendloom.operators.levels import encode_levels
from lendloom.plans import inputs, scorecards
from lendloom.runtime import TASK_ROWS_SETTING, session_settings, create_small_df
from lendloom.sources.model_store import load_scorecard
from tests import brute_force
from tests.support import assert_same_rows, collect_by_key


@pytest.fixture(scope="module")
def expected(small_book, small_matrix):
    return brute_force.Scorecard(
        small_matrix[small_matrix.split == "fit"], small_book.features.names
    )


def make_loans_and_evidence(spark, **counts_by_level):
    rows = [
        (None if level == "unknown" else level, outcome)
        for level, (n_good, n_bad) in counts_by_level.items()
        for outcome in [0] * n_good + [1] * n_bad
    ]
    loans = create_small_df(spark, rows, f"x string, {LABEL} int")
    return loans, Evidence(
        loans, FeatureSet(categorical=("x",)), Binning(min_level_loans=20)
    )


def test_lower_risk_bins_have_higher_woe_and_rare_levels_are_pooled(spark):
    _, evidence = make_loans_and_evidence(
        spark, safe=(70, 0), risky=(30, 40), thin=(9, 1), unknown=(3, 3)
    )
    bins = collect_by_key(evidence.woe_table(), "bin_label")
    assert set(bins) == {"safe", "risky", "__rare__"} and bins["__rare__"].n_loans == 16
    assert math.inf > bins["safe"].woe > 0 > bins["risky"].woe
    assert evidence.defaults().first().default_level == "risky"


def test_limited_precision_bounds_cardinality_and_keeps_edges_within_tolerance(spark):
    values = np.r_[np.random.default_rng(8).normal(3, 2, 5_000), 0.0, 5e-324]
    rows = [(value, 0) for value in [*values.tolist(), None]]
    loans = create_small_df(spark, rows, f"x double, {LABEL} int")
    evidence = Evidence(loans, FeatureSet(("x",)), Binning(precision_bits=7))
    assert evidence.numbers.counts.count() < 1_000 and evidence.outcomes() == (
        len(rows),
        0,
    )
    deciles = np.quantile(values, np.arange(1, 10) / 10)
    assert evidence.cuts.edges["x"] == pytest.approx(deciles, rel=2**-6)


def test_large_input_path_gives_same_woe_from_fewer_value_counts(spark):
    loans = spark.range(60_000).selectExpr(
        "IF(id % 9 = 0, NULL, IF(id % 3 = 0, 1500D, 1000 + id * id % 60013 / 29)) AS amount",
        "double(id % 5 - 2) AS few",
        f"int(id % 7 = 0) AS {LABEL}",
    )
    features = FeatureSet(("amount", "few"))
    baseline = Evidence(loans, features)
    with session_settings(spark, {TASK_ROWS_SETTING: "20000"}):
        bucketed = Evidence(loans, features)
    assert bucketed.numbers.counts.count() < baseline.numbers.counts.count() / 4
    assert bucketed.cuts == baseline.cuts and bucketed.outcomes() == baseline.outcomes()
    for get_table in (
        Evidence.woe_table,
        Evidence.defaults,
        lambda e: e.numbers.dividing_values(64),
    ):
        assert_same_rows(get_table(bucketed).collect(), get_table(baseline).collect())


def test_saved_levels_reproduce_categorical_encoding(spark, small_book, out):
    encoded = inputs.category_alignment(spark, small_book.tables.path, out.path)
    saved_levels = out.latest().read("levels")
    categorical = small_book.features.categorical
    reencoded = encode_levels(
        small_book.matrix, saved_levels, categorical, key=["id", "split"]
    )
    assert_same_rows(reencoded.collect(), encoded.collect())


def test_fitted_coefficients_match_reference(spark, small_book, expected, out):
    actual = collect_by_key(
        scorecards.scorecard_fit(spark, small_book.tables.path, out.path), "feature"
    )
    scored = small_book.matrix.withColumn(
        "p", load_scorecard(out.latest()).probability()
    ).toPandas()
    assert scored.p.to_numpy() == pytest.approx(expected.probability(scored))
    names = ["(intercept)", *expected.selected]
    assert set(actual) == set(names)
    assert [actual[name].coefficient for name in names] == pytest.approx(
        expected.solution, abs=1e-6
    )
    assert all(
        actual[name].iv == pytest.approx(expected.iv[name])
        for name in expected.selected
    )


def test_points_table_matches_reference(spark, small_dir, expected):
    table = scorecards.scorecard_points_table(spark, small_dir).toPandas()
    assert table.feature_iv.is_monotonic_decreasing
    assert set(table.feature) == set(expected.selected)
    for name, coefficient in zip(expected.selected, expected.solution[1:], strict=True):
        expected_points = -20 / math.log(2) * coefficient * expected.woe[name]
        actual_points = table[table.feature == name].points
        assert sorted(actual_points) == pytest.approx(sorted(expected_points), abs=1e-4)


def test_loan_scores_match_reference(spark, small_dir, small_matrix, expected):
    actual = (
        scorecards.scorecard_scores(spark, small_dir)
        .toPandas()
        .set_index("id")
        .loc[small_matrix.id]
    )
    p = expected.probability(small_matrix)
    assert actual.p_default.to_numpy() == pytest.approx(p)
    assert actual.points.to_numpy() == pytest.approx(
        600 + 20 * np.log2((1 - p) / (10 * p))
    )


def expected_auc_and_brier(model, loans):
    p = model.probability(loans)
    return pytest.approx(
        (brute_force.auc(loans[LABEL], p), brute_force.brier(loans[LABEL], p)), rel=1e-4
    )


def test_geography_ablation_matches_reference(
    spark, small_dir, small_book, small_matrix, expected
):
    feature_names = [*small_book.features.names, "zip_code", "addr_state"]
    geo_model = brute_force.Scorecard(expected.fit, feature_names)
    test_loans = small_matrix[small_matrix.split == "test"]
    actual = collect_by_key(
        scorecards.geography_exclusion_cost(spark, small_dir), "variant"
    )
    without_geo = actual["without_geography"]
    with_geo = actual["with_geography"]
    assert without_geo[1:4] == (len(expected.selected), None, None)
    assert with_geo[1:4] == pytest.approx(
        (len(expected.selected) + 1, geo_model.iv["zip_code"], 0)
    )
    assert (without_geo.auc, without_geo.brier) == expected_auc_and_brier(
        expected, test_loans
    )
    assert (with_geo.auc, with_geo.brier) == expected_auc_and_brier(
        geo_model, test_loans
    )


def test_fits_separate_scorecard_per_term(
    spark, small_dir, small_book, small_matrix, expected
):
    actual = collect_by_key(
        scorecards.segmented_scorecards(spark, small_dir), "term_months"
    )
    assert set(actual) == {36, 60}
    for term, row in actual.items():
        loans = small_matrix[small_matrix.term_months == term]
        train = loans[loans.split == "fit"]
        holdout = loans[loans.split != "fit"]
        segment_model = brute_force.Scorecard(train, small_book.features.names)
        assert (row.n_fit, row.n_selected, row.n_later) == (
            len(train),
            len(segment_model.selected),
            len(holdout),
        )
        assert (row.auc_segment, row.brier_segment) == expected_auc_and_brier(
            segment_model, holdout
        )
        assert (row.auc_pooled, row.brier_pooled) == expected_auc_and_brier(
            expected, holdout
        )


def test_walk_forward_trains_only_on_previously_matured_loans(
    spark, small_book, small_matrix
):
    actual = collect_by_key(
        scorecards.walk_forward_retraining(spark, small_book.tables.path),
        "vintage_year",
    )
    maturity_year = small_matrix.vintage_year + small_matrix.term_months // 12
    feature_names = small_book.features.names
    models = {
        year: brute_force.Scorecard(small_matrix[maturity_year < year], feature_names)
        for year in actual
    }
    assert set(actual) == {2013, 2014, 2015}
    for year, row in actual.items():
        model = models[year]
        loans = small_matrix[small_matrix.vintage_year == year]
        assert row[1:4] == (len(model.fit), len(model.selected), len(loans))
        assert row[4:6] == pytest.approx(
            (loans[LABEL].mean(), model.probability(loans).mean())
        )
        assert (row.auc, row.brier) == expected_auc_and_brier(model, loans)
        assert (row.auc_first, row.brier_first) == expected_auc_and_brier(
            models[2013], loans
        )


def test_reason_codes_rank_by_points_lost_and_skip_unbinned_values(spark):
    def make_numeric_characteristic(feature, penalty):
        bins = (Bin("low", None, 1.0, 0.0), Bin("high", 1.0, None, -penalty))
        return Characteristic(feature, "numeric", bins, -math.log(2) / 20)

    categorical_bins = (Bin("good", None, None, 0.0), Bin("__rare__", None, None, -9.0))
    scorecard = Scorecard(
        (
            make_numeric_characteristic("b", 5),
            make_numeric_characteristic("a", 5),
            Characteristic("c", "categorical", categorical_bins, -math.log(2) / 20),
        )
    )
    df = create_small_df(
        spark, [(2.0, 2.0, None), (1.0, None, "good")], "a double, b double, c string"
    )
    high_risk_reasons, low_risk_reasons = (
        row[0] for row in df.select(scorecard.reasons(limit=2)).collect()
    )
    assert [tuple(reason) for reason in high_risk_reasons] == [
        ("c", "__rare__", 9.0),
        ("b", "high", 5.0),
    ]
    assert low_risk_reasons == []
