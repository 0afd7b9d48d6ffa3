"""Tests for tree ensemble scoring, gradient boosting and probability calibration."""

import math
from dataclasses import replace
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from lendloom.config import LABEL
from lendloom.models.calibration import CalibrationMap
from lendloom.models.trees import Node, TreeEnsemble
from lendloom.operators.features import FeatureSet
from lendloom.runtime import create_small_df
from tests import brute_force

FEATURES = FeatureSet(("x", "blank"), ("c",))


def predict_row(ensemble, row):
    log_odds = ensemble.base
    for nodes in ensemble.trees:
        node = nodes[0]
        while node.feature:
            value = row[node.feature]
            if value is None:
                go_left = node.missing_left
            else:
                go_left = (
                    value in node.left_levels
                    if node.threshold is None
                    else value <= node.threshold
                )
            node = nodes[node.left_node if go_left else node.right_node]
        log_odds += node.leaf_value
    return 1 / (1 + math.exp(-log_odds))


@pytest.mark.parametrize("max_compiled_nodes", [1_000, 0])
def test_compiled_and_batched_scoring_match_tree_traversal(spark, max_compiled_nodes):
    def make_tree(missing_left, left_levels, scale):
        leaves = [Node(leaf_value=scale * value) for value in (1.0, -2.0, 4.0)]
        return (
            Node("x", 1.0, None, missing_left, 4, 1),
            Node("c", None, left_levels, missing_left, 3, 2),
            *leaves,
        )

    trees = (
        make_tree(True, ["a"], 0.1),
        make_tree(False, ["b", "it's"], 0.01),
        make_tree(True, [], 0.001),
        (Node(leaf_value=0.3),),
    )
    ensemble = TreeEnsemble(-1.0, trees)
    features_df = create_small_df(
        spark,
        product([None, 0.0, 1.0, 1.5], [None, "a", "it's", "z"]),
        "x double, c string",
    )
    for row in features_df.withColumn(
        "p", ensemble.probability(max_compiled_nodes)
    ).collect():
        assert row.p == pytest.approx(predict_row(ensemble, row), abs=1e-15)


def make_risky_loans(spark, seed, signal=1.0):
    """Generate loans with higher default risk for null ``x`` and two non-adjacent ``c`` levels."""
    rng = np.random.default_rng(seed)
    rows = []
    for loan_id in range(3_000):
        x = None if rng.random() < 0.2 else rng.normal()
        level = rng.choice(list("aaaabbbccd"))
        risk = 0.1 + signal * (0.4 * (x is None) + 0.35 * (level in "bd"))
        rows.append((loan_id, x, None, level, risk, int(rng.random() < risk)))
    return create_small_df(
        spark,
        rows,
        f"id bigint, x double, blank double, c string, risk double, {LABEL} int",
    )


def reference_newton_steps(loans, depth, settings):
    """Return each loan's Newton step from a tree built by exhaustive split search at each node."""

    def newton_step(subset):
        hessian = (subset.p * (1 - subset.p)).sum() + settings.leaf_penalty
        return (subset[LABEL] - subset.p).sum() / hessian

    def split_score(*subsets):
        return sum(
            newton_step(subset) * (subset[LABEL] - subset.p).sum() for subset in subsets
        )

    masks = [loans.x <= threshold for threshold in loans.x.dropna().unique()]
    masks += [mask | loans.x.isna() for mask in masks]
    masks += [
        loans.c.isin(levels) for size in (1, 2) for levels in combinations("abcd", size)
    ]
    splits = [(loans[mask], loans[~mask]) for mask in masks if depth]
    valid_splits = [
        split for split in splits if min(map(len, split)) >= settings.min_leaf_loans
    ]
    best_split = max([(loans,), *valid_splits], key=lambda split: split_score(*split))
    if len(best_split) == 1:
        return pd.Series(newton_step(loans), loans.index)
    return pd.concat(
        [reference_newton_steps(subset, depth - 1, settings) for subset in best_split]
    ).sort_index()


@pytest.mark.parametrize("n_loans", [1, 2, 1_500])
def test_calibration_matches_reference_isotonic_regression(spark, at_any_size, n_loans):
    rng = np.random.default_rng(n_loans)
    scores = np.where(
        rng.random(n_loans) < 0.3, 0.5, rng.uniform(0.1, 0.9, n_loans).round(3)
    )
    labels = (rng.random(n_loans) < scores).astype(int)
    loans_df = create_small_df(
        spark, zip(scores, labels, strict=True), f"p double, {LABEL} int"
    )
    eval_scores = np.r_[scores, np.linspace(0, 1, 777)]
    calibrated_df = CalibrationMap.fit(loans_df, "p").apply(
        create_small_df(spark, zip(eval_scores), "p double"), "p", "q"
    )
    assert [row.q for row in calibrated_df.collect()] == pytest.approx(
        brute_force.isotonic_regression(scores, labels, eval_scores), abs=1e-12
    )


def test_calibration_fit_on_empty_input_returns_null(spark):
    loans_df = create_small_df(spark, [(0.5, 1)], f"p double, {LABEL} int")
    assert (
        CalibrationMap.fit(loans_df.limit(0), "p").apply(loans_df, "p", "q").first().q
        is None
    )


@pytest.fixture(scope="module")
def logged(small_book):
    scored_df = small_book.with_scores(small_book.loans).select(
        "id", "split", "vintage", "issue_date", "p_raw", LABEL
    )
    return scored_df.toPandas().astype({"issue_date": "datetime64[ns]"})
