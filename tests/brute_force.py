"""Brute-force reference implementations of the statistics, for data that fits in memory."""

import numpy as np
import pandas as pd

LABEL = "is_charged_off"


def auc(labels, scores):
    """Compute AUC by comparing every defaulted loan with every repaid loan."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.mean(
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])) + 1
        )
        / 2
    )


def ks(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    bad = scores[labels == 1]
    good = scores[labels == 0]
    return max(
        np.mean(bad >= cutoff) - np.mean(good >= cutoff) for cutoff in set(scores)
    )


def brier(labels, scores):
    return np.mean((np.asarray(scores) - np.asarray(labels)) ** 2)


def psi(expected_counts, actual_counts):
    expected, actual = (
        np.maximum(n / np.sum(n), 1e-6) for n in (expected_counts, actual_counts)
    )
    return np.sum((actual - expected) * np.log(actual / expected))


def isotonic_regression(scores, labels, eval_points):
    """Fit an isotonic regression with the max-min formula and evaluate it at ``eval_points``.

    Each fitted value is the maximum over interval starts of the minimum mean over interval ends.
    """
    knots, knot_indices = np.unique(scores, return_inverse=True)
    cum_loans = np.r_[0, np.cumsum(np.bincount(knot_indices))]
    cum_bad = np.r_[0, np.cumsum(np.bincount(knot_indices, labels))]
    fitted = np.zeros(len(knots))
    for start in range(len(knots)):
        means = (cum_bad[start + 1 :] - cum_bad[start]) / (
            cum_loans[start + 1 :] - cum_loans[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return np.interp(eval_points, knots, fitted)


def fit_ridge_logistic(inputs, labels):
    """Return the intercept and coefficients under an L2 penalty of ``0.5 * sum(coef ** 2)``."""
    design = np.column_stack([np.ones(len(inputs)), inputs])
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + penalty
        coefficients += np.linalg.solve(
            hessian, design.T @ (np.asarray(labels) - p) - penalty @ coefficients
        )
    return coefficients


class Scorecard:
    """End-to-end reference implementation of the scorecard in pandas."""

    def __init__(self, train_pdf, features):
        self.fit = train_pdf
        self.woe, self.iv = {}, {}
        for name in features:
            counts = (
                pd.crosstab(self._bins(train_pdf, name), train_pdf[LABEL].to_numpy())
                + 0.5
            )
            good_share = counts[0] / counts[0].sum()
            bad_share = counts[1] / counts[1].sum()
            self.woe[name] = np.log(good_share / bad_share)
            self.iv[name] = ((good_share - bad_share) * self.woe[name]).sum()
        self.selected = [name for name in features if self.iv[name] >= 0.02]
        self.solution = fit_ridge_logistic(self.weights(train_pdf), train_pdf[LABEL])

    def weights(self, loans_pdf):
        woe_columns = [
            self.woe[name].reindex(self._bins(loans_pdf, name)).fillna(0)
            for name in self.selected
        ]
        return np.column_stack(woe_columns)

    def probability(self, loans_pdf):
        return 1 / (
            1 + np.exp(-self.solution[0] - self.weights(loans_pdf) @ self.solution[1:])
        )

    def _bins(self, loans_pdf, name):
        if self.fit[name].dtype == object:
            counts = self.fit[name].fillna("__missing__").value_counts()
            levels = loans_pdf[name].fillna("__missing__")
            return np.where(
                levels.isin(counts.index[counts >= 500]), levels, "__rare__"
            )
        non_null = np.sort(self.fit[name].dropna())
        ranks = np.arange(11) * (len(non_null) - 1) / 10
        edges = (
            np.unique(np.interp(ranks, np.arange(len(non_null)), non_null))[1:-1]
            if len(non_null)
            else []
        )
        values = loans_pdf[name].to_numpy(float)
        return np.where(
            np.isnan(values) | (len(edges) == 0), -1, np.searchsorted(edges, values)
        )
