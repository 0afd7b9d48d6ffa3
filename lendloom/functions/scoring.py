"""Credit scoring formulas: probabilities, scorecard points, information value and PSI."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, log2, when

# Population stability index (PSI): the floor applied to bin shares, and the drift thresholds.
SHARE_FLOOR = 1e-6
PSI_INVESTIGATE = 0.10
PSI_SHIFTED = 0.25


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class PointsScale:
    """Scorecard scaling: the score at repayment odds ``base_odds`` and points to double the odds."""

    base_points: float = 600.0
    base_odds: float = 10.0
    points_to_double: float = 20.0

    def points(self, p_default: Column) -> Column:
        """Convert a default probability to scorecard points; higher scores mean lower risk."""
        p = clip(p_default, 0.000001, 0.999999)
        return self.base_points + self.points_to_double * log2(
            (1 - p) / (self.base_odds * p)
        )

    def worth(self, log_odds_delta: float) -> float:
        """Convert a change in the log-odds of default to a change in points."""
        return -self.points_to_double / math.log(2) * log_odds_delta


POINTS_SCALE = PointsScale()


def iv_strength(iv: Column) -> Column:
    """Map an information value to its conventional strength label. Upper bounds are inclusive."""
    return (
        when(iv <= 0.02, "useless")
        .when(iv <= 0.1, "weak")
        .when(iv <= 0.3, "medium")
        .otherwise("strong")
    )


def psi_term(expected_share: str, actual_share: str) -> str:
    """Build the SQL for one bin's contribution to PSI. A null share is treated as 0."""
    expected, actual = (
        f"greatest({share}, {SHARE_FLOOR}D)" for share in (expected_share, actual_share)
    )
    return f"({actual} - {expected}) * ln({actual} / {expected})"


def psi_verdict(psi: Column) -> Column:
    """Map a PSI value to a drift status. Lower bounds are inclusive."""
    return (
        when(psi.isNull(), "insufficient data")
        .when(psi < PSI_INVESTIGATE, "stable")
        .when(psi < PSI_SHIFTED, "investigate")
        .otherwise("shifted")
    )
