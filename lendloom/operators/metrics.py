"""Ranking and calibration metrics for loan scores, computed across models and groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    floor,
    log,
    row_number,
    sqrt,
)

from lendloom.config import LABEL
from lendloom.functions.scoring import clip
from lendloom.operators.distribution import Distribution, quantile_levels
from lendloom.operators.reshape import stack
from lendloom.runtime import checkpoint

LOG_LOSS_CLIP = 1e-7

# Aggregates over running totals in descending score order. Metrics are null for single-class groups.
_BAD_COUNT = "nullif(sum(n_bad), 0)"
_GOOD_COUNT = "nullif(sum(n - n_bad), 0)"
_TPR = "try_divide(n_bad_through, n_bad_total)"
_FPR = "try_divide(n_through - n_bad_through, n_total - n_bad_total)"
_PRECISION = "(n_bad_through / n_through)"
_AUC = f"sum((n - n_bad) * (n_bad_through - n_bad / 2)) / (double({_BAD_COUNT}) * {_GOOD_COUNT})"
_KS = f"max({_TPR} - {_FPR})"
_RANKING_METRICS = (
    "sum(n) AS n",
    "sum(n_bad) AS n_bad",
    f"{_AUC} AS auc",
    f"2 * {_AUC} - 1 AS gini",
    f"{_KS} AS ks",
    f"IF({_GOOD_COUNT} > 0, sum(n_bad * {_PRECISION}) / {_BAD_COUNT}, NULL) AS average_precision",
)


def stack_models(
    scored_df: DataFrame, models: Mapping[str, Column | str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot scores to one row per loan and ``model``, with the probability in ``p``."""
    return stack(scored_df, models, "model", "p", keep=[*keep, LABEL])


class ScoreCurve:
    """Loan and default counts per group and distinct score, from which all metrics are computed."""

    def __init__(self, counts_df: DataFrame, by: Sequence[str]) -> None:
        """``counts_df`` has one row per group and score ``p``, with ``n`` and ``n_bad``."""
        self.by = list(by)
        self._scores = Distribution(counts_df, by, "p")

    @classmethod
    def of(
        cls, scored_df: DataFrame, by: Sequence[str], score_col: str = "p"
    ) -> ScoreCurve:
        grouped = scored_df.groupBy(*by, col(score_col).alias("p"))
        return cls(grouped.agg(count("*").alias("n"), F.sum(LABEL).alias("n_bad")), by)

    def ranking(self) -> DataFrame:
        """Compute AUC (ties count as half), Gini, KS and average precision for any ordinal score."""
        return self._descending().groupBy(*self.by).agg(*map(expr, _RANKING_METRICS))

    def metrics(self) -> DataFrame:
        """Compute the ranking metrics plus Brier score, log loss and calibration error."""
        p = col("p")
        n = col("n")
        n_bad = col("n_bad")
        clipped = clip(p, LOG_LOSS_CLIP, 1 - LOG_LOSS_CLIP)
        totals = {
            "brier": n_bad * (1 - p) ** 2 + (n - n_bad) * p**2,
            "log_loss": -n_bad * log(clipped) - (n - n_bad) * log(1 - clipped),
            "mean_predicted": n * p,
            "observed_rate": n_bad,
        }
        means = [
            (F.sum(total) / F.sum(n)).alias(name) for name, total in totals.items()
        ]
        metrics_df = (
            self._descending()
            .groupBy(*self.by)
            .agg(*map(expr, _RANKING_METRICS), *means)
        )
        return metrics_df.selectExpr(
            "*", "mean_predicted - observed_rate AS calibration_error"
        )

    def points(self) -> DataFrame:
        """Return the ROC and precision-recall curves, with one point per distinct score."""
        return self._descending().selectExpr(
            *self.by,
            "p AS threshold",
            "n_bad_through AS n_bad",
            "n_through - n_bad_through AS n_good",
            f"{_TPR} AS tpr",
            f"{_FPR} AS fpr",
            f"{_PRECISION} AS flagged_bad_rate",
        )

    def youden(self) -> DataFrame:
        """Find the threshold maximising Youden's J, or null (approve all) if J is never positive."""
        # Scale TPR - FPR by both class sizes to get an integer, so ties compare exactly.
        separation = (
            "CAST(n_bad_through AS DECIMAL(18, 0)) * CAST(n_total AS DECIMAL(18, 0))"
            " - CAST(n_through AS DECIMAL(18, 0)) * CAST(n_bad_total AS DECIMAL(18, 0))"
        )
        candidate = (
            f"struct({separation} AS separation, p, {_TPR} AS tpr, {_FPR} AS fpr,"
            " (n_total - n_through + n) / n_total AS approval_rate)"
        )
        best_candidate = expr(f"max(IF({separation} > 0, {candidate}, NULL)) AS best")
        return (
            self._descending()
            .groupBy(*self.by)
            .agg(best_candidate)
            .selectExpr(
                *self.by,
                "best.p AS threshold",
                "best.tpr",
                "best.fpr",
                "best.tpr - best.fpr AS youden_j",
                "coalesce(best.approval_rate, 1D) AS approval_rate",
            )
        )

    def calibration_buckets(self, num_buckets: int = 20) -> DataFrame:
        """Compute predicted and observed default rates per quantile bucket, keeping ties together."""
        edges_df = self._scores.quantiles(quantile_levels(num_buckets)).selectExpr(
            *self.by, "array_remove(quantiles, quantiles[0]) AS edges"
        )
        buckets_df = (
            self._scores.counts.join(edges_df, self.by, "left")
            .groupBy(*self.by, expr("size(filter(edges, edge -> edge < p)) AS bucket"))
            .agg(
                expr("sum(n) AS n_loans"),
                expr("sum(n * p) / sum(n) AS predicted"),
                expr("sum(n_bad) / sum(n) AS observed"),
            )
        )
        bucket_no = row_number().over(Window.partitionBy(*self.by).orderBy("bucket"))
        return buckets_df.select(
            *self.by, bucket_no.alias("bucket_no"), "n_loans", "predicted", "observed"
        )

    def _descending(self) -> DataFrame:
        return self._scores.running_totals("n", "n_bad", descending=True)


def compute_performance_metrics(
    scored_df: DataFrame, by: Sequence[str], score_col: str = "p"
) -> DataFrame:
    """Compute loan count, default rate, mean prediction, Brier score and AUC per group."""
    metrics_df = ScoreCurve.of(scored_df, by, score_col).metrics()
    return metrics_df.selectExpr(
        *by,
        "n AS n_loans",
        "observed_rate AS default_rate",
        "mean_predicted",
        "brier",
        "auc",
    )


def approximate_ranking_metrics(
    scored_df: DataFrame,
    by: Sequence[str],
    auc_tolerance: float = 0.002,
    ks_tolerance: float = 0.01,
    num_bins: int = 16_384,
) -> DataFrame:
    """Approximate AUC and KS within the given tolerances from a fixed-bin histogram of ``p``.

    Only bins with multiple distinct scores and both classes introduce error, and their counts give
    an upper bound on it. Falls back to exact ranking if any bound exceeds its tolerance.
    """
    histogram_df = scored_df.groupBy(
        *by, floor(sqrt("p") * num_bins).alias("cell")
    ).agg(
        count("*").alias("n"),
        F.sum(LABEL).alias("n_bad"),
        expr("min(p) < max(p) AS mixed"),
    )
    group_window = Window.partitionBy(*by)
    windows = {"through": group_window.orderBy(desc("cell")), "total": group_window}
    cumulative_df = histogram_df.withColumns(
        {
            f"{c}_{suffix}": F.sum(c).over(w)
            for c in ("n", "n_bad")
            for suffix, w in windows.items()
        }
    )
    auc_error_bound = f"sum(IF(mixed, double(n_bad) * (n - n_bad), 0)) / (2D * {_BAD_COUNT} * {_GOOD_COUNT})"
    ks_upper_bound = f"max({_TPR} - {_FPR} + IF(mixed, try_divide(n - n_bad, n_total - n_bad_total), 0))"
    exceeds_tolerance = f"{auc_error_bound} > {auc_tolerance} OR {ks_upper_bound} - {_KS} > {ks_tolerance} AS too_coarse"
    metrics_df = checkpoint(
        cumulative_df.groupBy(*by).agg(
            *map(expr, (*_RANKING_METRICS, exceeds_tolerance))
        )
    )
    if not metrics_df.filter("too_coarse").isEmpty():
        metrics_df = ScoreCurve.of(scored_df, by).ranking()
    return metrics_df.select(*by, "n", "n_bad", "auc", "ks")


def compute_pricing_gap(
    scored_df: DataFrame, raw_col: str, calibrated_col: str
) -> DataFrame:
    """Measure how much of the raw score's pricing gap calibration closes, per vintage and overall."""
    means_df = scored_df.rollup("vintage").agg(
        count("*").alias("n_loans"),
        avg(LABEL).alias("observed_rate"),
        avg(raw_col).alias("mean_raw"),
        avg(calibrated_col).alias("mean_calibrated"),
    )
    gaps_df = means_df.fillna({"vintage": "all"}).selectExpr(
        "*",
        "observed_rate - mean_raw AS gap_before",
        "observed_rate - mean_calibrated AS gap_after",
    )
    share_closed = (
        "coalesce(try_divide(gap_before - gap_after, gap_before), 0D) AS share_closed"
    )
    return gaps_df.selectExpr("*", share_closed)
