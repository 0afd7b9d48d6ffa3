"""Isotonic calibration of raw model scores into probabilities suitable for pricing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from lendloom.config import LABEL
from lendloom.functions import sql
from lendloom.runtime import (
    TASK_ROWS_SETTING,
    checkpoint,
    get_size_limit,
    create_small_df,
)

MIN_ROWS_PER_RANGE = 100


@dataclass(frozen=True)
class CalibrationMap:
    """A non-decreasing piecewise linear curve through knots ``(x, y)``, clamped at both ends."""

    x: tuple[float, ...]
    y: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, score_col: str) -> CalibrationMap:
        """Fit the non-decreasing map that minimises squared error against loan outcomes."""
        counts_df = df.groupBy(score_col).agg(
            count("*").alias("n"), F.sum(LABEL).alias("n_bad")
        )
        return cls.fit_counts(counts_df, score_col)

    @classmethod
    def fit_counts(cls, counts_df: DataFrame, score_col: str) -> CalibrationMap:
        """Fit from pre-aggregated rows, each representing ``n`` loans with ``n_bad`` defaults.

        Spark ML pools adjacent violators in one task per score range, then merges only the pools.
        It creates one range per input partition, so the partition count scales with the row count.
        """
        rates_df = counts_df.selectExpr(
            f"{score_col} AS features", "n_bad / n AS label", "double(n) AS weight"
        )
        rates_df = checkpoint(rates_df)
        rows_per_task = max(
            get_size_limit(counts_df.sparkSession, TASK_ROWS_SETTING),
            MIN_ROWS_PER_RANGE,
        )
        n_partitions = rates_df.count() // rows_per_task + 1
        model = IsotonicRegression(weightCol="weight").fit(
            rates_df.repartition(n_partitions)
        )
        x = model.boundaries.toArray()
        y = model.predictions.toArray()
        return cls(tuple(x.tolist()), tuple(y.tolist()))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        knots = zip(self.x, self.y, strict=True)
        return create_small_df(spark, knots, "p_raw double, p_calibrated double")

    def apply(self, df: DataFrame, score_col: str, output_col: str) -> DataFrame:
        """Add the calibrated score as ``output_col``, which is null if the map has no knots.

        The segment is found by binary search with one projection per iteration, so the plan stays
        small enough for code generation with any number of knots.
        """
        if len(self.x) < 2:
            return df.withColumn(
                output_col, lit(self.y[0] if self.y else None).cast("double")
            )
        x, y = (sql.constant(knots, "array<double>") for knots in (self.x, self.y))
        starts = sql.constant(self.x[:-1], "array<double>")
        df = df.withColumn("_knot", lit(0))
        for bit in reversed(range((len(self.x) - 2).bit_length())):
            candidate = f"_knot + {1 << bit}"
            next_knot = expr(
                f"IF({score_col} >= get({starts}, {candidate}), {candidate}, _knot)"
            )
            df = df.withColumn("_knot", next_knot)
        x0 = f"{x}[_knot]"
        x1 = f"{x}[_knot + 1]"
        y0 = f"{y}[_knot]"
        y1 = f"{y}[_knot + 1]"
        interpolation_sql = f"""CASE
            WHEN {score_col} <= {x0} THEN {y0}
            WHEN {score_col} >= {x1} THEN {y1}
            ELSE {y0} + ({y1} - {y0}) * (({score_col} - {x0}) / ({x1} - {x0}))
        END"""
        return df.withColumn(output_col, expr(interpolation_sql)).drop("_knot")
