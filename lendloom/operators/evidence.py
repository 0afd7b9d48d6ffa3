"""Training feature statistics: bins, weight of evidence (WoE), information value and defaults."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from lendloom.config import LABEL, MISSING, RARE
from lendloom.functions.scoring import iv_strength
from lendloom.operators.distribution import Distribution
from lendloom.operators.features import CATEGORICAL, NUMERIC, FeatureSet
from lendloom.operators.reshape import fill_missing_keys
from lendloom.operators.tallies import (
    BinEdges,
    count_levels,
    count_near_quantiles,
    count_values,
)
from lendloom.runtime import checkpoint, run_concurrently, create_small_df

# Added to each bin's good and bad counts so that WoE stays finite when either count is zero.
SMOOTHING = 0.5


@dataclass(frozen=True)
class Binning:
    """Binning settings and the minimum information value for scorecard feature selection.

    Edges and medians are exact unless ``precision_bits`` is set. For example, 12 bits keeps the
    relative error within 0.05% and avoids storing exact value counts for a large portfolio.
    """

    max_bins: int = 10
    tree_bins: int = 64
    min_bin_share: float = 0.05
    min_level_loans: int = 500
    min_iv: float = 0.02
    precision_bits: int | None = None

    @property
    def bins(self) -> int:
        return max(2, min(self.max_bins, int(1 / self.min_bin_share)))


BINNING = Binning()


class Evidence:
    """Loan and default counts per feature value, at the granularity needed for quantiles.

    Edges, bin counts, WoE, medians and levels are all derived from these counts without
    rescanning the loans.
    """

    def __init__(
        self, loans_df: DataFrame, features: FeatureSet, binning: Binning = BINNING
    ) -> None:
        self.features = features
        self.binning = binning
        self._spark = loans_df.sparkSession
        if bits := binning.precision_bits:
            counts_df = count_values(
                loans_df, features.numeric, "double", label=LABEL, bits=bits
            )
        else:
            bin_counts = (2, binning.bins, binning.tree_bins)
            counts_df = count_near_quantiles(
                loans_df, features.numeric, bin_counts, LABEL
            )
        numeric_df = counts_df.selectExpr(
            "feature", "value", "n AS n_loans", "n_bad", "IF(value IS NULL, 0, n) AS n"
        )
        levels_df = count_values(loans_df, features.categorical, "string", label=LABEL)
        self.numbers, self.levels = run_concurrently(
            self._spark,
            lambda: Distribution(numeric_df, ["feature"]),
            lambda: checkpoint(levels_df),
        )

    def about(self, features: FeatureSet) -> Evidence:
        """Return the statistics for a subset of features without rescanning the loans."""
        if features == self.features:
            return self
        if missing_features := features.without(self.features.names).names:
            raise ValueError(
                f"there is no evidence about {', '.join(missing_features)}"
            )
        subset = copy(self)
        is_selected = col("feature").isin(*features.names)
        subset.features, subset.levels = features, self.levels.filter(is_selected)
        subset.numbers = Distribution(
            self.numbers.counts.filter(is_selected), ["feature"]
        )
        vars(subset).pop("cuts", None)
        return subset

    @cached_property
    def cuts(self) -> BinEdges:
        return BinEdges.at_quantiles(
            self.numbers, self.features.numeric, self.binning.bins, upper_inclusive=True
        )

    def outcomes(self) -> tuple[int, int]:
        """Return the total loan and default counts.

        Each loan is counted once per feature, so the sums are divided by the number of features.
        """
        numeric_df = self.numbers.counts.select("n_loans", "n_bad")
        counts_df = numeric_df.union(self.levels.select("n", "n_bad"))
        n_loans, n_bad = counts_df.agg(
            *[zeroifnull(F.sum(c)) for c in counts_df.columns]
        ).first()
        return n_loans // len(self.features.names), n_bad // len(self.features.names)

    def bin_edges(self) -> DataFrame:
        """Return bin bounds and loan counts for binnable numeric features, including empty bins."""
        schema = "feature string, bin_no int, bin_low double, bin_high double"
        binned_df = self.cuts.assign(self.numbers.counts)
        counts_df = binned_df.groupBy("feature", "bin_no").agg(
            F.sum("n").alias("n_loans")
        )
        bins_df = create_small_df(self._spark, self.cuts.bins(), schema)
        return bins_df.join(counts_df, ["feature", "bin_no"], "left").fillna(
            {"n_loans": 0}
        )

    def woe_table(self) -> DataFrame:
        """Return the WoE and information value of each non-empty bin."""
        is_binned = col("feature").isin(
            [name for name, edges in self.cuts.edges.items() if edges]
        )
        bin_label = coalesce(
            when(is_binned, col("bin_no").cast("string")), lit(MISSING)
        )
        numeric_df = self.cuts.assign(self.numbers.counts).withColumn(
            "bin_label", bin_label
        )
        levels_df = (
            self.levels.groupBy(
                "feature", coalesce("value", lit(MISSING)).alias("level")
            )
            .agg(F.sum("n").alias("n_loans"), F.sum("n_bad").alias("n_bad"))
            .withColumn(
                "bin_label", _pool_rare_levels("level", "n_loans", self.binning)
            )
        )
        columns = ["feature", "bin_label", "n_loans", "n_bad"]
        bins_df = (
            numeric_df.select(columns)
            .union(levels_df.select(columns))
            .groupBy("feature", "bin_label")
            .agg(F.sum("n_loans").alias("n_loans"), F.sum("n_bad").alias("n_bad"))
        )
        return with_woe(bins_df, ["feature"])

    def defaults(self) -> DataFrame:
        """Return numeric medians and categorical modes, breaking ties by the smallest level."""
        medians_df = self.numbers.quantiles([Fraction(1, 2)]).selectExpr(
            "feature", "n AS n_known", "quantiles[0] AS default_number"
        )
        modes_df = (
            self.levels.filter("value IS NOT NULL")
            .groupBy("feature")
            .agg(
                F.sum("n").alias("n_known"),
                min_by("value", struct(-col("n"), "value")).alias("default_level"),
            )
        )
        defaults_df = medians_df.unionByName(modes_df, allowMissingColumns=True)
        is_categorical = col("feature").isin(*self.features.categorical)
        return fill_missing_keys(defaults_df, "feature", self.features.names).select(
            "feature",
            when(is_categorical, CATEGORICAL).otherwise(NUMERIC).alias("kind"),
            coalesce("n_known", lit(0)).alias("n_known"),
            "default_number",
            "default_level",
        )


def with_woe(bins_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add WoE to bins with ``n_loans`` and ``n_bad``. Higher WoE means lower default risk."""
    window = Window.partitionBy(*by)

    def smoothed_share(count_col: str) -> Column:
        return (col(count_col) + SMOOTHING) / F.sum(col(count_col) + SMOOTHING).over(
            window
        )

    return (
        bins_df.selectExpr(
            "*", "n_loans - n_bad AS n_good", "n_bad / n_loans AS bad_rate"
        )
        .withColumns(
            {"dist_bad": smoothed_share("n_bad"), "dist_good": smoothed_share("n_good")}
        )
        .selectExpr("*", "ln(dist_good / dist_bad) AS woe")
        .selectExpr("*", "(dist_good - dist_bad) * woe AS iv")
    )


def information_value(woe_df: DataFrame, binning: Binning = BINNING) -> DataFrame:
    """Return each feature's information value, strength rating and scorecard selection flag."""
    iv_df = woe_df.groupBy("feature").agg(
        count("*").cast("int").alias("n_bins"), F.sum("iv").alias("iv")
    )
    iv = col("iv")
    return iv_df.withColumns(
        {"selected": iv >= binning.min_iv, "strength": iv_strength(iv)}
    )


def information_value_by_period(encoded_df: DataFrame, period_col: str) -> DataFrame:
    """Compute information value per period using fixed bins, from one row per loan and feature."""
    bins_df = encoded_df.groupBy("feature", period_col, "bin_label").agg(
        count("*").alias("n_loans"), F.sum(LABEL).alias("n_bad")
    )
    return (
        with_woe(bins_df, ["feature", period_col])
        .groupBy("feature", period_col)
        .agg(
            F.sum("n_loans").alias("n_loans"),
            count("*").cast("int").alias("n_bins"),
            F.sum("iv").alias("iv"),
        )
    )


def level_pooling(
    df: DataFrame, features: FeatureSet, binning: Binning = BINNING
) -> DataFrame:
    """Map levels from all splits to bins, pooling rare levels based only on fit split counts."""
    counts_df = count_levels(df, features.categorical, by=["split"])
    levels_df = counts_df.groupBy("feature", col("value").alias("level_name")).agg(
        expr("sum(IF(split = 'fit', n, 0)) AS n_fit"),
        expr("sum(IF(split = 'fit', 0, n)) AS n_later"),
    )
    return levels_df.withColumn(
        "bin_label", _pool_rare_levels("level_name", "n_fit", binning)
    )


def _pool_rare_levels(level_col: str, count_col: str, binning: Binning) -> Column:
    return when(col(count_col) >= binning.min_level_loans, col(level_col)).otherwise(
        RARE
    )
