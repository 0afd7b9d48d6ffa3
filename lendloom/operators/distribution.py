"""Exact distributed order statistics that avoid sorting a large group in a single task.

Quantiles, ROC curves, AUC and KS all need the cumulative weight at each distinct value. A window
partitioned by group would compute this in one task per group. Instead, distinct values are
range-partitioned, sorted and split into fixed-size slices. Each slice computes a local running
total, offset by the sum of the preceding slices. Ties are pre-aggregated, so skewed values or
groups cannot overload a slice. Inputs small enough for one task use a single slice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lendloom.runtime import broadcast_if_small, checkpoint, checkpoint_and_check_size

SLICE_ROWS = 1 << 16

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def quantile_levels(parts: int) -> list[Fraction]:
    """Return the evenly spaced quantile levels 0, 1/parts, ..., 1."""
    return [Fraction(step, parts) for step in range(parts + 1)]


class Distribution:
    """Weighted distribution of distinct values within each group.

    ``counts_df`` must have one row per group and value. The grouping columns ``by`` must be
    non-null. Null values rank lowest.
    """

    def __init__(
        self, counts_df: DataFrame, by: Sequence[str], value: str = "value"
    ) -> None:
        self.by = list(by)
        self.value = value
        self._sliced, self._is_one_slice = checkpoint_and_check_size(
            counts_df.withColumn("_slice", lit(0))
        )
        if not self._is_one_slice:
            # Range bounds are sampled, so checkpoint to keep slices stable across reads and retries.
            sort_cols = [*self.by, value]
            sorted_df = self._sliced.repartitionByRange(
                *sort_cols
            ).sortWithinPartitions(*sort_cols)
            slice_id = F.expr(f"monotonically_increasing_id() div {SLICE_ROWS}")
            self._sliced = checkpoint(sorted_df.withColumn("_slice", slice_id))

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str], value: str) -> Distribution:
        """Build the distribution of a column, using row counts as the weight ``n``."""
        return cls(df.groupBy(*by, value).agg(count("*").alias("n")), by, value)

    @property
    def counts(self) -> DataFrame:
        return self._sliced.drop("_slice")

    def running_totals(
        self, *weights: str, descending: bool = False, spanning: str = "true"
    ) -> DataFrame:
        """Add the inclusive running sum ``<weight>_through`` and group total ``<weight>_total``.

        ``spanning`` is a SQL predicate on these columns that filters values by their rank range.
        It is first applied to slice totals to prune slices, so only matching slices are sorted.
        """
        direction = "DESC" if descending else "ASC"
        slice_keys = [*self.by, "_slice"]
        window = _window_spec(slice_keys, f"{self.value} {direction}")
        if self._is_one_slice:
            totals_df = self._sliced.selectExpr(
                "* EXCEPT (_slice)", *_totals(weights, window)
            )
            return totals_df.filter(spanning)
        offsets_df = (
            self._sliced.groupBy(*slice_keys)
            .agg(*[F.sum(w).alias(w) for w in weights])
            .selectExpr(
                "*", *_totals(weights, _window_spec(self.by, f"_slice {direction}"))
            )
            .filter(spanning)
            .selectExpr(
                *slice_keys,
                *[f"{w}_through - {w} AS {w}_before" for w in weights],
                *[f"{w}_total" for w in weights],
            )
        )
        totals_df = self._sliced.join(
            broadcast_if_small(offsets_df), slice_keys
        ).selectExpr(
            *self.counts.columns,
            *[
                f"{w}_before + sum({w}) OVER ({window} {_CUMULATIVE_FRAME}) AS {w}_through"
                for w in weights
            ],
            *[f"{w}_total" for w in weights],
        )
        return totals_df.filter(spanning)

    def quantiles(self, levels: Sequence[Fraction], **aggregates: str) -> DataFrame:
        """Return each group's total weight ``n``, ``quantiles`` array and extra SQL aggregates.

        Quantiles are linearly interpolated at rank ``level * (n - 1)``. Ranks use integer
        arithmetic, so an integer rank returns an exact observed value.
        """
        parts = math.lcm(*(level.denominator for level in levels))
        rank_filter = "true" if aggregates else _is_near_quantile(parts)
        agg_exprs = {
            "n": "coalesce(max(n_total), 0)",
            "quantiles": f"array({', '.join(map(self._quantile, levels))})",
            **aggregates,
        }
        grouped = self.running_totals("n", spanning=rank_filter).groupBy(*self.by)
        return grouped.agg(
            *[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
        )

    def dividing_values(self, parts: int) -> DataFrame:
        """Return cut points for ``parts`` equal-frequency bins per group, excluding the maximum."""
        is_boundary = (
            f"{parts} * n_through div n_total > {parts} * (n_through - n) div n_total"
        )
        edges_df = self.running_totals(
            "n", spanning=f"IF(n_total > 0, {is_boundary}, false)"
        )
        return edges_df.filter("n_through < n_total").select(*self.by, self.value)

    def around_ranks(self, bin_counts: Sequence[int]) -> DataFrame:
        """Return the values needed to interpolate quantile edges for each of ``bin_counts``."""
        return self.running_totals(
            "n", spanning=" OR ".join(map(_is_near_quantile, bin_counts))
        )

    def _quantile(self, level: Fraction) -> str:
        numer, denom = level.numerator, level.denominator
        rank = f"({numer} * (n_total - 1) div {denom})"
        lower = f"min(IF(n_through > {rank}, {self.value}, NULL))"
        upper = f"min(IF(n_through > {rank} + 1, {self.value}, NULL))"
        remainder = f"({numer} * (max(n_total) - 1) % {denom})"
        return f"IF({remainder} = 0, {lower}, {lower} + ({upper} - {lower}) * ({remainder} / {denom}))"


def _is_near_quantile(parts: int) -> str:
    """Build a SQL predicate for values at or next to a quantile at any multiple of ``1/parts``."""
    max_rank = "greatest(n_total - 1, 1)"
    is_boundary = f"{parts} * n_through div {max_rank} > {parts} * (n_through - n - 1) div {max_rank}"
    return f"n_through - n <= 1 OR {is_boundary}"


def _window_spec(partition: Sequence[str], order_by: str) -> str:
    partition_clause = f"PARTITION BY {', '.join(partition)} " if partition else ""
    return f"{partition_clause}ORDER BY {order_by}"


def _totals(weights: Sequence[str], window: str) -> list[str]:
    frames = {"through": _CUMULATIVE_FRAME, "total": _UNBOUNDED_FRAME}
    return [
        f"sum({w}) OVER ({window} {frames[name]}) AS {w}_{name}"
        for name in frames
        for w in weights
    ]
