"""Compute value or bin counts for many columns in one pass.

Columns are unpivoted by position and partially aggregated, so only distinct values and their
counts are shuffled. Positions are mapped back to column names afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from lendloom.config import MISSING
from lendloom.functions import sql
from lendloom.kernels.tallies import COUNTS_SCHEMA, count_numbers
from lendloom.operators.distribution import Distribution, quantile_levels
from lendloom.operators.reshape import union_all
from lendloom.runtime import (
    TASK_ROWS_SETTING,
    checkpoint,
    collect_bounded,
    materialize,
    get_size_limit,
)

# Columns are read in batches, one scan per batch. This adds no I/O for columnar formats and keeps
# the generated code small enough for the JVM to JIT-compile.
COLUMNS_PER_SCAN = 32

# Values equal to this many significant bits share a bucket, whose relative width is at most 0.1%.
BRACKET_BITS = 11


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into (``position``, ``value``) rows, retaining the ``keep`` columns."""
    keep_cols = list(map(sql.name, keep))

    def unpivot_batch(start: int) -> DataFrame:
        columns_sql = ", ".join(
            map(sql.name, columns[start : start + COLUMNS_PER_SCAN])
        )
        long_df = df.selectExpr(
            *keep_cols, f"posexplode(CAST(array({columns_sql}) AS array<{data_type}>))"
        )
        return long_df.selectExpr(
            *keep_cols, f"{start} + pos AS position", "col AS value"
        )

    if not columns:
        return unpivot_batch(0).limit(0)
    return union_all(map(unpivot_batch, range(0, len(columns), COLUMNS_PER_SCAN)))


def map_positions_to_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``position`` with a ``feature`` column containing the column name."""
    names_sql = sql.constant(list(columns), "array<string>")
    return df.withColumn("feature", expr(f"{names_sql}[position]")).drop("position")


def count_values(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    by: Sequence[str] = (),
    label: str | None = None,
    bits: int | None = None,
) -> DataFrame:
    """Count rows as ``n`` per ``by``, ``feature`` and ``value``, including nulls.

    If ``label`` is set, it is summed as ``n_bad``. If ``bits`` is set, values are quantised to that
    precision to limit cardinality.
    """
    value_col = (
        expr(sql.ceil_to_bits("value", bits)).alias("value") if bits else "value"
    )
    aggregates = [
        count("*").alias("n"),
        *([F.sum(label).alias("n_bad")] if label else []),
    ]
    long_df = unpivot_columns(
        df, columns, data_type, keep=[*by, label] if label else by
    )
    return map_positions_to_names(
        long_df.groupBy(*by, "position", value_col).agg(*aggregates), columns
    )


def count_near_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    divisions: Sequence[int],
    label: str | None = None,
) -> DataFrame:
    """Count numeric values like ``count_values``, keeping exact values near quantile boundaries.

    Amounts can have as many distinct values as there are rows. If the input is too large to sort in
    one task, values are first counted in narrow buckets, and only buckets around the target ranks
    are counted by exact value. Every other bucket is represented by its maximum. For each number of
    quantile bins in ``divisions``, the quantiles and the counts between them remain exact.
    """
    if not columns or df.count() <= get_size_limit(df.sparkSession, TASK_ROWS_SETTING):
        return count_values(df, columns, "double", label=label)
    aggregates = [
        F.sum(name).alias(name) for name in (("n", "n_bad") if label else ("n",))
    ]
    bucket_key = ["position", "bracket"]
    counts_df = materialize(_partial_counts(df, columns, label), "value-counts")
    counts_df = counts_df.withColumn(
        "bracket", expr(sql.ceil_to_bits("value", BRACKET_BITS))
    )
    bounds = [F.min("value").alias("low"), F.max("value").alias("value")]
    buckets_df = checkpoint(counts_df.groupBy(*bucket_key).agg(*bounds, *aggregates))
    distribution = Distribution(buckets_df.filter("value IS NOT NULL"), ["position"])
    # Safe to broadcast: at most three buckets per column and quantile, regardless of row count.
    target_buckets_df = broadcast(
        checkpoint(
            distribution.around_ranks(divisions)
            .filter("low < value")
            .select(*bucket_key)
        )
    )
    exact_df = (
        counts_df.join(target_buckets_df, bucket_key, "left_semi")
        .groupBy("position", "value")
        .agg(*aggregates)
    )
    coarse_df = buckets_df.join(target_buckets_df, bucket_key, "left_anti").select(
        exact_df.columns
    )
    return map_positions_to_names(exact_df.union(coarse_df), columns)


def _partial_counts(
    df: DataFrame, columns: Sequence[str], label: str | None
) -> DataFrame:
    """Compute partial ``n`` and ``n_bad`` per ``position`` and ``value`` within each row block."""
    label_expr = f"bigint({sql.name(label) if label else 0}) AS label"

    def count_batch(start: int) -> DataFrame:
        batch_cols = columns[start : start + COLUMNS_PER_SCAN]
        cast_exprs = [
            f"double({sql.name(name)}) AS _{i}" for i, name in enumerate(batch_cols)
        ]
        wide_df = df.selectExpr(*cast_exprs, label_expr)
        return wide_df.mapInArrow(partial(count_numbers, start), COUNTS_SCHEMA)

    return union_all(map(count_batch, range(0, len(columns), COLUMNS_PER_SCAN)))


def count_levels(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    label: str | None = None,
) -> DataFrame:
    """Apply ``count_values`` to string columns, counting nulls as the ``__missing__`` level."""
    return count_values(
        df.fillna(MISSING, subset=list(columns)), columns, "string", by, label
    )


@dataclass(frozen=True)
class BinEdges:
    """Ascending interior bin edges for numeric features. The outer bins are unbounded.

    A value on an edge falls in the lower bin if ``upper_inclusive`` (the scorecard convention) and
    in the upper bin otherwise (the drift metric convention). A feature with no edges has one bin.
    """

    edges: Mapping[str, Sequence[float]]
    upper_inclusive: bool

    @classmethod
    def at_quantiles(
        cls,
        distribution: Distribution,
        features: Sequence[str],
        max_bins: int,
        upper_inclusive: bool,
    ) -> BinEdges:
        """Build up to ``max_bins`` equal-frequency bins per feature, dropping duplicate edges."""
        quantiles_df = distribution.quantiles(quantile_levels(max_bins)).select(
            "feature", "quantiles"
        )
        quantiles_by_feature = dict(
            collect_bounded(quantiles_df, len(features), "bin edges")
        )
        edges = {
            name: sorted(set(quantiles_by_feature.get(name, ())))[1:-1]
            for name in features
        }
        return cls(edges, upper_inclusive)

    def bounds(self, feature: str) -> list[tuple[float | None, float | None]]:
        """Return (low, high) per bin, with None if unbounded. Empty if the feature has no edges."""
        edges = self.edges[feature]
        return list(pairwise([None, *edges, None])) if edges else []

    def bins(self) -> list[tuple[str, int, float | None, float | None]]:
        """Return (feature, bin number, low, high) for every bin of the features that have edges."""
        return [
            (feature, bin_no, low, high)
            for feature in self.edges
            for bin_no, (low, high) in enumerate(self.bounds(feature), start=1)
        ]

    def assign(self, counts_df: DataFrame) -> DataFrame:
        """Add a 1-based ``bin_no`` from each row's ``feature`` and ``value``."""
        names_sql = sql.constant(list(self.edges), "array<string>")
        indexed_df = counts_df.withColumn(
            "position", expr(f"int(array_position({names_sql}, feature)) - 1")
        )
        return indexed_df.withColumn("bin_no", self._bin_no()).drop("position")

    def count_bins(self, wide_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Count rows as ``n`` per ``by``, ``feature`` and ``bin_no`` (null for null values)."""
        features = list(self.edges)
        group_keys = [*by, "position", self._bin_no().alias("bin_no")]
        counts_df = (
            unpivot_columns(wide_df, features, "double", by)
            .groupBy(*group_keys)
            .agg(count("*").alias("n"))
        )
        return map_positions_to_names(counts_df, features)

    def _bin_no(self) -> Column:
        edges_sql = sql.constant(list(self.edges.values()), "array<array<double>>")
        comparison_op = ">" if self.upper_inclusive else ">="
        max_edges = max(map(len, self.edges.values()), default=0)
        edge_indicators = [
            f"IF(value {comparison_op} get(get({edges_sql}, position), {i}), 1, 0)"
            for i in range(max_edges)
        ]
        return expr(f"IF(value IS NULL, NULL, {' + '.join(['1', *edge_indicators])})")
