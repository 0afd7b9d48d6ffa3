"""Shared reshaping, deduplication and join helpers that handle large or skewed groups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from lendloom.config import MISSING
from lendloom.functions import sql
from lendloom.kernels.repeats import first_per_batch
from lendloom.runtime import (
    broadcast_if_small,
    checkpoint_and_check_size,
    create_small_df,
)


def stack(
    df: DataFrame,
    columns_by_name: Mapping[str, Column | str],
    key: str,
    value_col: str,
    keep: Sequence[str],
) -> DataFrame:
    """Unpivot ``columns_by_name`` into key-value rows, so several groupings can share one scan."""
    columns = [
        col(column) if isinstance(column, str) else column
        for column in columns_by_name.values()
    ]
    projected_df = df.select(
        *keep, *[column.alias(f"_{i}") for i, column in enumerate(columns)]
    )
    struct_exprs = [
        f"struct({sql.literal(name)} AS {key}, _{i} AS {value_col})"
        for i, name in enumerate(columns_by_name)
    ]
    return projected_df.selectExpr(*keep, f"inline(array({', '.join(struct_exprs)}))")


def stack_segments(
    df: DataFrame, columns: Sequence[str], key: str, value_col: str, keep: Sequence[str]
) -> DataFrame:
    """Unpivot segment columns as strings, assigning nulls to the ``MISSING`` segment."""
    segment_cols = {
        name: coalesce(col(name).cast("string"), lit(MISSING)) for name in columns
    }
    return stack(df, segment_cols, key, value_col, keep)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def fill_missing_keys(
    df: DataFrame, key: str, expected_keys: Sequence[str]
) -> DataFrame:
    """Return the rows for ``expected_keys``, adding a null-filled row for each missing key."""
    keys_df = create_small_df(
        df.sparkSession, [(name,) for name in expected_keys], f"{key} string"
    )
    return keys_df.join(df, key, "left")


class Subtotals:
    """A checkpointed aggregate DataFrame to which group totals can be added.

    Small inputs are repartitioned once by ``key`` and use window functions. Inputs too large for
    one task are aggregated and joined back, so no group has to fit in a single partition.
    """

    def __init__(self, counts_df: DataFrame, key: str) -> None:
        checkpointed_df, self._are_few = checkpoint_and_check_size(counts_df)
        self.rows = (
            checkpointed_df.repartition(key) if self._are_few else checkpointed_df
        )

    def attach(self, df: DataFrame, by: Sequence[str], **agg_exprs: str) -> DataFrame:
        """Add per-group SQL aggregates to ``df``, which must be derived from ``self.rows``."""
        if self._are_few:
            over_clause = f"OVER (PARTITION BY {', '.join(by)})"
            window_exprs = [
                f"{expr} {over_clause} AS {name}" for name, expr in agg_exprs.items()
            ]
            return df.selectExpr("*", *window_exprs)
        keyed_df = df.withColumn("_group", struct(*by))
        aggregates = [F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
        totals_df = broadcast_if_small(keyed_df.groupBy("_group").agg(*aggregates))
        return keyed_df.join(totals_df, "_group", "left").drop("_group")


def with_group_totals(counts_df: DataFrame, key: str, **agg_exprs: str) -> DataFrame:
    """Add SQL aggregates grouped by ``key`` to each row, for groups of any size."""
    subtotals = Subtotals(counts_df, key)
    return subtotals.attach(subtotals.rows, [key], **agg_exprs)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows with the same ``key`` are identical.

    For streams, most duplicates are dropped before the shuffle. Spark would otherwise send every
    duplicate to the task that holds the key's state.
    """
    if df.isStreaming:
        df = df.mapInArrow(partial(first_per_batch, key), df.schema)
    return df.dropDuplicates([key])


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles one row per task.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc, version_cols))
    ranked_df = df.withColumn("_rank", row_number().over(window))
    return ranked_df.filter("_rank = 1").drop("_rank")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt: Column,
    how: str = "inner",
    key_source_df: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table of any size by salting the join key.

    Lookup rows are replicated only for the ``salt`` values that occur with their key, so rare keys
    add no overhead. ``key_source_df`` is an optional cheaper source of the same (key, salt) pairs.
    """
    salted_keys_df = (df if key_source_df is None else key_source_df).select(
        *key, salt.alias("_salt")
    )
    salted_lookup_df = salted_keys_df.distinct().join(lookup_df, list(key))
    return (
        df.withColumn("_salt", salt)
        .join(salted_lookup_df, [*key, "_salt"], how)
        .drop("_salt")
    )


def select_with_pushdown_barrier(
    df: DataFrame, keep: Sequence[str], computed_cols: Sequence[Column]
) -> DataFrame:
    """Select expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown copies a projection's expressions into the filter. Spark cannot push down
    filters on generator output, so the columns are wrapped in a single-row generator.
    """
    return df.select(*keep, inline(array(struct(*computed_cols))))
