"""Categorical encoding fitted on the training loans so codes are consistent across tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, pmod, when, xxhash64

from lendloom.functions import sql
from lendloom.operators.distribution import Distribution
from lendloom.operators.reshape import salted_join
from lendloom.operators.tallies import (
    unpivot_columns,
    count_values,
    map_positions_to_names,
)

MAX_INLINE_LEVELS = 1_000
NUM_SALTS = 1_024


def known_levels(counts_df: DataFrame, features: Sequence[str]) -> dict[str, list[str]]:
    """Collect each feature's non-null levels in descending order of frequency.

    The levels are part of the model, so the collected data is bounded by the model's size.
    """
    filtered_df = counts_df.filter(col("feature").isin(*features) & isnotnull("value"))
    levels_df = filtered_df.selectExpr("-n", "value", "feature")
    levels = {feature: [] for feature in features}
    for _, level, feature in sorted(levels_df.collect()):
        levels[feature].append(level)
    return levels


def align_levels(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace unseen categorical values with null."""

    def nullify_unseen(feature: str) -> Column:
        column = sql.name(feature)
        known_values = sql.literals(levels[feature] or [None])
        return expr(f"IF({column} IN ({known_values}), {column}, NULL)")

    return df.withColumns({feature: nullify_unseen(feature) for feature in levels})


def fit_levels(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each feature's distinct non-null values in code point order."""
    levels_df = count_values(train_df, features, "string").filter("value IS NOT NULL")
    ranked_df = Distribution(
        levels_df.withColumn("n", lit(1)), ["feature"]
    ).running_totals("n")
    return ranked_df.selectExpr("feature", "value", "int(n_through - 1) AS code")


def encode_levels(
    df: DataFrame,
    levels_df: DataFrame,
    features: Sequence[str],
    key: Sequence[str],
    max_inline: int = MAX_INLINE_LEVELS,
) -> DataFrame:
    """Return ``<feature>_code`` columns and the count of unseen values, ``n_unseen``, per ``key``.

    Up to ``max_inline`` levels are inlined in the query plan to avoid a shuffle. Larger lookup
    tables use a salted join.
    """
    level_rows = levels_df.take(max_inline + 1)
    if len(level_rows) <= max_inline:
        return _encode_inline(df, level_rows, features, key)
    return _encode_by_join(df, levels_df, features, key)


def _encode_inline(
    df: DataFrame,
    level_rows: Sequence[Row],
    features: Sequence[str],
    key: Sequence[str],
) -> DataFrame:
    code_exprs, unseen_flags = {}, []
    for feature in features:
        level_codes = {
            row.value: row.code for row in level_rows if row.feature == feature
        }
        column = sql.name(feature)
        code_col = f"{feature}_code"
        code_exprs[code_col] = expr(
            f"{sql.constant(level_codes, 'map<string,int>')}[{column}]"
        )
        unseen_flags.append(
            f"int({column} IS NOT NULL AND {sql.name(code_col)} IS NULL)"
        )
    return df.withColumns(code_exprs).select(
        *key, *code_exprs, expr(" + ".join(unseen_flags)).alias("n_unseen")
    )


def _encode_by_join(
    df: DataFrame, levels_df: DataFrame, features: Sequence[str], key: Sequence[str]
) -> DataFrame:
    unpivoted_df = map_positions_to_names(
        unpivot_columns(df, features, "string", key), features
    )
    salt = pmod(xxhash64(*key), lit(NUM_SALTS))
    encoded_df = salted_join(
        unpivoted_df, levels_df, ["feature", "value"], salt, "left"
    )
    return encoded_df.groupBy(*key).agg(
        *[
            F.max(when(col("feature") == feature, col("code"))).alias(f"{feature}_code")
            for feature in features
        ],
        expr("int(count_if(value IS NOT NULL AND code IS NULL)) AS n_unseen"),
    )
