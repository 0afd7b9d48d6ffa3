"""Data profiling and quality checks for source columns."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    year,
)

from lendloom.functions import sql
from lendloom.functions.dates import parse_month
from lendloom.operators.contract import ColumnContract
from lendloom.operators.features import EMPLOYMENT_YEARS, FeatureSet
from lendloom.operators.population import is_resolved
from lendloom.operators.reshape import stack, union_all
from lendloom.operators.tallies import (
    unpivot_columns,
    count_values,
    map_positions_to_names,
)
from lendloom.runtime import create_small_df

MONTH_COLUMNS = ("issue_d", "earliest_cr_line", "sec_app_earliest_cr_line")

# 2^14 HyperLogLog registers give a distinct count with a standard error of about 0.8%.
SKETCH_BITS = 14
MERGE_GROUPS = 1_024


def _nan_as_null(df: DataFrame) -> DataFrame:
    is_float_by_column = {
        sql.name(name): data_type in ("float", "double")
        for name, data_type in df.dtypes
    }
    return df.selectExpr(
        *[
            f"nanvl({name}, NULL) AS {name}" if is_float else name
            for name, is_float in is_float_by_column.items()
        ]
    )


def column_profile(raw_df: DataFrame, contract: ColumnContract) -> DataFrame:
    """Compute exact missing, distinct and top-value counts for each column in its native type."""
    columns_by_type = defaultdict(list)
    for name, data_type in raw_df.dtypes:
        columns_by_type[data_type].append(name)
    cleaned_df = _nan_as_null(raw_df)
    value_counts_df = union_all(
        count_values(cleaned_df, names, data_type).selectExpr(
            "feature", "value IS NULL AS missing", "n"
        )
        for data_type, names in columns_by_type.items()
    )
    stats_df = value_counts_df.groupBy(col("feature").alias("column_name")).agg(
        expr("sum(IF(missing, n, 0)) AS n_missing"),
        expr("sum(IF(missing, n, 0)) / sum(n) AS missing_share"),
        expr("count_if(NOT missing) AS n_distinct"),
        expr("max(IF(missing, 0, n)) AS top_count"),
    )
    categories = {column.name: column.category for column in contract.columns}
    rows = [(name, categories.get(name)) for name in raw_df.columns]
    columns_df = create_small_df(
        raw_df.sparkSession, rows, "column_name string, category string"
    )
    shape = (
        when(col("n_distinct") == 0, "empty")
        .when(col("n_distinct") == 1, "constant")
        .when(col("top_count") == 1, "all_distinct")
        .otherwise("varying")
    )
    profile_df = columns_df.join(stats_df, "column_name", "left")
    return profile_df.fillna(0, ["n_missing", "n_distinct", "top_count"]).withColumn(
        "shape", shape
    )


def cardinality_by_year(raw_df: DataFrame) -> DataFrame:
    """Compute exact non-null counts and approximate distinct counts per column and issue year.

    HLL sketches are merged in two stages so that a large year does not bottleneck on one task.
    """
    quoted_names = list(map(sql.name, raw_df.columns))
    with_year_df = _nan_as_null(raw_df).withColumn(
        "vintage_year", year(parse_month("issue_d"))
    )
    # Hash values first so that the sketch accepts every data type, as well as empty strings.
    hashed_df = with_year_df.filter("vintage_year IS NOT NULL").selectExpr(
        "vintage_year",
        f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
        *[f"nvl2({name}, xxhash64({name}), NULL) AS {name}" for name in quoted_names],
    )
    aggregates_sql = ", ".join(
        f"struct(count({name}) AS n, hll_sketch_agg({name}, {SKETCH_BITS}) AS sketch)"
        for name in quoted_names
    )
    cardinality_df = (
        hashed_df.groupBy("vintage_year", "merge_group")
        .agg(expr(f"array({aggregates_sql}) AS columns"))
        .selectExpr("vintage_year", "posexplode(columns) AS (position, measure)")
        .groupBy("vintage_year", "position")
        .agg(
            F.sum("measure.n").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("measure.sketch")).alias(
                "approx_distinct"
            ),
        )
    )
    return map_positions_to_names(cardinality_df, raw_df.columns).selectExpr(
        "vintage_year", "feature AS column_name", "n_values", "approx_distinct"
    )


def find_unparseable_values(raw_df: DataFrame) -> DataFrame:
    """Return unparseable date, term and employment length values, with loan counts for each."""
    parse_checks = {name: parse_month(name).isNotNull() for name in MONTH_COLUMNS} | {
        "term": col("term").rlike("[0-9]"),
        "emp_length": col("emp_length").isin(*EMPLOYMENT_YEARS),
    }
    invalid_values = {
        name: when(~is_parseable, col(name))
        for name, is_parseable in parse_checks.items()
    }
    return (
        stack(raw_df, invalid_values, "column_name", "raw_value", keep=["loan_status"])
        .filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("n_loans"), count_if(is_resolved()).alias("n_resolved"))
    )


def coverage_by_year(matrix_df: DataFrame, features: FeatureSet) -> DataFrame:
    """Compute each feature's non-null coverage per vintage year and its first populated year."""
    not_null_exprs = [
        f"{name} IS NOT NULL AS {name}" for name in map(sql.name, features.names)
    ]
    flags_df = matrix_df.selectExpr("vintage_year", *not_null_exprs)
    counts_df = (
        unpivot_columns(flags_df, features.names, "boolean", keep=["vintage_year"])
        .groupBy("vintage_year", "position")
        .agg(count("*").alias("n_loans"), count_if("value").alias("n_known"))
    )
    return map_positions_to_names(counts_df, features.names).selectExpr(
        "feature",
        "vintage_year",
        "n_loans",
        "n_known",
        "n_known / n_loans AS known_share",
        "min(IF(n_known > 0, vintage_year, NULL)) OVER (PARTITION BY feature) AS first_known_year",
    )
