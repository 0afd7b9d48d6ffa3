"""Evaluate whether per-segment scorecards outperform a pooled scorecard."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from lendloom.config import LABEL
from lendloom.models.scorecard import Scorecard, probability_by_key
from lendloom.models.scorecard_fit import own_scorecard
from lendloom.operators.contract import ColumnContract
from lendloom.operators.evidence import BINNING, Binning
from lendloom.operators.features import feature_matrix, model_features
from lendloom.operators.metrics import compute_performance_metrics, stack_models
from lendloom.runtime import run_concurrently, materialize, create_small_df


def segmented_scorecards(
    loans: DataFrame,
    contract: ColumnContract,
    segment_col: str,
    binning: Binning = BINNING,
) -> DataFrame:
    """Compare each segment's scorecard with the pooled one on that segment's out-of-time loans.

    Segments whose training data does not contain both label classes are skipped. Each scorecard is
    a separate distributed fit, so this works best with a few large segments.
    """
    spark = loans.sparkSession
    features = model_features(contract)
    segmented = loans.withColumn("segment", col(segment_col))
    matrix = feature_matrix(
        segmented, contract, features, keep=["segment", "split", LABEL]
    )
    # Partition by segment so that each fit scans only its own loans.
    train_df = materialize(
        matrix.filter("split = 'fit'"), "segment-matrix", partition_by=["segment"]
    )
    stats = train_df.groupBy("segment").agg(
        count("*").alias("n"), avg(LABEL).alias("rate")
    )
    eligible_segments = stats.filter("rate > 0 AND rate < 1").drop("rate")
    sizes = dict(eligible_segments.collect())

    fit = partial(own_scorecard, features=features, binning=binning)
    train_dfs = [
        train_df,
        *(train_df.filter(col("segment").eqNullSafe(value)) for value in sizes),
    ]
    pooled, *per_segment = run_concurrently(
        spark, *[partial(fit, df) for df in train_dfs]
    )
    scorecards = dict(zip(sizes, per_segment, strict=True))

    rows = [
        (value, sizes[value], len(card.characteristics))
        for value, card in scorecards.items()
    ]
    schema = f"segment {dict(loans.dtypes)[segment_col]}, n_fit bigint, n_selected int"
    metrics = _compare_scorecards(matrix.filter("split <> 'fit'"), scorecards, pooled)
    comparison = create_small_df(spark, rows, schema).join(metrics, "segment", "left")
    return comparison.fillna({"n_later": 0}).withColumnRenamed("segment", segment_col)


def _compare_scorecards(
    test_df: DataFrame, scorecards: Mapping[Any, Scorecard], pooled: Scorecard
) -> DataFrame:
    models = {
        "segment": probability_by_key("segment", scorecards),
        "pooled": pooled.probability(),
    }
    metrics = compute_performance_metrics(
        stack_models(test_df, models, ["segment"]), ["segment", "model"]
    )
    metric_cols = [
        expr(f"max(IF(model = '{model}', {metric}, NULL)) AS {metric}_{model}")
        for metric in ("auc", "brier")
        for model in models
    ]
    return metrics.groupBy("segment").agg(
        F.max("n_loans").alias("n_later"), *metric_cols
    )
