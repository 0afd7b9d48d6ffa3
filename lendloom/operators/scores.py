"""Validate the model scores logged at origination and join them to loan outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendloom.functions.dates import quarter_label
from lendloom.operators.reshape import deduplicate_by_key

# Maps each model name to its logged probability column.
LOGGED_MODELS = {"raw": "p_raw", "champion": "p_champion", "challenger": "p_challenger"}


def filter_valid_scores(scores_df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Keep rows with all ``score_cols`` in [0, 1] and deduplicate by loan. Supports streaming."""
    for column in score_cols:
        scores_df = scores_df.filter(col(column).between(0.0, 1.0))
    return deduplicate_by_key(scores_df, "loan_id")


def join_loan_scores(loans_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return loans with valid scores from every model, so models are compared on the same set."""
    score_cols = list(LOGGED_MODELS.values())
    valid_scores_df = filter_valid_scores(scores_df, score_cols).select(
        col("loan_id").alias("id"), *score_cols
    )
    return loans_df.join(valid_scores_df, "id").withColumn(
        "vintage", quarter_label("issue_date")
    )
