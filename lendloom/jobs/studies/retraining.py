"""Measure scorecard degradation over time and the benefit of annual retraining."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendloom.config import LABEL
from lendloom.models.scorecard import Scorecard, probability_by_key
from lendloom.models.scorecard_fit import own_scorecard
from lendloom.operators.contract import ColumnContract
from lendloom.operators.evidence import BINNING, Binning
from lendloom.operators.features import feature_matrix, model_features
from lendloom.operators.metrics import compute_performance_metrics, stack_models
from lendloom.runtime import checkpoint, run_concurrently, materialize, create_small_df


def walk_forward(
    loans: DataFrame, contract: ColumnContract, binning: Binning = BINNING
) -> DataFrame:
    """Backtest an annually retrained scorecard against the initial one for each vintage year.

    Each year's scorecard is trained only on loans that matured before the start of that year.
    Years whose training data does not contain both label classes are skipped.
    """
    spark = loans.sparkSession
    features = model_features(contract)
    dated = loans.withColumn("end_year", F.year("scheduled_end_date"))
    matrix = feature_matrix(
        dated, contract, features, keep=["vintage_year", "end_year", LABEL]
    )
    # Partition by maturity year so that each fit scans only its own training window.
    matrix = materialize(matrix, "matrix", partition_by=["end_year"])
    train_sizes = _count_matured_loans(matrix)
    fit = partial(own_scorecard, features=features, binning=binning)
    fit_tasks = [
        partial(fit, matrix.filter(col("end_year") < year)) for year in train_sizes
    ]
    scorecards = dict(
        zip(train_sizes, run_concurrently(spark, *fit_tasks), strict=True)
    )

    initial = next(iter(scorecards.values()), Scorecard(()))
    models = {
        "own": probability_by_key("vintage_year", scorecards),
        "first": initial.probability(),
    }
    test_df = matrix.filter(col("vintage_year").isin(*scorecards))
    scores = stack_models(test_df, models, ["vintage_year"])
    metrics = checkpoint(compute_performance_metrics(scores, ["vintage_year", "model"]))
    retrained = metrics.filter("model = 'own'").selectExpr(
        "vintage_year",
        "n_loans",
        "default_rate AS observed_rate",
        "mean_predicted",
        "auc",
        "brier",
    )
    baseline = metrics.filter("model = 'first'").selectExpr(
        "vintage_year", "auc AS auc_first", "brier AS brier_first"
    )
    rows = [
        (year, train_sizes[year], len(card.characteristics))
        for year, card in scorecards.items()
    ]
    years = create_small_df(
        spark, rows, "vintage_year int, n_train bigint, n_selected int"
    )
    return years.join(retrained, "vintage_year").join(baseline, "vintage_year")


def _count_matured_loans(matrix: DataFrame) -> dict[int, int]:
    """Count the loans that matured before each vintage year, in ascending year order.

    A year is omitted unless those loans include both label classes.
    """
    counts = matrix.groupBy("vintage_year", "end_year", LABEL).count().collect()
    train_sizes = {}
    for year in sorted({row.vintage_year for row in counts}):
        matured = [row for row in counts if row.end_year < year]
        if len({row[LABEL] for row in matured}) == 2:
            train_sizes[year] = sum(row["count"] for row in matured)
    return train_sizes
