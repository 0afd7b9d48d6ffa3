"""Reject inference: correct the selection bias of a scorecard trained only on granted loans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from lendloom.jobs.studies.ablation import scorecard_skill
from lendloom.models.bundle import Model
from lendloom.models.scorecard_fit import (
    BinnedFeatures,
    fit_coefficients,
    training_rows,
)
from lendloom.operators.applications import declined_evidence
from lendloom.operators.contract import ColumnContract
from lendloom.operators.evidence import BINNING, Binning, Evidence
from lendloom.operators.features import feature_matrix
from lendloom.runtime import checkpoint, run_concurrently, create_small_df

_VARIANTS_SCHEMA = """
    variant string, n_granted bigint, n_inferred bigint, inferred_default_rate double,
    mean_predicted_declined double
"""


def reject_inference(
    loans: DataFrame,
    contract: ColumnContract,
    valid_requests: DataFrame,
    model: Model,
    odds_uplift: float = 2.0,
    binning: Binning = BINNING,
) -> DataFrame:
    """Compare a scorecard trained on granted loans with one that also includes declined applicants.

    Applicants declined by ``model`` have no observed outcome, so they get a soft label (fuzzy
    augmentation): the predicted default probability with its odds multiplied by ``odds_uplift``,
    the assumed excess risk that a model trained on granted loans cannot capture. Bins are fitted on
    granted loans only, and features an applicant did not supply get a neutral weight of evidence.
    """
    spark = loans.sparkSession
    features = model.inputs.features
    matrix = feature_matrix(loans, contract, features)
    train_df = matrix.filter("split = 'fit'")
    evidence = Evidence(train_df, features, binning)
    binned = BinnedFeatures.from_evidence(evidence)

    p = col("p_calibrated")
    soft_label = (odds_uplift * p / (1 - p + odds_uplift * p)).alias("y")
    declined_df = declined_evidence(valid_requests, model, binned.select(features))
    baseline_scorecard, inferred_df, (n_granted, _) = run_concurrently(
        spark,
        lambda: binned.fit(train_df, features),
        lambda: checkpoint(declined_df.select("x", soft_label)),
        evidence.outcomes,
    )
    augmented_scorecard = fit_coefficients(
        baseline_scorecard,
        training_rows(baseline_scorecard, train_df).union(inferred_df),
    )

    mean_exprs = [
        avg(scorecard.probability_from_weights("x"))
        for scorecard in (baseline_scorecard, augmented_scorecard)
    ]
    n_declined, inferred_default_rate, baseline_mean, augmented_mean = inferred_df.agg(
        count("*"), avg("y"), *mean_exprs
    ).first()
    rows = [
        ("granted_only", n_granted, 0, inferred_default_rate, baseline_mean),
        ("with_declined", n_granted, n_declined, inferred_default_rate, augmented_mean),
    ]
    metrics = scorecard_skill(
        matrix,
        {"granted_only": baseline_scorecard, "with_declined": augmented_scorecard},
    )
    test_metrics = metrics.selectExpr(
        "variant",
        "n_loans AS n_test",
        "auc",
        "brier",
        "mean_predicted AS mean_predicted_test",
    )
    return create_small_df(spark, rows, _VARIANTS_SCHEMA).join(
        test_metrics, "variant", "left"
    )
