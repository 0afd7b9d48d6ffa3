"""Recalibrate a model that ranks well but is miscalibrated, without retraining it."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit

from lendloom.config import CALENDAR, LABEL
from lendloom.models.bundle import Model
from lendloom.models.calibration import CalibrationMap
from lendloom.operators.applications import decide
from lendloom.operators.contract import ColumnContract
from lendloom.operators.features import feature_matrix
from lendloom.runtime import checkpoint, materialize
from lendloom.sources.model_store import load_model, save_model
from lendloom.sources.releases import Release, Releases


def run_recalibration(
    loans: DataFrame,
    contract: ColumnContract,
    valid_requests: DataFrame,
    model: Model,
    out: Releases,
    window_months: int = CALENDAR.calibration_months,
) -> Release:
    """Publish a full copy of ``model`` with a new name and a refitted calibration map.

    The map is fitted on the last ``window_months`` of vintages, or left unchanged if there are no
    loans. The ``decisions`` table compares each request under the old and the newly saved model.
    """
    [(latest_issue_date,)] = loans.agg(F.max("issue_date")).collect()
    recent_loans = loans.filter(
        col("issue_date") > add_months(lit(latest_issue_date), -window_months)
    )
    matrix = feature_matrix(recent_loans, contract, model.inputs.features, keep=[LABEL])
    scored = checkpoint(model.score(matrix).select("p_trees", LABEL))
    n_window = scored.count()
    calibration = (
        CalibrationMap.fit(scored, "p_trees") if n_window else model.calibration
    )
    name = f"{model.name}-recalibrated-{datetime.now(UTC):%Y%m%dT%H%M%S}"
    with out.publish() as release:
        save_model(replace(model, name=name, calibration=calibration), release)
        recalibrated_model = load_model(release)
        comparison = _compare_decisions(
            materialize(valid_requests.drop("body"), "requests"),
            model,
            recalibrated_model,
        )
        release.write("decisions", comparison)
        release.write_report(
            {
                "model": recalibrated_model.describe(),
                "from": model.name,
                "n_window": n_window,
            }
        )
    return release


def _compare_decisions(
    valid_requests: DataFrame, old_model: Model, new_model: Model
) -> DataFrame:
    old_decisions, new_decisions = (
        decide(valid_requests, model).selectExpr(
            "request_id",
            f"p_calibrated AS {prefix}_probability",
            f"recommendation AS {prefix}_recommendation",
        )
        for prefix, model in (("old", old_model), ("new", new_model))
    )
    return old_decisions.join(new_decisions, "request_id").selectExpr(
        *("request_id", "old_probability", "new_probability"),
        *("old_recommendation", "new_recommendation"),
        "old_recommendation <> new_recommendation AS changed",
    )
