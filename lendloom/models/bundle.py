"""Model bundle with everything needed for scoring, independent of any Spark session."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendloom.models.calibration import CalibrationMap
from lendloom.models.scorecard import Scorecard
from lendloom.models.trees import TreeEnsemble
from lendloom.operators.evidence import Evidence
from lendloom.operators.features import LENDER_GRADE_FEATURES, NUMERIC, FeatureSet
from lendloom.operators.levels import align_levels, known_levels
from lendloom.runtime import collect_bounded


@dataclass(frozen=True)
class ModelInputs:
    """A model's input features, known categorical levels and defaults for omitted inputs."""

    features: FeatureSet
    defaults: Mapping[str, float | str | None]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def from_evidence(cls, evidence: Evidence) -> ModelInputs:
        """Capture feature defaults and categorical levels from the training loans."""
        features = evidence.features
        default_rows = collect_bounded(
            evidence.defaults(), len(features.names), "feature defaults"
        )
        defaults = {row.feature: get_default_value(row) for row in default_rows}
        return cls(
            features, defaults, known_levels(evidence.levels, features.categorical)
        )

    def align_levels(self, df: DataFrame) -> DataFrame:
        """Map categorical levels not seen in training to unknown."""
        return align_levels(df, self.levels)


def get_default_value(row: Any) -> float | str | None:
    """Return the row's ``default_number`` if its ``kind`` is numeric, else ``default_level``."""
    return row.default_number if row.kind == NUMERIC else row.default_level


@dataclass(frozen=True)
class Model:
    """A calibrated tree ensemble for decisions, with a scorecard for explainability."""

    name: str
    trained_at: datetime
    lgd: float
    train_default_rate: float
    inputs: ModelInputs
    scorecard: Scorecard
    trees: TreeEnsemble
    calibration: CalibrationMap

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_trees``, ``p_calibrated``, ``p_scorecard`` and ``points`` to each row."""
        scored_df = self.inputs.align_levels(df).withColumns(
            {
                "p_trees": self.trees.probability(),
                "p_scorecard": self.scorecard.probability(),
            }
        )
        calibrated_df = self.calibration.apply(scored_df, "p_trees", "p_calibrated")
        return calibrated_df.withColumn(
            "points", self.scorecard.scale.points(col("p_scorecard"))
        )

    def describe(self) -> dict[str, Any]:
        """Return summary metadata that identifies the model."""
        feature_names = self.inputs.features.names
        return {
            "model_name": self.name,
            "trained_at": self.trained_at.isoformat(),
            "n_features": len(feature_names),
            "n_trees": len(self.trees.trees),
            "n_scorecard_features": len(self.scorecard.characteristics),
            "uses_lender_grade": any(
                name in feature_names for name in LENDER_GRADE_FEATURES
            ),
            "lgd": self.lgd,
            "train_default_rate": self.train_default_rate,
        }
