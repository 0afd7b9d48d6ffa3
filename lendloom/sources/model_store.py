"""Persist models and their components as Parquet tables that are SQL-auditable and code-free."""

from __future__ import annotations

from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import unix_micros

from lendloom.errors import MissingInputError
from lendloom.functions.scoring import PointsScale
from lendloom.models.boosting import FittedTrees
from lendloom.models.bundle import Model, ModelInputs, get_default_value
from lendloom.models.calibration import CalibrationMap
from lendloom.models.scorecard import Bin, Characteristic, Scorecard
from lendloom.models.trees import Node, TreeEnsemble
from lendloom.operators.features import CATEGORICAL, NUMERIC, FeatureSet
from lendloom.runtime import collect_bounded, run_concurrently, create_small_df
from lendloom.sources.releases import Release
from lendloom.sources.tables import SCHEMAS, Tables

MODEL_TABLES = ("model_card", "model_features", "model_scorecard", "model_trees")

# Maximum number of features or trees in a model.
MAX_MODEL_ROWS = 10_000


def build_inputs_table(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    features = inputs.features
    defaults = inputs.defaults
    numeric_rows = [
        (name, NUMERIC, defaults[name], None, []) for name in features.numeric
    ]
    categorical_rows = [
        (name, CATEGORICAL, None, defaults[name], inputs.levels[name])
        for name in features.categorical
    ]
    return create_small_df(
        spark, numeric_rows + categorical_rows, SCHEMAS["model_features"]
    )


def build_scorecard_table(spark: SparkSession, scorecard: Scorecard) -> DataFrame:
    rows = [
        (item.feature, rank, item.coefficient, [bin_._asdict() for bin_ in item.bins])
        for rank, item in enumerate(scorecard.characteristics, start=1)
    ]
    return create_small_df(spark, rows, SCHEMAS["model_scorecard"])


def build_trees_table(spark: SparkSession, ensemble: TreeEnsemble) -> DataFrame:
    rows = enumerate([node._asdict() for node in nodes] for nodes in ensemble.trees)
    return create_small_df(spark, rows, SCHEMAS["model_trees"])


def save_model(model: Model, tables: Tables) -> None:
    spark = tables.spark
    card_row = (
        model.name,
        model.trained_at,
        model.lgd,
        model.train_default_rate,
        model.scorecard.intercept,
        model.trees.base,
        model.calibration.x,
        model.calibration.y,
        asdict(model.scorecard.scale),
    )
    tables.write_all(
        {
            "model_card": create_small_df(spark, [card_row], SCHEMAS["model_card"]),
            "model_features": build_inputs_table(spark, model.inputs),
            "model_scorecard": build_scorecard_table(spark, model.scorecard),
            "model_trees": build_trees_table(spark, model.trees),
        }
    )


def load_inputs(tables: Tables) -> ModelInputs:
    rows = _collect_table_rows(tables, "model_features")
    levels = {row.feature: row.known_levels for row in rows if row.kind == CATEGORICAL}
    features = FeatureSet(
        tuple(row.feature for row in rows if row.kind == NUMERIC), tuple(levels)
    )
    return ModelInputs(
        features, {row.feature: get_default_value(row) for row in rows}, levels
    )


def load_characteristics(
    tables: Tables, features: FeatureSet
) -> tuple[Characteristic, ...]:
    return tuple(
        Characteristic(
            row.feature,
            features.kind(row.feature),
            tuple(Bin(*bin_) for bin_ in row.bins),
            row.coefficient,
        )
        for row in sorted(
            _collect_table_rows(tables, "model_scorecard"),
            key=lambda row: row.card_rank,
        )
    )


def load_model(tables: Tables) -> Model:
    if missing := [name for name in MODEL_TABLES if not tables.has(name)]:
        raise MissingInputError(
            f"no model in {tables.path}: {', '.join(missing)} not found"
        )
    # Collect the training time as epoch microseconds to avoid conversion to the driver's time zone.
    card_df = tables.read("model_card").withColumn(
        "trained_at", unix_micros("trained_at")
    )
    (card_row,), inputs, trees = run_concurrently(
        tables.spark,
        lambda: collect_bounded(card_df, 1, "model_card"),
        lambda: load_inputs(tables),
        lambda: _load_tree_nodes(tables),
    )
    scale = PointsScale(*card_row.points_scale or ())
    return Model(
        name=card_row.model_name,
        trained_at=datetime.fromtimestamp(0, UTC)
        + timedelta(microseconds=card_row.trained_at),
        lgd=card_row.lgd,
        train_default_rate=card_row.train_default_rate,
        inputs=inputs,
        scorecard=Scorecard(
            load_characteristics(tables, inputs.features),
            card_row.card_intercept,
            scale,
        ),
        trees=TreeEnsemble(card_row.tree_base, trees),
        calibration=CalibrationMap(
            tuple(card_row.calibration_x), tuple(card_row.calibration_y)
        ),
    )


def save_trees(trees: FittedTrees, release: Release) -> None:
    """Save a standalone tree ensemble with its known categorical levels."""
    levels_schema = "feature string, known_levels array<string>"
    release.write("model_trees", build_trees_table(release.spark, trees.ensemble))
    release.write(
        "levels", create_small_df(release.spark, trees.levels.items(), levels_schema)
    )
    training_stats = {"n_loans": trees.n_loans, "default_rate": trees.default_rate}
    release.write_report({"tree_base": trees.ensemble.base, **training_stats})


def load_trees(release: Release) -> FittedTrees:
    report = release.report()
    levels = dict(_collect_table_rows(release, "levels"))
    ensemble = TreeEnsemble(report["tree_base"], _load_tree_nodes(release))
    return FittedTrees(ensemble, levels, report["n_loans"], report["default_rate"])


def save_scorecard(scorecard: Scorecard, release: Release) -> None:
    """Save a standalone scorecard."""
    release.write("model_scorecard", build_scorecard_table(release.spark, scorecard))
    categorical = [
        item.feature for item in scorecard.characteristics if item.kind == CATEGORICAL
    ]
    release.write_report(
        {
            "intercept": scorecard.intercept,
            "scale": asdict(scorecard.scale),
            "categorical": categorical,
        }
    )


def load_scorecard(release: Release) -> Scorecard:
    report = release.report()
    characteristics = load_characteristics(
        release, FeatureSet(categorical=tuple(report["categorical"]))
    )
    return Scorecard(
        characteristics, report["intercept"], PointsScale(**report["scale"])
    )


def save_calibration(calibration: CalibrationMap, release: Release) -> None:
    """Save a standalone calibration map."""
    release.write("calibration_map", calibration.to_frame(release.spark))


def load_calibration(release: Release) -> CalibrationMap:
    knots = sorted(release.read("calibration_map").collect())
    return CalibrationMap(tuple(x for x, _ in knots), tuple(y for _, y in knots))


def _load_tree_nodes(tables: Tables) -> tuple[tuple[Node, ...], ...]:
    rows = sorted(
        _collect_table_rows(tables, "model_trees"), key=lambda row: row.tree_no
    )
    return tuple(tuple(Node(*node) for node in row.nodes) for row in rows)


def _collect_table_rows(tables: Tables, name: str) -> list[Row]:
    return collect_bounded(tables.read(name), MAX_MODEL_ROWS, name)
