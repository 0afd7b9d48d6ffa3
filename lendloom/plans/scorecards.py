"""Queries for each stage of scorecard development, from bin edges to points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendloom.config import LABEL
from lendloom.jobs.studies import ablation, rejects, retraining, segments
from lendloom.models.scorecard import Scorecard
from lendloom.models.scorecard_fit import BinnedFeatures
from lendloom.operators import drift, evidence
from lendloom.operators.evidence import Evidence
from lendloom.operators.features import FeatureSet
from lendloom.plans.book import LoanBook
from lendloom.runtime import create_small_df
from lendloom.sources.model_store import save_scorecard


def scorecard_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of up to ten exact quantile bins for each numeric feature."""
    book = LoanBook(spark, data_dir)
    return Evidence(book.fit_matrix, FeatureSet(book.features.numeric)).bin_edges()


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles for each numeric feature."""
    book = LoanBook(spark, data_dir)
    deciles_df = drift.approximate_deciles(book.fit_matrix, book.features.numeric)
    exploded_df = deciles_df.selectExpr(
        "feature", "n_values", "posexplode(edges) AS (position, edge)"
    )
    return exploded_df.selectExpr(
        "feature", "position + 1 AS decile", "n_values", "edge"
    )


def rare_level_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which category levels get their own bin and which are pooled as rare."""
    book = LoanBook(spark, data_dir)
    return evidence.level_pooling(book.matrix, book.features)


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight of evidence (WoE) for each feature bin."""
    book = LoanBook(spark, data_dir)
    return Evidence(book.fit_matrix, book.features).woe_table()


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each feature's information value (IV) and whether it qualifies for the scorecard."""
    iv_df = evidence.information_value(woe_table(spark, data_dir))
    return LoanBook(spark, data_dir).publish("information_value", iv_df)


def woe_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loan's bin and weight of evidence for each selected feature."""
    book = LoanBook(spark, data_dir)
    return _bin_features(book).select(book.features).encode(book.matrix, ["id"])


def information_value_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each selected feature's IV by vintage year with its IV on the fit split."""
    book = LoanBook(spark, data_dir)
    binned = _bin_features(book)
    encoded_df = binned.select(book.features).encode(
        book.matrix, ["vintage_year", LABEL]
    )
    fit_iv_df = create_small_df(
        spark, binned.iv.items(), "feature string, fit_iv double"
    )
    return evidence.information_value_by_period(encoded_df, "vintage_year").join(
        fit_iv_df, "feature"
    )


def scorecard_fit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit the scorecard, save it to ``out`` for ``load_scorecard`` and return its coefficients."""
    book = LoanBook(spark, data_dir)
    binned, scorecard = _bin_and_fit_scorecard(book)
    with book.output("scorecard", out).publish() as release:
        save_scorecard(scorecard, release)
        return release.write("coefficients", binned.coefficient_table(spark, scorecard))


def scorecard_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the table of scorecard points per bin for use by credit officers."""
    book = LoanBook(spark, data_dir)
    binned, scorecard = _bin_and_fit_scorecard(book)
    return book.publish("points", binned.points_table(spark, scorecard))


def scorecard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scorecard and return each loan's default probability and points."""
    book = LoanBook(spark, data_dir)
    _, scorecard = _bin_and_fit_scorecard(book)
    scored_df = book.matrix.select(
        "id", "split", LABEL, scorecard.probability().alias("p_default")
    )
    return scored_df.withColumn("points", scorecard.scale.points(scored_df.p_default))


def geography_exclusion_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the scorecard performance lost by excluding geographic features."""
    book = LoanBook(spark, data_dir)
    return ablation.geography(book.loans, book.contract)


def segmented_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare separate scorecards per loan term with the pooled scorecard."""
    book = LoanBook(spark, data_dir)
    return segments.segmented_scorecards(book.loans, book.contract, "term_months")


def walk_forward_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a static model with one retrained each year on the loans matured by then."""
    book = LoanBook(spark, data_dir)
    return retraining.walk_forward(book.population, book.contract)


def reject_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the scorecard changes when declined applicants are included in training."""
    book = LoanBook(spark, data_dir)
    return rejects.reject_inference(
        book.loans, book.contract, book.valid_requests, book.model
    )


def _bin_features(book: LoanBook) -> BinnedFeatures:
    return BinnedFeatures.from_evidence(Evidence(book.fit_matrix, book.features))


def _bin_and_fit_scorecard(book: LoanBook) -> tuple[BinnedFeatures, Scorecard]:
    binned = _bin_features(book)
    return binned, binned.fit(book.fit_matrix, book.features)
