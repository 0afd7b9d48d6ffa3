"""Access to the lending tables in a data directory and the loan datasets shared across queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lendloom.config import LABEL
from lendloom.models.bundle import Model
from lendloom.operators import economics, population, requests, scores
from lendloom.operators.contract import ColumnContract
from lendloom.operators.features import FeatureSet, feature_matrix, model_features
from lendloom.runtime import checkpoint
from lendloom.sources.model_store import load_model
from lendloom.sources.releases import Releases
from lendloom.sources.tables import Tables


class LoanBook:
    """Lazily evaluated datasets over the source tables, so a query reads only what it needs."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.tables = Tables(spark, data_dir)

    @cached_property
    def raw(self) -> DataFrame:
        return self.tables.read("raw_loans")

    @cached_property
    def contract(self) -> ColumnContract:
        return ColumnContract.from_frame(self.tables.read("column_contract"))

    @cached_property
    def features(self) -> FeatureSet:
        return model_features(self.contract)

    @cached_property
    def population(self) -> DataFrame:
        """The resolved and matured loans."""
        return population.build_population(self.raw)

    @cached_property
    def loans(self) -> DataFrame:
        """The population with a ``split`` column. First access triggers one column-pruned scan."""
        return population.with_time_split(self.population)

    @cached_property
    def matrix(self) -> DataFrame:
        keep_cols = ["id", "split", "vintage_year", LABEL]
        return feature_matrix(self.loans, self.contract, self.features, keep_cols)

    @cached_property
    def fit_matrix(self) -> DataFrame:
        return self.matrix.filter("split = 'fit'")

    def training_and_test_features(self) -> tuple[DataFrame, DataFrame]:
        """Return the feature matrices for the full training window and the test period."""
        matrix_df = feature_matrix(
            self.population, self.contract, self.features, ["issue_date", LABEL]
        )
        return matrix_df.filter(~population.is_test()), matrix_df.filter(
            population.is_test()
        )

    def with_scores(self, loans_df: DataFrame) -> DataFrame:
        """Join loans to their logged scores, dropping loans without valid scores."""
        return scores.join_loan_scores(loans_df, self.tables.read("loan_scores"))

    def hold_scores(self, loans_df: DataFrame) -> DataFrame:
        """Checkpoint the loans' scores, labels and terms so that later passes reuse the join."""
        loan_cols = [
            "issue_date",
            "vintage",
            LABEL,
            "funded_amnt",
            "installment",
            "term_months",
        ]
        return checkpoint(
            self.with_scores(loans_df).select(
                *loan_cols, *scores.LOGGED_MODELS.values()
            )
        )

    @cached_property
    def test_loans(self) -> DataFrame:
        return self.population.filter(population.is_test())

    @cached_property
    def scored_training(self) -> DataFrame:
        return self.with_scores(self.population.filter(~population.is_test()))

    @cached_property
    def scored_test(self) -> DataFrame:
        return self.with_scores(self.test_loans)

    @cached_property
    def lgd(self) -> float | None:
        return economics.mean_lgd(self.population)

    @cached_property
    def priced_test(self) -> DataFrame:
        """The scored test loans, priced using the observed loss given default (LGD)."""
        return economics.price_loans(self.scored_test, self.lgd)

    def delivery(self) -> tuple[DataFrame, DataFrame]:
        """Return the extract's raw CSV lines and its manifest."""
        return self.tables.read("extract_lines"), self.tables.read("extract_manifest")

    @cached_property
    def valid_requests(self) -> DataFrame:
        return requests.parse_requests(self.tables.read("score_requests")).filter(
            "is_valid"
        )

    @cached_property
    def model(self) -> Model:
        return load_model(self.tables)

    def output(self, job_name: str, output_dir: str | None = None) -> Releases:
        """Return a release store in ``output_dir`` or a new scratch directory, apart from the source."""
        return (
            Releases(self.spark, output_dir)
            if output_dir
            else Releases.scratch(self.spark, job_name)
        )

    def publish(
        self, table_name: str, df: DataFrame, output_dir: str | None = None
    ) -> DataFrame:
        """Write a report table and return the persisted DataFrame."""
        with self.output(table_name, output_dir).publish() as release:
            return release.write(table_name, df)
