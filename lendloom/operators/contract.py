"""Column contract recording when each source column's value becomes available."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lendloom.errors import ContractError, LeakageError
from lendloom.runtime import collect_bounded, create_small_df

ORIGINATION = "ORIGINATION"
OUTCOME = "OUTCOME"
SENSITIVE = "SENSITIVE"

MAX_COLUMNS = 10_000

# Outcome columns most likely to cause target leakage because they resemble credit attributes.
WORST_LEAKS = (
    "recoveries",
    "collection_recovery_fee",
    "last_fico_range_high",
    "last_fico_range_low",
    "total_rec_prncp",
    "out_prncp",
    "total_pymnt",
    "last_pymnt_amnt",
    "debt_settlement_flag",
)


class ReviewedColumn(NamedTuple):
    name: str
    value_type: str
    category: str
    reason: str


@dataclass(frozen=True)
class ColumnContract:
    """The reviewed columns of a source, in source order."""

    columns: tuple[ReviewedColumn, ...]

    @classmethod
    def from_frame(cls, df: DataFrame) -> ColumnContract:
        contract_df = df.select(
            "column_no", "column_name", "value_type", "category", "reason"
        )
        rows = sorted(collect_bounded(contract_df, MAX_COLUMNS, "column contract"))
        return cls(tuple(ReviewedColumn(*row[1:]) for row in rows))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "column_name string, value_type string, category string, reason string"
        return create_small_df(spark, self.columns, schema)

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def types(self) -> dict[str, str]:
        return {column.name: column.value_type for column in self.columns}

    def in_category(self, category: str) -> list[str]:
        return [column.name for column in self.columns if column.category == category]

    def require_same_columns(self, source_columns: Iterable[str]) -> None:
        """Raise ``ContractError`` if the source has unreviewed or missing columns."""
        actual = set(source_columns)
        expected = set(self.names)
        differences = {"unreviewed": actual - expected, "missing": expected - actual}
        errors = [
            f"{kind} columns: {', '.join(sorted(names))}"
            for kind, names in differences.items()
            if names
        ]
        if errors:
            raise ContractError("; ".join(errors))

    def refuse_outcomes(self, features: Iterable[str]) -> None:
        """Raise ``LeakageError`` if any feature is an outcome column, unknown at origination."""
        if outcome_cols := set(features).intersection(self.in_category(OUTCOME)):
            raise LeakageError(
                f"outcome columns among the features: {', '.join(sorted(outcome_cols))}"
            )
