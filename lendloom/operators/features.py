"""Feature eligibility rules and derived feature definitions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendloom.config import LABEL
from lendloom.errors import ContractError
from lendloom.functions import sql
from lendloom.operators.contract import ORIGINATION, ColumnContract
from lendloom.runtime import create_small_df

NUMERIC = "numeric"
CATEGORICAL = "categorical"

# String columns treated as unordered categorical features.
CATEGORY_COLUMNS = (
    "grade",
    "sub_grade",
    "home_ownership",
    "verification_status",
    "purpose",
    "initial_list_status",
    "application_type",
    "disbursement_method",
    "verification_status_joint",
)

# Features computed from source columns.
DERIVED_FEATURES = (
    "term_months",
    "credit_history_months",
    "emp_length_years",
    "fico",
    "loan_to_income",
    "installment_to_income",
    "revol_util_calc",
    "is_thin_file",
    "has_derogatory",
)

# Source columns available at origination but not used directly as features.
REPLACED_COLUMNS = (
    "term",
    "emp_length",
    "fico_range_low",
    "fico_range_high",
    "earliest_cr_line",
    "sec_app_earliest_cr_line",
)

# The output of the lender's own risk model.
LENDER_GRADE_FEATURES = ("grade", "sub_grade", "int_rate")

# Bureau counts of adverse events. The bureau leaves them null when there were none.
DEROGATORY_COUNTS = (
    "delinq_2yrs",
    "pub_rec",
    "pub_rec_bankruptcies",
    "tax_liens",
    "collections_12_mths_ex_med",
)

# Maps raw employment length labels to years.
EMPLOYMENT_YEARS = {
    "< 1 year": 0.5,
    "1 year": 1.0,
    "2 years": 2.0,
    "3 years": 3.0,
    "4 years": 4.0,
    "5 years": 5.0,
    "6 years": 6.0,
    "7 years": 7.0,
    "8 years": 8.0,
    "9 years": 9.0,
    "10+ years": 10.0,
}

THIN_FILE_MONTHS = 36


@dataclass(frozen=True)
class FeatureSet:
    """Numeric and categorical feature names."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def kind(self, feature: str) -> str:
        return CATEGORICAL if feature in self.categorical else NUMERIC

    def without(self, names: Iterable[str]) -> FeatureSet:
        excluded = set(names)
        return FeatureSet(
            tuple(name for name in self.numeric if name not in excluded),
            tuple(name for name in self.categorical if name not in excluded),
        )

    def plus(self, other: FeatureSet) -> FeatureSet:
        return FeatureSet(
            self.numeric + other.numeric, self.categorical + other.categorical
        )


def source_features(contract: ColumnContract, names: Sequence[str]) -> FeatureSet:
    """Classify source columns by type, with no leakage check. For audits and experiments only."""
    types = contract.types
    return FeatureSet(
        tuple(name for name in names if types[name] != "string"),
        tuple(name for name in names if types[name] == "string"),
    )


def model_features(
    contract: ColumnContract, use_lender_grade: bool = True
) -> FeatureSet:
    """Return the features eligible for modelling."""
    origination_cols = [*contract.in_category(ORIGINATION), *DERIVED_FEATURES]
    features = FeatureSet(
        tuple(name for name in origination_cols if name not in CATEGORY_COLUMNS),
        tuple(name for name in origination_cols if name in CATEGORY_COLUMNS),
    ).without(REPLACED_COLUMNS)
    return features if use_lender_grade else features.without(LENDER_GRADE_FEATURES)


def feature_eligibility(raw_df: DataFrame, contract: ColumnContract) -> DataFrame:
    """Report the eligibility and feature kind of every source and derived column."""
    contract.require_same_columns(raw_df.columns)
    permitted = model_features(contract).names
    contract.refuse_outcomes(permitted)
    categories = {column.name: column.category for column in contract.columns}
    categories |= dict.fromkeys(DERIVED_FEATURES, "DERIVED")
    counts = Counter(categories.values())
    types = dict(raw_df.dtypes)
    kinds = {
        name: CATEGORICAL if types.get(name) == "string" else NUMERIC
        for name in permitted
    }
    without_grade = set(permitted).difference(LENDER_GRADE_FEATURES)
    return create_small_df(
        raw_df.sparkSession,
        [
            (
                name,
                category,
                counts[category],
                name in kinds,
                name in without_grade,
                kinds.get(name),
            )
            for name, category in categories.items()
        ],
        "column_name string, category string, n_in_category bigint, permitted boolean,"
        " permitted_without_grade boolean, kind string",
    )


def derived_feature_exprs(
    numeric_sql: Callable[[str], str], emp_length: str
) -> dict[str, str]:
    """Build the derived feature SQL expressions shared by training and scoring.

    ``numeric_sql`` maps a numeric input's name to its SQL expression. ``emp_length`` is the SQL
    expression for the employment length string.
    """
    income = numeric_sql("annual_inc")
    n_derogatory = " + ".join(
        f"coalesce({numeric_sql(name)}, 0)" for name in DEROGATORY_COUNTS
    )
    formulas = {
        "fico": f"({numeric_sql('fico_range_low')} + {numeric_sql('fico_range_high')}) / 2",
        "loan_to_income": sql.safe_ratio(numeric_sql("loan_amnt"), income),
        "installment_to_income": sql.safe_ratio(
            f"12 * {numeric_sql('installment')}", income
        ),
        "revol_util_calc": sql.safe_ratio(
            f"100 * {numeric_sql('revol_bal')}", numeric_sql("total_rev_hi_lim")
        ),
    }
    return {
        "emp_length_years": f"{sql.constant(EMPLOYMENT_YEARS, 'map<string,double>')}[{emp_length}]",
        **{name: sql.finite_or_null(formula) for name, formula in formulas.items()},
        "is_thin_file": f"double({numeric_sql('credit_history_months')} < {THIN_FILE_MONTHS})",
        "has_derogatory": f"double({n_derogatory} > 0)",
    }


def project(
    loans_df: DataFrame, features: FeatureSet, keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and the features in a single projection, without imputation.

    Numeric features are cast to double, with NaN and infinity replaced by null.
    """
    types = dict(loans_df.dtypes)
    if unencoded := sorted(
        name for name in features.numeric if types.get(name) == "string"
    ):
        raise ContractError(f"text columns without an encoding: {', '.join(unencoded)}")

    def numeric_sql(name: str) -> str:
        value = f"double({sql.name(name)})"
        return (
            sql.finite_or_null(value)
            if types.get(name) in ("float", "double")
            else value
        )

    derived = derived_feature_exprs(numeric_sql, "emp_length")
    return loans_df.selectExpr(
        *map(sql.name, keep),
        *[
            f"{derived.get(name) or numeric_sql(name)} AS {sql.name(name)}"
            for name in features.numeric
        ],
        *map(sql.name, features.categorical),
    )


def feature_matrix(
    loans_df: DataFrame,
    contract: ColumnContract,
    features: FeatureSet,
    keep: Sequence[str] = ("id", "split", "issue_date", LABEL),
) -> DataFrame:
    """Build the feature matrix, raising ``LeakageError`` if any feature is an outcome column."""
    contract.refuse_outcomes(features.names)
    return project(loans_df, features, keep)
