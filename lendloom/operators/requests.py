"""Parse and validate scoring requests. Both steps are row-level, so they also support streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, map_keys

from lendloom.functions import json_text, sql
from lendloom.operators.contract import ColumnContract
from lendloom.operators.features import FeatureSet
from lendloom.operators.reshape import deduplicate_by_key, select_with_pushdown_barrier
from lendloom.runtime import create_small_df, repartition_if_small

# Top-level fields of a request body. Any other input is sent in the nested ``extra`` object.
NUMBER_FIELDS = (
    "loan_amnt",
    "annual_inc",
    "term_months",
    "int_rate",
    "dti",
    "fico_range_low",
    "fico_range_high",
    "revol_util",
    "revol_bal",
    "open_acc",
    "total_acc",
    "delinq_2yrs",
    "pub_rec",
    "inq_last_6mths",
    "credit_history_months",
)
TEXT_FIELDS = (
    "emp_length",
    "home_ownership",
    "purpose",
    "grade",
    "sub_grade",
    "verification_status",
)

DEFAULT_TERM_MONTHS = 36
FICO_RANGE = "BETWEEN 300 AND 850"


def _raw_field_sql(name: str) -> str:
    return f"members[{json_text.key(name)}]"


def _field_validation_rules() -> dict[str, str]:
    """Return the SQL predicate that validates each field from its raw value and typed column."""

    def allow_null_or_absent(name: str, condition: str) -> str:
        return f"{condition} OR {_raw_field_sql(name)} IS NULL"

    def allow_absent(name: str, condition: str) -> str:
        return f"{condition} OR NOT map_contains_key(members, {json_text.key(name)})"

    is_valid_term = "term_months > 0 AND term_months = try_cast(term_months AS BIGINT)"
    is_valid_extra_value = f"value IS NULL OR {json_text.is_string_or_number('value')}"
    return {
        **{
            name: allow_null_or_absent(name, f"{name} IS NOT NULL")
            for name in NUMBER_FIELDS
        },
        **{
            name: allow_null_or_absent(name, json_text.is_string(_raw_field_sql(name)))
            for name in TEXT_FIELDS
        },
        "loan_amnt": "loan_amnt > 0",
        "annual_inc": "annual_inc > 0",
        "term_months": allow_absent("term_months", is_valid_term),
        "fico_range_low": allow_null_or_absent(
            "fico_range_low", f"fico_range_low {FICO_RANGE}"
        ),
        "fico_range_high": allow_null_or_absent(
            "fico_range_high", f"fico_range_high {FICO_RANGE}"
        ),
        "extra": allow_absent(
            "extra", f"forall(map_values(extra), value -> {is_valid_extra_value})"
        ),
    }


def parse_requests(requests_df: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Return one row per ``request_id`` with ``is_valid``, ``errors``, typed fields and ``extra``.

    The fields are null for an invalid request. ``extra`` maps keys to string values, omitting nulls.
    Set ``deduplicate`` to False to skip the deduplication shuffle if ``request_id`` is unique.
    """
    input_cols = requests_df.columns
    typed_fields = {
        name: json_text.to_double(_raw_field_sql(name)) for name in NUMBER_FIELDS
    }
    typed_fields |= {
        name: json_text.to_text(_raw_field_sql(name)) for name in TEXT_FIELDS
    }
    errors_sql = ", ".join(
        f"IF({rule}, '', '{name}')"
        for name, rule in sorted(_field_validation_rules().items())
    )
    validated_df = (
        repartition_if_small(
            (
                deduplicate_by_key(requests_df, "request_id")
                if deduplicate
                else requests_df
            ),
            requests_df,
        )
        .selectExpr(*input_cols, f"{json_text.parse_document('body')} AS parsed")
        .selectExpr(
            *input_cols, f"{json_text.top_level_members('parsed', 'body')} AS members"
        )
        .selectExpr(*input_cols, f"{json_text.deduplicate_keys('members')} AS members")
        .selectExpr(
            "*",
            *[f"{expr} AS {name}" for name, expr in typed_fields.items()],
            f"{json_text.nested_members(_raw_field_sql('extra'))} AS extra",
        )
        .selectExpr(
            *input_cols,
            "members",
            *[f"{sql.finite_or_null(name)} AS {name}" for name in NUMBER_FIELDS],
            *TEXT_FIELDS,
            f"{json_text.deduplicate_keys('extra')} AS extra",
        )
        .selectExpr(
            "*",
            f"nvl2(members, array_remove(array({errors_sql}), ''), array('body')) AS errors",
        )
    )
    decoded_entry = (
        f"struct({json_text.to_text('entry.key')}, {json_text.to_text('entry.value')})"
    )
    non_null_entries = "filter(map_entries(extra), entry -> entry.value IS NOT NULL)"
    output_fields = {name: name for name in typed_fields} | {
        "term_months": f"coalesce(bigint(term_months), {DEFAULT_TERM_MONTHS})",
        "extra": f"coalesce(map_from_entries(transform({non_null_entries}, entry -> {decoded_entry})), map())",
    }
    field_exprs = [
        f"IF(size(errors) = 0, {expr}, NULL) AS {name}"
        for name, expr in output_fields.items()
    ]
    validation_exprs = ["size(errors) = 0 AS is_valid", "errors"]
    return select_with_pushdown_barrier(
        validated_df,
        input_cols,
        [F.expr(expr) for expr in validation_exprs + field_exprs],
    )


def audit_extra_fields(
    valid_df: DataFrame, contract: ColumnContract, features: FeatureSet
) -> DataFrame:
    """Count requests and callers per ``extra`` key, and flag the keys that are model features."""
    extra_keys_df = valid_df.select(
        "caller_id", explode(map_keys("extra")).alias("field_name")
    )
    usage_df = extra_keys_df.groupBy("field_name").agg(
        count("*").alias("n_requests"), count_distinct("caller_id").alias("n_callers")
    )
    categories = dict.fromkeys(features.names, "DERIVED")
    categories |= {column.name: column.category for column in contract.columns}
    known_fields_df = create_small_df(
        valid_df.sparkSession,
        [
            (name, category, name in features.names)
            for name, category in categories.items()
        ],
        "field_name string, category string, is_feature boolean",
    )
    return (
        usage_df.join(known_fields_df, "field_name", "left")
        .fillna({"category": "UNKNOWN", "is_feature": False})
        .select("field_name", "category", "is_feature", "n_requests", "n_callers")
    )
