"""Tests for request validation and decisions, using synthetic valid and malformed bodies."""

import json
import math

import pytest
from lendloom.operators.requests import parse_requests
from lendloom.runtime import create_small_df

REQUIRED_FIELDS_JSON = '"loan_amnt": 9000, "annual_inc": 45000'

MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    '"text"',
    f"[{{{REQUIRED_FIELDS_JSON}}}]",
    f"{{{REQUIRED_FIELDS_JSON}",
    f"{{{REQUIRED_FIELDS_JSON},}}",
    f"{{{REQUIRED_FIELDS_JSON}}} tail",
    f"{{{REQUIRED_FIELDS_JSON}}},{{}}",
    f"{{{REQUIRED_FIELDS_JSON}}}]",
    f'{{{REQUIRED_FIELDS_JSON}, "dti": NaN}}',
    "{'loan_amnt': 1, 'annual_inc': 1}",
]

# Maps JSON appended to the two required fields to the expected validation errors.
ADDITIONAL_FIELD_CASES = {
    '"dti": "12.5", "term_months": 60.0, "grade": null, "LOAN_AMNT": "x"': [],
    '"fico_range_low": 300, "fico_range_high": "850", "unknown": {"a": 1, "a": 2}': [],
    '"grade": "5", "purpose": "true", "extra": {"a": "[1]", "b": null, "c": 1e2}': [],
    '"dti": "high", "dti": 3, "extra": {"a": [], "a": 1}': [],
    '"loan_amnt": 0, "annual_inc": null': ["annual_inc", "loan_amnt"],
    '"fico_range_low": 299, "fico_range_high": 850.5': [
        "fico_range_high",
        "fico_range_low",
    ],
    '"dti": true, "int_rate": 1e999, "pub_rec": "NaN", "open_acc": [1]': [
        "dti",
        "int_rate",
        "open_acc",
        "pub_rec",
    ],
    '"grade": 5, "purpose": ["car"], "sub_grade": false, "emp_length": 1e99': [
        "emp_length",
        "grade",
        "purpose",
        "sub_grade",
    ],
    '"term_months": null': ["term_months"],
    '"term_months": 36.5': ["term_months"],
    '"term_months": 0': ["term_months"],
    '"extra": null': ["extra"],
    '"extra": "{}"': ["extra"],
    '"extra": [{"a": 1}], "dti": 3': ["extra"],
    '"extra": {}, "extra": 5': ["extra"],
    '"extra": {"a": true}': ["extra"],
    '"extra": {"a": {"b": 1}}': ["extra"],
}


def parse_bodies(spark, bodies):
    return parse_requests(
        create_small_df(spark, bodies.items(), "request_id string, body string")
    )


def parse_request_variants(spark, **variants):
    base = {"loan_amnt": 9000, "annual_inc": 45000}
    return parse_bodies(
        spark, {name: json.dumps(base | fields) for name, fields in variants.items()}
    )


def test_body_must_be_single_well_formed_json_object(spark):
    rows = parse_bodies(
        spark, {repr(body): body for body in MALFORMED_BODIES}
    ).collect()
    assert {row.request_id: row.errors for row in rows} == {
        repr(body): ["body"] for body in MALFORMED_BODIES
    }


def test_validation_errors_list_invalid_fields(spark):
    rows = parse_bodies(
        spark,
        {
            fields: f"{{{REQUIRED_FIELDS_JSON}, {fields}}}"
            for fields in ADDITIONAL_FIELD_CASES
        },
    ).collect()
    assert {row.request_id: row.errors for row in rows} == ADDITIONAL_FIELD_CASES
    assert all(
        (row.loan_amnt is not None) == row.is_valid == (not row.errors) for row in rows
    )


def test_numeric_fields_accept_strings_only_in_decimal_format(spark):
    valid = {
        "12": 12,
        "-1.5E2": -150,
        "1e-999": 0,
        str(10**30): 1e30,
        '" +.5 "': 0.5,
        '"7."': 7,
    }
    invalid = [
        "-1e999",
        "9" * 400,
        "false",
        "{}",
        '""',
        '"1d"',
        '"0x1p3"',
        '"inf"',
        '"1e999"',
    ]
    bodies = {
        value: f'{{{REQUIRED_FIELDS_JSON}, "dti": {value}}}'
        for value in [*valid, *invalid, "null"]
    }
    rows = parse_bodies(spark, bodies).collect()
    assert {row.request_id: row.dti for row in rows if row.is_valid} == valid | {
        "null": None
    }
    assert [row.errors for row in rows if not row.is_valid] == [["dti"]] * len(invalid)
