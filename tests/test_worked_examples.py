"""Test reports against hand-calculated results for a synthetic portfolio of eleven loans.

Each loan is 3,600 over 36 months. The two matured defaults have a loss given default (LGD) of 25%
and 75%, so the average loss per default is 1,800. The four test loans have profits of 3,600,
-1,800, 450 and 0, and break-even default probabilities of 2/3, 1/2, 1/5 and 0.
"""

import math
import shutil
from datetime import UTC, date, datetime

import pytest

from lendloom.config import LABEL, MISSING
from lendloom.operators import evidence, requests, servicing
from lendloom.plans.catalog import QUERIES
from lendloom.runtime import create_small_df
from lendloom.sources.tables import SCHEMAS
from tests.made_up import make_loans_df
from tests.support import assert_same_rows


def make_payment_fields(principal, interest):
    zero_fields = dict.fromkeys(
        ("recoveries", "collection_recovery_fee", "total_rec_late_fee"), 0.0
    )
    return {"total_rec_prncp": principal, "total_rec_int": interest, **zero_fields}


CHARGED_OFF = {"loan_status": "Charged Off"}
LOANS = [
    {"issue_d": "Jan-2012", "dti": math.nan},
    {
        "issue_d": "Feb-2012",
        **CHARGED_OFF,
        **make_payment_fields(2_700, 100),
        "grade": "A",
        "last_pymnt_d": "Aug-2012",
    },
    {"issue_d": "Jun-2014", "dti": 10.0},
    {
        "issue_d": "Jan-2015",
        "addr_state": "X",
        "installment": 200.0,
        **make_payment_fields(3_600, 900),
    },
    {
        "issue_d": "Feb-2015",
        "addr_state": "X",
        **CHARGED_OFF,
        **make_payment_fields(900, 100),
        "settlement_date": "Jul-2018",
    },
    {"issue_d": "Apr-2015", "addr_state": "Y", "installment": 112.5},
    {"issue_d": "May-2015", "installment": 100.0},
    {"issue_d": "Jan-2017", **CHARGED_OFF, "last_pymnt_d": "Jul-2017"},
    {"issue_d": "Jan-2017", "loan_status": "Current", "last_pymnt_d": "Jan-2019"},
    {"issue_d": "Sept-2013"},
    {"issue_d": "Jan-2012", "term": "n/a"},
]

# The raw, champion and challenger default probabilities of the test loans, keyed by loan ID.
SCORES = {
    4: (0.05, 0.1, 0.1),
    5: (0.2, 0.4, 0.6),
    6: (0.15, 0.3, 0.1),
    7: (0.05, 0.1, 0.7),
}

EXPECTED_FULL_RESULTS = {
    "text_parse_audit": [("issue_d", "Sept-2013", 1, 1), ("term", "n/a", 1, 1)],
    "maturity_attrition": [
        (2012, 2, 1, 3, 200 / 3),
        (2014, 1, 0, 1, 100.0),
        (2015, 4, 0, 4, 100.0),
        (2017, 0, 1, 1, 0.0),
    ],
    "split_summary": [
        ("train", 3, date(2012, 1, 1), date(2014, 6, 1), 1 / 3),
        ("fit", 2, date(2012, 1, 1), date(2012, 2, 1), 0.5),
        ("calibrate", 1, date(2014, 6, 1), date(2014, 6, 1), 0.0),
        ("test", 4, date(2015, 1, 1), date(2015, 5, 1), 0.25),
    ],
    "survivorship_bias": [
        (2012, 36, 2, 2, 2, 0.5, 0.5, None),
        (2014, 36, 1, 1, 1, 0.0, 0.0, None),
        (2015, 36, 4, 4, 4, 0.25, 0.25, None),
        (2017, 36, 2, 1, 0, 1.0, None, 1.0),
    ],
    "default_survival_curve": [
        (36, 0, 9, 1, 5, 8 / 9),
        (36, 6, 3, 2, 0, 8 / 27),
        (36, 24, 1, 0, 1, 8 / 27),
    ],
    # The second default matured in February 2018, but was not settled until July.
    "lgd_point_in_time": [("2015Q1", 1, 0.25, -0.25), ("2018Q3", 2, 0.5, 0.0)],
    "breakeven_distribution": [(4, 0.0, 0.03, 0.35, 0.5 + 0.85 / 6, 2 / 3, 1, 0.25)],
    "cutoff_what_if": [
        (0.123, 0.125, 0.5, 0.0, 3_600.0, 1_350.0),
        (0.28, 0.28, 0.5, 0.0, 3_600.0, 1_350.0),
        (0.5, 0.5, 1.0, 0.25, 2_250.0, 0.0),
    ],
    "cutoff_backtest": [("2015Q2", 0.1, 2, 1, 0.0, 0.0, 450.0)],
    "shadow_swap_set": [
        ("2015Q1", "approve", "approve", 1, 0.5, 0.0, 3_600.0, 3_600.0),
        ("2015Q1", "approve", "decline", 1, 0.5, 1.0, 3_600.0, -1_800.0),
        ("2015Q2", "decline", "approve", 1, 0.5, 0.0, 3_600.0, 450.0),
        ("2015Q2", "decline", "decline", 1, 0.5, 0.0, 3_600.0, 0.0),
    ],
    "geography_approval_audit": [
        ("addr_state", "X", 2, 1.0, 0.5, 0.25, 2.0),
        ("addr_state", "Y", 1, 0.0, 0.0, 0.3, 0.0),
        ("addr_state", MISSING, 1, 0.0, 0.0, 0.1, 0.0),
        ("zip_code", MISSING, 4, 0.5, 0.25, 0.225, 1.0),
    ],
    "model_comparison": [
        ("champion", 1.0, 0.1175, 2, 1_800.0, 0.0, 0.0),
        ("challenger", 2 / 3, 0.1675, 2, 4_050.0, 1 / 3, -125.0),
    ],
    "pricing_gap_closed": [
        ("2015Q1", 2, 0.5, 0.125, 0.25, 0.375, 0.25, 1 / 3),
        ("2015Q2", 2, 0.0, 0.1, 0.2, -0.1, -0.2, -1.0),
        ("all", 4, 0.25, 0.1125, 0.225, 0.1375, 0.025, 9 / 11),
    ],
}

# Expected subsets of the larger results, with rows keyed by their first two columns.
EXPECTED_PARTIAL_RESULTS = {
    "column_profile": [
        ("id", "DROP", 0, 0.0, 11, 1, "all_distinct"),
        ("loan_desc", "DROP", 11, 1.0, 0, 0, "empty"),
        ("dti", "ORIGINATION", 10, 10 / 11, 1, 1, "constant"),
        ("installment", "ORIGINATION", 0, 0.0, 4, 8, "varying"),
    ],
    "leakage_screen": [
        ("recoveries", "OUTCOME", 3, None, 0.9),
        ("dti", "ORIGINATION", 1, None, 0.6),
        ("loan_amnt", "ORIGINATION", 7, None, 0.5),
    ],
    "feature_coverage_by_vintage": [
        ("dti", 2012, 2, 0, 0.0, 2014),
        ("dti", 2014, 1, 1, 1.0, 2014),
        ("grade", 2012, 2, 1, 0.5, 2012),
        ("fico", 2015, 4, 0, 0.0, None),
    ],
    "default_rate_by_vintage": [
        ("month", "2015-05", 1, 0, 0.0),
        ("quarter", "2015Q1", 2, 1, 0.5),
        ("year", "2015", 4, 1, 0.25),
        ("all", "all", 7, 2, 2 / 7),
    ],
    "lgd_by_segment": [
        ("term_months", "36", 2, 0.5, 0.375, 0.5, 0.625),
        ("grade", MISSING, 1, 0.75, 0.75, 0.75, 0.75),
        ("vintage_year", "2012", 1, 0.25, 0.25, 0.25, 0.25),
    ],
    "cash_profit_check": [
        ("term_months", "36", 3, 0.0, -2_500.0, 0.25),
        ("grade", "A", 1, -1_800.0, -800.0, None),
    ],
}

# Population stability index (PSI) for a distribution that shifts from 50/50 to 75/25.
SHIFTED_PSI = 0.25 * math.log(3)


@pytest.fixture(scope="module")
def raw(spark):
    return make_loans_df(
        spark,
        *[
            {"funded_amnt": 3_600.0, "installment": 150.0, **overrides}
            for overrides in LOANS
        ],
    )


@pytest.fixture(scope="module")
def folder(spark, raw, small_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    shutil.copy(f"{small_dir}/column_contract.parquet", path)
    raw.coalesce(1).write.parquet(f"{path}/raw_loans.parquet")
    rows = [
        (loan_id, datetime(2015, 1, 1, tzinfo=UTC), *probs)
        for loan_id, probs in SCORES.items()
    ]
    scores_df = create_small_df(spark, rows * 2, SCHEMAS["loan_scores"])
    scores_df.coalesce(1).write.parquet(f"{path}/loan_scores.parquet")
    return str(path)


@pytest.mark.parametrize("name", EXPECTED_FULL_RESULTS)
def test_query_matches_expected_result(spark, folder, name):
    assert_same_rows(
        QUERIES[name](spark, folder).collect(), EXPECTED_FULL_RESULTS[name]
    )


@pytest.mark.parametrize("name", EXPECTED_PARTIAL_RESULTS)
def test_query_contains_expected_rows(spark, folder, name):
    keys = {row[:2] for row in EXPECTED_PARTIAL_RESULTS[name]}
    actual = [row for row in QUERIES[name](spark, folder).collect() if row[:2] in keys]
    assert_same_rows(actual, EXPECTED_PARTIAL_RESULTS[name])


def test_roll_rates_use_previous_month_end_status(spark, raw):
    status_updates = [
        (9, 3, "Default"),
        (9, 3, "Late"),
        (9, 5, "Current"),
        (1, 3, None),
        (3, 3, "Fully Paid"),
    ]
    rows = [
        (update_id, loan_id, datetime(2019, month, 9, tzinfo=UTC), status)
        for update_id, (loan_id, month, status) in enumerate(status_updates)
    ]
    schema = "update_id long, loan_id long, updated_at timestamp, loan_status string"
    assert_same_rows(
        servicing.compute_roll_rates(
            raw, create_small_df(spark, rows, schema)
        ).collect(),
        [
            (date(2019, 3, 1), "Current", "Late", 1, 1.0),
            (date(2019, 3, 1), "Fully Paid", MISSING, 1, 0.5),
            (date(2019, 3, 1), "Fully Paid", "Fully Paid", 1, 0.5),
            (date(2019, 5, 1), "Late", "Current", 1, 1.0),
        ],
    )


def test_information_value_is_finite_for_single_class_year(spark):
    rows = [("x", 1, "a", 0), ("x", 1, "b", 1), ("x", 2, "a", 0)]
    encoded_df = create_small_df(
        spark, rows, f"feature string, year int, bin_label string, {LABEL} int"
    )
    actual = evidence.information_value_by_period(encoded_df, "year").collect()
    assert_same_rows(actual, [("x", 1, 2, 2, math.log(3)), ("x", 2, 1, 1, 0.0)])


@pytest.fixture(scope="module")
def valid(spark):
    payloads = [
        (
            7,
            '"grade": "A", "extra": {"recoveries": 1, "Recoveries": 1, "zip_code": null}',
        ),
        (7, '"grade": "A", "extra": {"recoveries": 2, "fico": 700}'),
        (None, '"grade": "A", "dti": 5, "extra": {"recoveries": 3}'),
        (8, '"grade": "B", "zip_code": "100xx"'),
        (8, '"dti": null'),
        (9, '"loan_amnt": 0, "extra": {"recoveries": 4}'),
    ]
    rows = [
        (i, caller_id, f'{{"loan_amnt": 1, "annual_inc": 1, {fields}}}')
        for i, (caller_id, fields) in enumerate(payloads)
    ]
    requests_df = create_small_df(
        spark, rows * 2, "request_id long, caller_id long, body string"
    )
    return requests.parse_requests(requests_df).filter("is_valid")


def test_extra_fields_are_counted_by_case_sensitive_name(valid, small_book):
    assert_same_rows(
        requests.audit_extra_fields(
            valid, small_book.contract, small_book.features
        ).collect(),
        [
            ("recoveries", "OUTCOME", False, 3, 1),
            ("Recoveries", "UNKNOWN", False, 1, 1),
            ("fico", "DERIVED", True, 1, 1),
        ],
    )
