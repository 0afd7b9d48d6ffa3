"""A small synthetic loan dataset for tests, with known risk factors and data quality issues."""

import json
import math
from datetime import UTC, datetime
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lendloom.operators.contract import WORST_LEAKS
from lendloom.operators.features import DEROGATORY_COUNTS

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_TEXT_COLUMNS = (
    "term",
    "emp_length",
    "earliest_cr_line",
    "grade",
    "sub_grade",
    "purpose",
    "application_type",
)
_AMOUNT_COLUMNS = (
    "loan_amnt",
    "funded_amnt",
    "int_rate",
    "installment",
    "annual_inc",
    "dti",
    "dti_joint",
)
COLUMNS = {
    "id": ("bigint", "DROP"),
    "loan_desc": ("string", "DROP"),
    "loan_status": ("string", "LABEL"),
    "issue_d": ("string", "META"),
    **dict.fromkeys(_TEXT_COLUMNS, ("string", "ORIGINATION")),
    **dict.fromkeys(
        (*_AMOUNT_COLUMNS, "revol_bal", "total_rev_hi_lim"), ("double", "ORIGINATION")
    ),
    **dict.fromkeys(("fico_range_low", "fico_range_high"), ("bigint", "ORIGINATION")),
    **dict.fromkeys(DEROGATORY_COUNTS, ("bigint", "ORIGINATION")),
    **dict.fromkeys(("zip_code", "addr_state"), ("string", "SENSITIVE")),
    **dict.fromkeys(WORST_LEAKS, ("double", "OUTCOME")),
    **dict.fromkeys(("total_rec_int", "total_rec_late_fee"), ("double", "OUTCOME")),
    **dict.fromkeys(("debt_settlement_flag", "last_pymnt_d"), ("string", "OUTCOME")),
    "settlement_date": ("string", "OUTCOME"),
    "sec_app_earliest_cr_line": ("string", "ORIGINATION"),
}

BASE_LOAN = {
    "loan_status": "Fully Paid",
    "issue_d": "Jan-2012",
    "term": " 36 months",
    "loan_amnt": 10_000.0,
    "funded_amnt": 10_000.0,
    "installment": 330.0,
    "annual_inc": 50_000.0,
}

DIRTY_OVERRIDES = (
    {"issue_d": "Sept-2013"},
    {"issue_d": " oct-2012 "},
    {"term": "n/a"},
    {"loan_status": "fully paid"},
    {"loan_status": "Default"},
    {"annual_inc": 0.0},
    {"dti": math.nan},
    {"dti": math.inf},
    {"installment": None},
    {"purpose": None},
    {"purpose": ""},
    {"purpose": "it's \\ ${odd}"},
    {"loan_desc": 'line one,\n"line" two \\'},
    dict.fromkeys(name for name in COLUMNS if name != "id"),
)


def make_loans_df(spark, *overrides):
    """Build a DataFrame with one BASE_LOAN row per dict of overrides, with ids starting at 1."""
    rows = [
        {"id": loan_id, **BASE_LOAN, **override}
        for loan_id, override in enumerate(overrides, start=1)
    ]
    return spark.createDataFrame(_table(rows))


def write_loan_book(output_dir: Path, n_loans: int = 9_000) -> str:
    """Write loans, contract, scores and requests. Default risk depends on grade, DTI and ZIP code."""
    rng = np.random.default_rng(7)
    loans = [_make_loan(loan_id, rng) for loan_id in range(n_loans)]
    for i in range(0, n_loans, 20):
        loans[i] |= DIRTY_OVERRIDES[i // 20 % len(DIRTY_OVERRIDES)]
    contract = [
        {
            "column_name": name,
            "column_no": position,
            "value_type": dtype,
            "category": category,
            "reason": category,
        }
        for position, (name, (dtype, category)) in enumerate(COLUMNS.items(), start=1)
    ]
    pq.write_table(_table(loans), output_dir / "raw_loans.parquet")
    pq.write_table(
        pa.Table.from_pylist(contract), output_dir / "column_contract.parquet"
    )
    pq.write_table(_scores(loans, rng), output_dir / "loan_scores.parquet")
    pq.write_table(_make_requests(loans[:300]), output_dir / "score_requests.parquet")
    return str(output_dir)


def _table(rows):
    arrow_types = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
    schema = pa.schema(
        [(name, arrow_types[dtype]) for name, (dtype, _) in COLUMNS.items()]
    )
    return pa.Table.from_pylist(rows, schema)


def _make_loan(loan_id, rng):
    grade, zip_prefix, year = (
        int(rng.integers(*bounds)) for bounds in ((0, 4), (0, 3), (2009, 2016))
    )
    dti = round(rng.uniform(0, 40), 1) if rng.random() > 0.1 else None
    default_logit = (
        -3.6 + 0.5 * grade + 0.35 * zip_prefix + (1.6 if dti is None else 0.04 * dti)
    )
    defaulted = rng.random() < 1 / (1 + math.exp(-default_logit))
    amount = 10_000.0 if rng.random() < 0.4 else 500.0 * int(rng.integers(2, 60))
    months = 60 if rng.random() < 0.3 else 36
    fico = 5 * int(rng.integers(130, 160))
    return {
        "id": loan_id,
        "loan_status": "Charged Off" if defaulted else "Fully Paid",
        "issue_d": f"{MONTHS[rng.integers(12)]}-{year}",
        "term": f" {months} months",
        "emp_length": ("< 1 year", "4 years", "10+ years", None)[rng.integers(4)],
        "earliest_cr_line": f"Mar-{year - rng.integers(1, 20)}",
        "grade": "ABCD"[grade],
        "sub_grade": f"{'ABCD'[grade]}{rng.integers(1, 3)}",
        "purpose": ("car", "house", "solar" if year == 2015 else "car")[
            rng.integers(3)
        ],
        "application_type": "Individual",
        "loan_amnt": amount,
        "funded_amnt": amount,
        "int_rate": 6.0 + 3 * grade + round(rng.uniform(0, 3), 2),
        "installment": round(amount * (1.1 + 0.05 * grade) / months, 2),
        "annual_inc": 1_000.0 * int(rng.integers(20, 150)),
        "dti": dti,
        "revol_bal": float(rng.integers(0, 9_000)),
        "total_rev_hi_lim": 1_000.0 * int(rng.integers(0, 20)),
        "fico_range_low": fico,
        "fico_range_high": fico + 4,
        "pub_rec": int(rng.random() < 0.1),
        "zip_code": f"{zip_prefix}00xx",
        "addr_state": "QA",
        "total_rec_prncp": amount * (rng.uniform(0, 0.8) if defaulted else 1),
        "recoveries": amount * rng.uniform(0, 0.1) * defaulted,
        "collection_recovery_fee": 10.0 * defaulted,
        "out_prncp": 0.0,
        "debt_settlement_flag": "Y" if defaulted and rng.random() < 0.2 else "N",
    }


def _scores(loans, rng):
    """Build loan scores with ties (about a third), invalid probabilities, duplicates and an orphan row."""
    rows = []
    for loan in loans[50:]:
        label_signal = 0.15 * (loan["loan_status"] == "Charged Off")
        p_raw = (
            0.2 if rng.random() < 0.33 else round(rng.uniform(0, 0.6) + label_signal, 3)
        )
        scores = {
            "p_raw": p_raw,
            "p_champion": round(p_raw, 1),
            "p_challenger": rng.random() * p_raw,
        }
        rows.append(
            {
                "loan_id": loan["id"],
                "scored_at": datetime(2015, 1, 1, tzinfo=UTC),
                **scores,
            }
        )
    for row, edge_value in zip(
        rows[::30], cycle([None, math.nan, -0.1, 1.5, 0.0, 1.0]), strict=False
    ):
        row["p_raw"] = edge_value
    return pa.Table.from_pylist([*rows, *rows[:400], rows[1] | {"loan_id": -1}])


def _make_requests(loans):
    fields = (
        "loan_amnt",
        "annual_inc",
        "int_rate",
        "dti",
        "grade",
        "sub_grade",
        "purpose",
    )
    bodies = [json.dumps({name: loan[name] for name in fields}) for loan in loans]
    timestamps = pa.array(range(len(bodies)), pa.timestamp("us", "UTC"))
    ids = list(range(len(bodies)))
    return pa.table(
        {
            "request_id": ids,
            "caller_id": ids,
            "sent_at": timestamps,
            "received_at": timestamps,
            "body": bodies,
        }
    )
