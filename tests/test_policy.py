"""Tests for losses, loan payoffs, policies and model promotion, using hand-computed examples."""

import math

import pytest

from lendloom.config import LABEL
from lendloom.operators import economics, population
from lendloom.runtime import create_small_df
from tests.made_up import make_loans_df
from tests.support import collect_by_key

LOAN_TERMS_SCHEMA = f"id int, funded_amnt double, installment double, term_months int, {LABEL} int, p double"


def make_priced_loans(spark, rows, lgd=0.5):
    return economics.price_loans(create_small_df(spark, rows, LOAN_TERMS_SCHEMA), lgd)


def test_loss_given_default_is_clamped_between_zero_and_one(spark):
    def make_charged_off_loan(principal, recoveries, **overrides):
        payment_fields = {
            "total_rec_prncp": principal,
            "recoveries": recoveries,
            "collection_recovery_fee": 100.0,
        }
        return {"loan_status": "Charged Off", **payment_fields, **overrides}

    raw = make_loans_df(
        spark,
        make_charged_off_loan(3_000.0, 1_100.0),
        make_charged_off_loan(9_000.0, 5_000.0),
        make_charged_off_loan(9_000.0, None),
        make_charged_off_loan(math.nan, 0.0),
        make_charged_off_loan(1.0, 1.0, funded_amnt=0.0),
        make_charged_off_loan(1.0, 1.0, funded_amnt=math.nan),
        {},
    )
    loans = population.build_population(raw)
    losses = dict(economics.default_losses(loans).select("id", "loss").collect())
    assert losses == {1: 0.6, 2: 0.0, 3: 1.0, 4: 1.0}
    assert tuple(economics.lgd_summary(loans.filter("id = 7")).first()) == (
        0,
        *[None] * 5,
    )


def test_expected_value_is_zero_at_breakeven_probability(spark):
    rows = [
        (1, 1e3, 50.0, 30, 0, 0.5),
        (2, 1e3, 50.0, 60, 1, 0.5),
        (3, 1e3, 1.0, 36, 0, 0.0),
        (4, 1e3, None, 36, 0, 0.1),
    ]
    loans = collect_by_key(
        economics.with_decision(make_priced_loans(spark, rows), "p"), "id"
    )
    assert (loans[1].breakeven_p, loans[1].expected_value, loans[1].approved) == (
        0.5,
        0.0,
        False,
    )
    assert (loans[2].breakeven_p, loans[2].approved, loans[2].profit) == (
        0.8,
        True,
        -500.0,
    )
    assert (loans[3].interest_if_paid, loans[3].approved) == (0.0, False)
    assert 4 not in loans
    assert make_priced_loans(spark, rows, lgd=1.0).first().breakeven_p < 0.5
    assert make_priced_loans(spark, rows, lgd=None).isEmpty()
