"""Tests for row-level column expressions, using hand-picked values."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit

from lendloom.functions import dates, money, scoring, sql, text
from lendloom.runtime import create_small_df


def evaluate(spark, expression, values, dtype="string"):
    df = create_small_df(spark, [(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, expression, cases, dtype="string"):
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, dtype), strict=True))
        == cases
    )


def test_parse_month_ignores_case_and_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        "Sept-2013",
        "Dec-15",
        "Dec-2015\n",
        "\tDec-2015",
        "Dec-+015",
        "Dex-2015",
        "",
        None,
    ]
    cases = {"Dec-2015": date(2015, 12, 1), " mAY-1999  ": date(1999, 5, 1)}
    assert_maps(spark, dates.parse_month("x"), cases | dict.fromkeys(invalid_inputs))


def test_month_numbers_count_boundaries_not_elapsed_months(spark):
    january, february = evaluate(
        spark, dates.month_number("x"), [date(2015, 1, 31), date(2015, 2, 1)], "date"
    )
    assert february - january == 1


def test_extracts_first_integer_from_term(spark):
    cases = {
        " 36 months": 36,
        "x60y12": 60,
        "-7": 7,
        "n/a": None,
        "99999999999": None,
        "٣٦": None,
    }
    assert_maps(spark, text.extract_first_integer("x"), cases)


def test_numeric_strings_are_parsed_strictly(spark):
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1d", "0x10", "1 2", "\t1", ".", ""]
    )
    doubles = {" +1.5e2 ": 150.0, ".5": 0.5, "7.": 7.0, "9223372036854775808": 2.0**63}
    integers = {" -7 ": -7, "9223372036854775807": 2**63 - 1}
    assert_maps(spark, expr(sql.parse_double("x")), invalid | doubles)
    assert_maps(
        spark, expr(sql.parse_bigint("x")), invalid | dict.fromkeys(doubles) | integers
    )


def test_csv_fields_honour_quotes_and_ignore_backslashes(spark):
    long_field = 'a""b,' * 20_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","","say ""hi""\n"': ["a,b", "", 'say "hi"\n'],
        'a\\,"b\\", c ': ["a\\", "b\\", " c "],
        "": [""],
        f'"{long_field}",z': [long_field.replace('""', '"'), "z"],
    }
    assert_maps(spark, text.split_csv_fields(col("x")), cases)
    assert_maps(
        spark, text.has_unclosed_quote(col("x")), {'a,"b': True, 'a,"b"': False}
    )


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash", "${env:HOME}", "é\n借", "", 0.1, -5e-324, 7]
)
def test_sql_literals_round_trip(spark, value):
    dtype = {str: "string", float: "double", int: "int"}[type(value)]
    expressions = [sql.literal(value), sql.constant([value], f"array<{dtype}>")]
    assert tuple(spark.range(1).selectExpr(*expressions).first()) == (value, [value])


def test_ten_to_one_odds_score_600_and_doubling_odds_adds_20(spark):
    points = evaluate(
        spark,
        scoring.POINTS_SCALE.points(col("x")),
        [1 / 11, 1 / 21, 0.0, 1.0, None],
        "double",
    )
    assert points[:2] == pytest.approx([600, 620])
    assert all(map(math.isfinite, points[2:4])) and points[4] is None


def test_psi_and_iv_bands_include_documented_boundary(spark):
    psi_cases = {
        0.05: "stable",
        0.1: "investigate",
        0.25: "shifted",
        None: "insufficient data",
    }
    iv_cases = {0.02: "useless", 0.1: "weak", 0.3: "medium", 0.31: "strong"}
    assert_maps(spark, scoring.psi_verdict(col("x")), psi_cases, "double")
    assert_maps(spark, scoring.iv_strength(col("x")), iv_cases, "double")


def test_monthly_payment_amortizes_loan_and_falls_back_to_zero_interest(spark):
    expression = money.monthly_payment(lit(3600.0), col("x"), lit(36))
    payment, *interest_free = evaluate(
        spark, expression, [12.0, None, 0.0, -3.0, 1e-300], "double"
    )
    balance = 3600.0
    for _ in range(36):
        balance = balance * 1.01 - payment
    assert balance == pytest.approx(0, abs=1e-8)
    assert interest_free == pytest.approx([100.0] * 4)
