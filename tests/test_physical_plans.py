"""Physical plan checks for performance problems that small datasets would not reveal."""

import re

import pytest

from lendloom.jobs import infer
from lendloom.plans.catalog import QUERIES


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_population_uses_column_pruning_and_predicate_pushdown(spark, data_dir, capsys):
    plan = get_physical_plan(QUERIES["loan_population"](spark, data_dir), capsys)
    scanned_cols = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert sorted(scanned_cols) == [
        "earliest_cr_line",
        "id",
        "issue_d",
        "loan_status",
        "term",
    ]
    assert "PushedFilters: [In(loan_status" in plan and count("Exchange", plan) == 0


@pytest.mark.parametrize("name", ["profit_sweep", "cutoff_backtest", "cutoff_what_if"])
def test_all_cutoffs_are_evaluated_in_single_pass(spark, data_dir, capsys, name):
    plan = get_physical_plan(QUERIES[name](spark, data_dir), capsys)
    assert count("Scan parquet", plan) == 2
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_describe_columns_uses_single_scan(book, capsys):
    assert (
        count(
            "Scan parquet", get_physical_plan(infer.describe_columns(book.raw), capsys)
        )
        == 1
    )
