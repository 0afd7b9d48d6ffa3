"""Tests that queries expressible in SQL match their reference SQL results."""

import pytest

from lendloom.plans import sql
from lendloom.plans.catalog import QUERIES
from tests.support import assert_same_rows, connect_duckdb


@pytest.mark.parametrize(
    ("name", "key", "cells"),
    [
        ("feature_matrix", "id", "feature_values"),
    ],
)
def test_wide_result_matches_long_format_sql(spark, book, data_root, name, key, cells):
    data_dir = f"{data_root}/sf0.001"
    sql_result = connect_duckdb(data_dir).sql(
        f"SELECT id, feature, number, level FROM ({sql.build_statement(cells)})"
    )
    expected = [
        (*cell_key, level if number is None else number)
        for *cell_key, number, level in sql_result.fetchall()
    ]
    rows = [row.asDict() for row in QUERIES[name](spark, data_dir).collect()]
    assert_same_rows(
        [(row[key], f, row[f]) for row in rows for f in book.features.names], expected
    )
