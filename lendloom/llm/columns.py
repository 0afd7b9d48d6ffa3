"""Helpers for selecting operator input columns from a DataFrame with an arbitrary schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
)

from lendloom.functions import sql

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def column(name: str, data_type: str) -> Column:
    """Return the named column cast to ``data_type``, treating dots in the name literally."""
    return col(sql.name(name)).cast(data_type)


def select_id_and_text(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        column(id_col, "long").alias("doc_id"),
        coalesce(column(text_col, "string"), lit("")).alias("text"),
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _UPPER, _UPPER.lower())
    )


def wrap_rows_in_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so their names cannot collide with ``columns``."""
    aliased = [expr.alias(name) for name, expr in columns.items()]
    return df.select(struct("*").alias("row"), *aliased)
