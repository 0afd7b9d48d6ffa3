"""Column expressions for parsing formatted strings and CSV records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    transform,
    when,
)

# Matches a field with balanced quotes. Possessive quantifiers keep matching linear-time.
_CSV_FIELD_PATTERN = r'(?:[^",]++|"[^"]*+")*+'


def extract_first_integer(text: Column | str) -> Column:
    """Extract the first sequence of digits, e.g. 36 from ``' 36 months'``; null if there is none."""
    return regexp_substr(text, lit("[0-9]+")).try_cast("int")


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a CSV record contains an odd number of double quotes."""
    return (octet_length(record) - octet_length(replace(record, lit('"')))) % 2 == 1


def split_csv_fields(record: Column, field_pattern: str = _CSV_FIELD_PATTERN) -> Column:
    """Split a CSV record into unquoted fields. Backslash is not an escape character."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({field_pattern}),")
    )
    unquoted_fields = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
