"""Spark SQL expression builders for projections that are generated per column.

A projection of a hundred features takes one JVM call as SQL text, compared with thousands when
built from ``Column`` objects.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable
from typing import Any

_PLAIN_TEXT_PATTERN = re.compile(r"[^\\'$]*")

# Numeric string patterns. Both allow surrounding spaces and reject NaN, infinity and type suffixes.
_INTEGER_PATTERN = r"r'^ *[+-]?[0-9]+ *\z'"
_DECIMAL_PATTERN = (
    r"r'^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z'"
)


def name(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a value as a SQL literal, preserving special characters and full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT_PATTERN.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def literals(values: Iterable[str | float | None]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def constant(value: Any, data_type: str) -> str:
    """Encode an arbitrarily nested list or dict as SQL that is constant-folded to one literal."""
    return f"from_json({literal(json.dumps(value))}, '{data_type}')"


def large_sum(start: float, terms: Iterable[str]) -> str:
    """Sum many large expressions, such as a model's trees, using split codegen."""
    return " + ".join([force_split_codegen(literal(start)), *terms])


def large_array(elements: Iterable[str], element_type: str) -> str:
    """Build an array of many large expressions using split codegen."""
    empty_array = force_split_codegen(f"CAST(array() AS array<{element_type}>)")
    return f"concat({empty_array}, CAST(array({', '.join(elements)}) AS array<{element_type}>))"


def force_split_codegen(value: str) -> str:
    """Wrap a constant so that the enclosing projection compiles to many small methods.

    Whole-stage codegen emits one method per projection, and the JVM does not JIT-compile methods
    over 8,000 bytes. Adding a lambda makes Spark fall back to per-expression codegen for the
    projection.
    """
    return f"aggregate(array(), {value}, (same, _) -> same)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinity with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def ceil_to_bits(value: str, bits: int) -> str:
    """Round a value toward positive infinity to ``bits`` significant bits."""
    step = f"pow(2D, greatest(floor(log2(abs({value}))) + 1 - {bits}, -1000))"
    return f"ceil({value} / {step}) * {step}"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null when the denominator is not positive."""
    return f"IF({denominator} > 0, ({numerator}) / ({denominator}), NULL)"


def parse_bigint(text: str) -> str:
    """Parse an optionally signed integer as a bigint; null if invalid or out of range."""
    return f"IF({text} RLIKE {_INTEGER_PATTERN}, try_cast({text} AS BIGINT), NULL)"


def parse_double(text: str) -> str:
    """Parse a string as a double; null if invalid or not finite."""
    return f"IF({text} RLIKE {_DECIMAL_PATTERN}, {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"
