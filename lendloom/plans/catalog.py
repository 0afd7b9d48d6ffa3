"""Registry of the named queries exposed by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendloom.plans import (
    columns,
    decisions,
    evaluation,
    extracts,
    inputs,
    lending,
    loans,
    scorecards,
    stability,
    streams,
    training,
)

_MODULES = (
    extracts,
    columns,
    loans,
    inputs,
    scorecards,
    training,
    evaluation,
    lending,
    stability,
    decisions,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query_fn
    for module in _MODULES
    for name, query_fn in inspect.getmembers(module, inspect.isfunction)
    if query_fn.__module__ == module.__name__ and not name.startswith("_")
}
