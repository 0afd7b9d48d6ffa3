"""License detection using winnowed fingerprints and banded sequence alignment.

Each template's word trigrams are winnowed into an inverted index, which guarantees a hit for any
six consecutive words shared with a text. Hits vote on the template's start offset, and a banded
local alignment around each candidate diagonal measures template coverage. Case, punctuation, line
breaks and comment markers are ignored. The index ships in the task closure, avoiding a shuffle.
"""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame

from lendloom.llm.columns import select_id_and_text
from lendloom.llm.kernels.alignment import TemplateIndex
from lendloom.llm.workers import map_batches

_MATCHES_SCHEMA = """
    doc_id long, matches array<struct<license string, start long, end long, coverage double>>
"""


def standard_templates() -> list[tuple[str, str]]:
    """Load (SPDX id, text) pairs for the names, notices and short full texts of common licenses."""
    licenses = tomllib.loads(
        files(__package__).joinpath("resources/licenses.toml").read_text("utf-8")
    )
    return [(spdx_id, text) for spdx_id, texts in licenses.items() for text in texts]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``matches`` (``license``, ``start``, ``end``, ``coverage``) per row.

    Coverage is the fraction of a template's words that were aligned. Templates shorter than 16
    words must match word for word. Character offsets are zero-based and end-exclusive. Overlapping
    matches resolve to the best one, with ties broken by position and then by template order.

    Texts are scanned in full, and null or empty texts have no matches. Duplicate rows are
    preserved, ids are only passed through, and empty input returns an empty result.
    """
    index = TemplateIndex(
        standard_templates() if templates is None else templates, min_coverage
    )
    return map_batches(
        select_id_and_text(documents, id_col, text_col), index.scan, _MATCHES_SCHEMA
    )
