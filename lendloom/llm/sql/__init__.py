"""What the corpus queries return, stated in DuckDB SQL. The tests hold the two together."""

from __future__ import annotations

from importlib.resources import files


def get_query(name: str) -> str:
    """One SELECT over the source tables."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
