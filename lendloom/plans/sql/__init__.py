"""What the queries return, stated independently in DuckDB SQL. The tests hold the two together.

Each file is one SELECT. A first line ``-- uses: a, b as c`` names the files that it reads from;
``as`` supplies one of them under the name that a shared step expects for its input.
"""

from __future__ import annotations

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def names() -> list[str]:
    """The name of every statement, shared steps included."""
    found = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in found if name.endswith(".sql"))


def build_statement(name: str) -> str:
    """A complete statement over the source tables, with the steps it uses as CTEs."""
    steps: dict[str, str] = {}

    def include(use: str) -> None:
        step, _, alias = use.strip().partition(" as ")
        text = files(__name__).joinpath(f"{step}.sql").read_text(encoding="utf-8")
        if text.startswith(_USES_PREFIX):
            for used in text.splitlines()[0].removeprefix(_USES_PREFIX).split(","):
                include(used)
        steps[alias or step] = text

    include(name)
    ctes = ",\n".join(f"{step} AS (\n{text})" for step, text in steps.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
