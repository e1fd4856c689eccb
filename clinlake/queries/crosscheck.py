"""DuckDB SQL reference implementations of the queries, run on a dataset's input tables to cross-check results.

Each file in `sql/` contains one SELECT and may reference the others by name. `sql/macros.sql` defines their shared
JSON extraction macros.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_MACRO_PATTERN = re.compile(r"CREATE MACRO (\w+)\(x\) AS (.*?);", re.DOTALL)
_ARGUMENT_PATTERN = r"(?:[^()]|\((?:[^()]|\([^()]*\))*\))*"
_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _files() -> dict[str, str]:
    folder = resources.files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in folder.iterdir()
    }


def names() -> set[str]:
    """Return the names of the queries and shared CTEs that have a SQL file."""
    return set(_files()) - {"macros"}


def _resolve_dependencies(name: str) -> list[str]:
    sources = [
        source
        for source in _SOURCE_TABLE_PATTERN.findall(_files()[name])
        if source in names()
    ]
    return [
        *(
            dependency
            for source in sources
            for dependency in _resolve_dependencies(source)
        ),
        name,
    ]


def render_sql(name: str) -> str:
    """Render a query as one self-contained statement, with its dependencies inlined as CTEs and macros expanded."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    for macro, body in reversed(_MACRO_PATTERN.findall(_files()["macros"])):
        expansion = re.sub(r"\bx\b", r"(\\1)", body.replace("\\", "\\\\"))
        ctes = re.sub(rf"\b{macro}\(({_ARGUMENT_PATTERN})\)", f"({expansion})", ctes)
    return f"WITH {ctes}\nSELECT * FROM {name}"
