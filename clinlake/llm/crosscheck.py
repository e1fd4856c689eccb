"""Reference implementations of the corpus queries in plain DuckDB SQL, used to validate their results."""

from __future__ import annotations

from importlib import resources


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
