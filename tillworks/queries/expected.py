"""DuckDB reference SQL for the built-in queries, written independently of the Spark code.

Each statement runs against the extracts, registered as views under their table names.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

_SQL_DIR = files("tillworks.queries") / "sql"
_SHARED_SQL_DIR = _SQL_DIR / "shared"


def has_expected_sql(query: Callable[..., object]) -> bool:
    """Return whether the query has reference SQL. Approximate and model-based queries do not."""
    return (_SQL_DIR / f"{query.__name__}.sql").is_file()


def expected_sql(query: Callable[..., object]) -> str:
    """Return self-contained SQL that produces the query's expected result."""
    return with_shared_relations(
        (_SQL_DIR / f"{query.__name__}.sql").read_text("utf-8")
    )


def with_shared_relations(statement: str) -> str:
    """Prepend CTEs for the shared relations `statement` depends on, such as `silver_orders`."""
    unvisited_files = {
        file.name.removesuffix(".sql"): file for file in _SHARED_SQL_DIR.iterdir()
    }
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in unvisited_files:
                body = unvisited_files.pop(token).read_text("utf-8")
                collect_dependencies(body)
                ctes[token] = body

    collect_dependencies(statement)
    if not ctes:
        return statement
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"
