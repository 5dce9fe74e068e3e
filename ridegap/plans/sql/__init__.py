"""Reference SQL definitions of the analyses, used to validate results on DuckDB.

Each ``NAME.sql`` defines one table and is written for clarity rather than performance. It
references input tables as views of the same name, and other definitions by their file names.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _files() -> dict[str, str]:
    entries = resources.files(__name__).iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in entries
        if file.name.endswith(".sql")
    }


def names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_files())


def compose_query(query: str) -> str:
    """Make a query self-contained by prepending the definitions it depends on as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in _files() and name not in ctes:
                resolve_dependencies(_files()[name])
                ctes[name] = f"{name} AS (\n{_files()[name]})"

    resolve_dependencies(query)
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)" if ctes else query


def build_definition_query(name: str) -> str:
    """Build a self-contained query for the named definition."""
    return compose_query(_files()[name])
