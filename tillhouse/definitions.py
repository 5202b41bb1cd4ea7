"""Reference SQL definitions of the tables and reports, in DuckDB's dialect.

Each ``sql/<name>.sql`` next to a module defines one result, favouring simplicity over performance,
and may reference other definitions by name. The tests validate the Spark output against them.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_definitions() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_definition_names() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_load_sql_definitions())


def expand_query(query: str) -> str:
    """Prepend the query's transitive dependencies as CTEs, so it runs against the raw tables."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _load_sql_definitions() and name not in ctes:
                collect_dependencies(_load_sql_definitions()[name])
                ctes[name] = (
                    f"{name} AS MATERIALIZED (\n{_load_sql_definitions()[name]})"
                )

    collect_dependencies(query)
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM ({query})" if ctes else query


def definition(name: str) -> str:
    """Return the named definition as a standalone query against the raw tables."""
    return expand_query(f"SELECT * FROM {name}")
