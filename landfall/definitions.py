"""Reference DuckDB queries that define each job's expected output.

A ``<name>.sql`` file next to a job's code is a simple, unoptimized query over the input tables.
The tests compare each job's output with its reference query. A ``-- uses: a, b`` directive makes
other definitions available as CTEs with those names.
"""

import re
from functools import cache
from pathlib import Path

from landfall.functions.states import STATE_NAMES_SQL

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_definitions() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {"state_names": STATE_NAMES_SQL} | {
        f.stem: f.read_text(encoding="utf-8") for f in files
    }


def has_definition(name: str) -> bool:
    """Return whether a reference SQL definition exists for ``name``."""
    return name in _load_sql_definitions()


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    if name in sql_by_name:
        return
    sql = _load_sql_definitions()[name]
    for dependencies in _USES_PATTERN.findall(sql):
        for dependency in dependencies.split(", "):
            _collect_dependencies(dependency, sql_by_name)
    sql_by_name[name] = sql


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the input tables, which must be registered by name."""
    sql_by_name: dict[str, str] = {}
    _collect_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
