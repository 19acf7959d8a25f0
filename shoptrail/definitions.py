"""Reference implementations of the queries in plain DuckDB SQL.

Each package has a ``sql`` directory with one statement per query, written for clarity rather than scale. The
tests validate the Spark jobs against them. Statements read the input tables by name, and may use the common
table expressions (CTEs) in ``models/sql``.
"""

import re
from dataclasses import dataclass
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "models" / "sql"


@dataclass(frozen=True)
class SqlDefinition:
    """A self-contained statement and the columns it can't reproduce, such as generated keys and audit timestamps."""

    sql: str
    omitted: tuple[str, ...]


def load_sql_definitions() -> dict[str, SqlDefinition]:
    """Load all available SQL definitions, keyed by query name."""
    shared_ctes = {
        path.stem: path.read_text() for path in sorted(_SHARED_SQL_DIR.glob("*.sql"))
    }
    paths = (
        path
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
        if path.parent != _SHARED_SQL_DIR
    )
    return {
        path.stem: _build_definition(path.read_text(), shared_ctes) for path in paths
    }


def _build_definition(statement: str, shared_ctes: dict[str, str]) -> SqlDefinition:
    omits_match = re.search(r"^-- Omits: (.+)$", statement, re.MULTILINE)
    cte_sql = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]})"
        for name in _resolve_dependencies(statement, shared_ctes)
    )
    sql = f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if cte_sql else statement
    return SqlDefinition(sql, tuple(omits_match[1].split(", ")) if omits_match else ())


def _resolve_dependencies(statement: str, shared_ctes: dict[str, str]) -> list[str]:
    """Return the names of the shared CTEs that a statement transitively depends on, in topological order."""
    names = []
    for name in shared_ctes:
        if re.search(rf"\b(?:FROM|JOIN) {name}\b", statement):
            names += [*_resolve_dependencies(shared_ctes[name], shared_ctes), name]
    return list(dict.fromkeys(names))
