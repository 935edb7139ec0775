"""Reference SQL: plain DuckDB statements that define the expected result of each query.

Tests compare each query with its reference SQL, stored in the ``sql`` folder of its package.
A ``-- uses: a, b`` directive makes the reference queries ``a`` and ``b`` available as CTEs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_reference_sql(name: str) -> str:
    """Build a reference query as one statement over the source tables, with dependencies as CTEs."""
    dependencies: dict[str, str] = {}
    statement = _read_sql_with_dependencies(name, dependencies)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _read_sql_with_dependencies(name: str, dependencies: dict[str, str]) -> str:
    """Return a reference query's SQL and populate ``dependencies`` in topological order."""
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"there is no SQL twin named {name}")
    sql = path.read_text(encoding="utf-8")
    for directive in _USES_PATTERN.findall(sql):
        for dependency in directive.split(", "):
            if dependency not in dependencies:
                dependencies[dependency] = _read_sql_with_dependencies(
                    dependency, dependencies
                )
    return sql
