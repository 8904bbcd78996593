"""Load the DuckDB reference queries from the ``.sql`` files next to the jobs.

The queries favour clarity over scalability, and the tests validate the Spark jobs against them.
They exist only in the source tree, not in the installed package.
A file declares its dependencies in a ``-- uses:`` line and queries them as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the direct and transitive dependencies of ``sql`` in topological order."""
    dependencies = []
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            dependencies += [*_resolve_dependencies(_load_statements()[name]), name]
    return list(dict.fromkeys(dependencies))


def plain_sql(name: str, **overrides: str) -> str:
    """Return ``<name>.sql`` as one statement over the source tables, with dependencies as CTEs.

    ``overrides`` replaces source tables with queries, where ``{rows}`` is the original table.
    """
    sql = _load_statements()[name]
    sql = _wrap_with_ctes(
        {dep: _load_statements()[dep] for dep in _resolve_dependencies(sql)}, sql
    )
    sql = _wrap_with_ctes(
        {t: query.format(rows=f"stored_{t}") for t, query in overrides.items()}, sql
    )
    return _wrap_with_ctes(
        {f"stored_{table}": f"FROM {table}" for table in overrides}, sql
    )


def _wrap_with_ctes(ctes: dict[str, str], sql: str) -> str:
    if not ctes:
        return sql
    definitions = (f"{name} AS (\n{query})" for name, query in ctes.items())
    return "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{sql})"
