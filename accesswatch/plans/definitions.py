"""Reference implementations of the plans in plain DuckDB SQL, used by the tests to verify results.

The files in ``sql/`` favour clarity over performance. Each contains one query over the input tables, and may
start with a ``-- uses: a, b`` line to reference the results of other files by name.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definitions() -> list[str]:
    """List the names of all SQL definitions, including both plans and their shared intermediate queries."""
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())


def load_definition(name: str) -> str:
    """Load the named SQL definition as a self-contained query."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(query: str) -> str:
    """Prepend a query's dependencies as common table expressions (CTEs)."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})" for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(query: str) -> list[str]:
    """Return the names of a query's direct and transitive dependencies in topological order."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_read_sql(name)), name)
        )
    )
