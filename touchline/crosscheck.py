"""Independent DuckDB SQL implementations of the queries, for validating results on small data.

The SQL for a package's query `name` lives in that package's `sql/name.sql`. Files can reference
each other in two ways. A `-- with: package/name` line includes that file as a CTE called `name`,
and `{{package/name}}` inlines it as a subquery that can use names from the enclosing scope.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_ROOT = Path(__file__).parent
_DEPENDENCY = re.compile(r"^-- with: (\w+)/(\w+)$", re.MULTILINE)
_SUBQUERY = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def duckdb_sql(query: Callable) -> str | None:
    """Return the DuckDB statement equivalent to `query`, or None if it has no SQL file."""
    package = Path(inspect.getfile(query)).parent.name
    has_sql = _sql_path(package, query.__name__).exists()
    return _build_statement(package, query.__name__) if has_sql else None


def _sql_path(package: str, name: str) -> Path:
    return _ROOT / package / "sql" / f"{name}.sql"


def _build_statement(package: str, name: str) -> str:
    ctes = _resolve_dependencies(package, name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _resolve_dependencies(package: str, name: str) -> dict[str, str]:
    """Map CTE names to SQL for a file and its transitive dependencies, dependencies first."""
    sql = _sql_path(package, name).read_text(encoding="utf-8")
    ctes = {}
    for dependency in _DEPENDENCY.findall(sql):
        ctes |= _resolve_dependencies(*dependency)
    ctes[name] = _SUBQUERY.sub(
        lambda match: f"({_build_statement(*match.groups())})", sql
    )
    return ctes
