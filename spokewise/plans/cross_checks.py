"""DuckDB reference queries for cross-checking job results, stored in ``sql`` directories next to the jobs.

The queries read views named after the datasets and expect the UTC time zone. Within a query,
``${name}`` expands to the contents of ``name.sql`` in parentheses, and ``${name(column)}`` also
replaces ``$1`` with the column.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parents[1]
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:\(([^{}]+)\))?\}")


def list_cross_checks() -> list[str]:
    """Return the sorted names of all cross-check queries."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("**/sql/*.sql"))


def load_cross_check_sql(name: str) -> str:
    """Load ``name.sql`` with its includes expanded."""
    (path,) = _PACKAGE_DIR.glob(f"**/sql/{name}.sql")
    return expand_sql(path.read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Recursively expand the ``${...}`` includes in a SQL string."""
    return _INCLUDE_PATTERN.sub(
        lambda match: "(\n"
        + load_cross_check_sql(match[1]).replace("$1", f"({match[2]})")
        + ")",
        sql,
    )
