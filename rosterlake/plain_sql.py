"""Reference implementations of each result, in plain DuckDB SQL over the raw tables.

The queries live in each package's `sql` directory. They favor clarity over performance, and the
tests compare the output of the Spark jobs against them. A `${name}` placeholder includes the file
of that name as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_statement(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the named reference query with all includes expanded."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{statement(match[1])})", sql)
