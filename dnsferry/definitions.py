"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its `sql` directory. They are written for clarity rather than speed, and the tests
validate the Spark jobs against them. A `${name}` placeholder expands to the contents of `name.sql`, in parentheses.
"""

from __future__ import annotations

import re
from pathlib import Path


def get_sql_definition(name: str) -> str:
    """Return the SQL definition `name` with all placeholders expanded."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise KeyError(
            f"expected one SQL definition named {name!r}, found {len(paths)}"
        )
    return expand_definitions(paths[0].read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Recursively replace each `${name}` placeholder in `sql` with its definition."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{get_sql_definition(match[1])})", sql
    )
