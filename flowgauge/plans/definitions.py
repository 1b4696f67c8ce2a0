"""Reference queries in DuckDB SQL for validating plan results.

The queries in ``sql/`` are written for clarity rather than scale, and share no logic with the
Spark jobs. A ``-- uses: a, b`` directive includes other queries as CTEs of the same name.
"""

from __future__ import annotations

import re
from importlib import resources

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Load the named query with its dependencies inlined as CTEs.

    The query expects views named after the site's tables.
    """
    sql = (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    uses_match = _USES_DIRECTIVE_PATTERN.search(sql)
    if uses_match is None:
        return sql
    ctes = (
        f"{dep} AS MATERIALIZED (\n{load_sql_definition(dep)})"
        for dep in uses_match[1].split(", ")
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n"
