"""Independent DuckDB SQL implementations of the named queries, used as references in tests.

Each ``NAME.sql`` may use the five input tables and the relations defined in ``_shared.sql``.
"""

from __future__ import annotations

from importlib.resources import files


def statements() -> dict[str, str]:
    """Return a mapping of query name to complete SQL statement."""
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
    shared_sql = sql_by_name.pop("_shared")
    return {
        name: f"{shared_sql}SELECT * FROM (\n{sql})"
        for name, sql in sorted(sql_by_name.items())
    }
