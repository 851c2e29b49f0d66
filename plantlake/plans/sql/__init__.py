"""DuckDB SQL reference implementations of the built-in queries, used for parity tests.

Each ``<query>.sql`` reads views named after the tables. Its ``-- uses:`` line lists the files in
``shared/`` to include as CTEs. DuckDB normalizes JSON numbers such as ``1.50`` and rejects
duplicate object keys, so these statements are only equivalent for payloads that contain neither.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def load_statement(query_name: str) -> str:
    """Return the full SQL statement for a query, including its shared CTEs."""
    ctes: dict[str, str] = {}

    def read_sql(file_name: str) -> str:
        sql = (_SQL_DIR / f"{file_name}.sql").read_text(encoding="utf-8")
        for dependencies in re.findall(r"(?m)^-- uses: (.+)$", sql):
            for name in dependencies.split(", "):
                ctes[name] = read_sql(f"shared/{name}")
        return sql

    body = read_sql(query_name)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH RECURSIVE {cte_sql}\nSELECT * FROM (\n{body})" if ctes else body


def load_statements() -> dict[str, str]:
    """Return all available SQL statements, keyed by query name."""
    sql_files = sorted(
        file.name for file in _SQL_DIR.iterdir() if file.name.endswith(".sql")
    )
    return {
        name: load_statement(name)
        for name in (file.removesuffix(".sql") for file in sql_files)
    }
