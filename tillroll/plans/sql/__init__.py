"""Reference SQL for DuckDB, one file per query, used by the tests to check the Spark results."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def reference_sql(name: str) -> str | None:
    """The DuckDB SQL stating what query ``name`` returns, or None when there is none."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
