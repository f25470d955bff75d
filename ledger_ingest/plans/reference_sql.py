"""Reference SQL for the reports, one file per report in ./sql.

Each file states in plain SQL (DuckDB dialect) what the report of the same name
returns over the tables registered as views under their names, with the run
clock fixed at 2025-01-01 00:00:00.  Tests run it and compare it with the Spark
result.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
