"""Reference SQL of the queries whose result SQL can state exactly.

Each ``operators/sql/<query>.sql`` file is an independent DuckDB statement of
what the query of that name returns, over the raw tables registered as views
under their own names. Tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
