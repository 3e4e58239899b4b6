"""Reference SQL for the analyses that plain SQL can state exactly.

Each ``sql/<analysis>.sql`` file is DuckDB SQL over views named after the input tables
(``trips``, ``stations``, ``bike_types``, ...). The test suite runs them and compares their rows
with the Spark analyses of the same name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Analysis name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
