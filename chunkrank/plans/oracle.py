"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement lives in ``sql/<query>.sql`` beside this module and reads the
input tables as views named after them.  Tests run the statement with DuckDB
and compare its rows with the Spark query's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """``{query name: SQL}`` for every statement shipped with the package."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
