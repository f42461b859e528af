"""The analyses, one function per report, over DataFrames.

Beside the modules lie ``<query>.sql`` files: DuckDB SQL over the input
tables (registered as views under their table names) that states what the
query of the same name returns.  The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def query_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
