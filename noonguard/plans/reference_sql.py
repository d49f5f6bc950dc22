"""DuckDB statements of what some queries return, kept beside the jobs as their own check.

Each ``<query>.sql`` file in this folder is one statement over the archive tables registered
as views under their table names. ``reference_sql()`` returns them by query name.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
