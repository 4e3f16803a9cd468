"""SQL statements that state what a query returns, for checking results.

Each ``NAME.sql`` file sits beside the module that computes query ``NAME`` and
reads the stored tables as views of the same names (``daily_bars``,
``price_lines``, ``corpus_lines``, ``stop_words``, ``job_requests``), with the
query's default parameters.  The SQL is plain enough for DuckDB to run, which
gives an engine-independent check of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(PACKAGE_DIR.rglob("*.sql"))}


def all_sql() -> dict[str, str]:
    """Query name to its SQL text."""
    return {name: path.read_text() for name, path in sql_files().items()}


def query_sql(name: str) -> str:
    return sql_files()[name].read_text()
