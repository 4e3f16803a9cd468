"""Compare a Spark result with the same query run by DuckDB over the tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("daily_bars", "price_lines", "corpus_lines", "stop_words", "job_requests")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}") if digits else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def as_multiset(rows, digits=None) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare_rows(spark_rows, duck_rows, digits: int = 12):
    """Return (exact_equal, equal_to_digits, diff_description)."""
    exact = as_multiset(spark_rows) == as_multiset(duck_rows)
    a, b = as_multiset(spark_rows, digits), as_multiset(duck_rows, digits)
    close = a == b
    diff = ""
    if not close:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        diff = f"spark-only {only_a} duckdb-only {only_b} (sizes {sum(a.values())} vs {sum(b.values())})"
    return exact, close, diff


def rows_close(got, want, rel: float = 1e-10) -> bool:
    """Whether rows agree when their doubles may differ by a share of ``rel``.

    Rows are matched by their other columns, which must tell them apart.
    """
    def keyed(rows):
        split = {}
        for row in rows:
            row = [_norm(v, None) for v in row]
            key = tuple(v for v in row if not isinstance(v, float))
            assert key not in split, key
            split[key] = [v for v in row if isinstance(v, float)]
        return split

    a, b = keyed(got), keyed(want)
    return a.keys() == b.keys() and all(
        len(a[k]) == len(b[k]) and all(math.isclose(x, y, rel_tol=rel) for x, y in zip(a[k], b[k])) for k in a
    )
