"""Every query with reference SQL returns what DuckDB returns over the same tables."""

import pytest

from pricemill.plans import on_tables
from pricemill.reference_sql import all_sql

from .compare import compare_rows, duck_connection, rows_close
from .conftest import table_folder

SQL = all_sql()
# Sums and products of partial ones may differ from a single running one in the last bits.
CLOSE_ENOUGH = {"batch_interval_requests", "moving_average_backtest", "rebuild_adjusted_prices"}
# Products over thousands of days drift further apart than a rounding to 12 digits hides.
LONG_PRODUCTS = {"market_index"}
NAMES = sorted(n for n in SQL if hasattr(on_tables, n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name, folder):
    path = table_folder(folder)
    got = [tuple(r) for r in getattr(on_tables, name)(spark, path).collect()]
    want = duck_connection(path).execute(SQL[name]).fetchall()
    exact, close, diff = compare_rows(got, want)
    if name in LONG_PRODUCTS:
        assert rows_close(got, want), diff
    elif name in CLOSE_ENOUGH:
        assert close, diff
    else:
        assert exact, diff


def test_every_sql_file_names_a_query():
    assert set(SQL) <= {n for n in dir(on_tables) if not n.startswith("_")}


def test_sorted_output_is_in_binary_ticker_order(spark):
    rows = on_tables.sort_by_key(spark, table_folder("sf0.01")).collect()
    tickers = [r.ticker for r in rows]
    assert tickers == sorted(tickers, key=lambda t: t.encode("utf-8"))
