"""Small hand-made inputs.  The prices, lines and text below are made up for the tests."""

import datetime as dt

from pricemill.schema import DAILY_BARS_SCHEMA

# ticker, date, high, low, close
EDGE_BARS = [
    ("KA", "2019-12-31", 50, 40, 45),
    ("KA", "2020-01-01", 4, 1, 2),
    ("KA", "2020-03-02", 5, 2, 3),
    ("KA", "2020-03-03", 6, 3, 4),
    ("KA", "2020-06-30", 12, 10, 11),
    ("KA", "2020-07-01", 21, 19, 20),
    ("KB", "2020-02-03", 45, 30, 40),
    ("KB", "2021-01-04", 15, 10, 12),
    ("KC", "2021-01-04", 25, 20, 22),
    ("NEG", "2020-04-20", -2, -8, -5),
    ("FLAT", "2022-01-03", 7, 7, 7),
    ("INV", "2023-01-03", 3, 9, 5),
    ("K D", "2024-01-02", 8, 6, 7),
]

RECEIVED = dt.datetime(2025, 1, 2, 3, 4, 5)


def bar_row(ticker, date, high, low, close, open_=1.0, volume=100.0, feed="feed-1", received=RECEIVED, **over):
    row = {
        "ticker": ticker, "trade_date": dt.date.fromisoformat(date) if isinstance(date, str) else date,
        "open": open_, "high": None if high is None else float(high), "low": None if low is None else float(low),
        "close": None if close is None else float(close), "volume": volume, "ex_dividend": 0.0,
        "split_ratio": 1.0, "adj_open": open_, "adj_high": None if high is None else float(high),
        "adj_low": None if low is None else float(low), "adj_close": None if close is None else float(close),
        "adj_volume": volume, "feed_file": feed, "received_at": received,
    }
    row.update(over)
    return tuple(row[f.name] for f in DAILY_BARS_SCHEMA.fields)


def bars_df(spark, rows):
    return spark.createDataFrame(rows, DAILY_BARS_SCHEMA)


def edge_bars(spark):
    return bars_df(spark, [bar_row(*r) for r in EDGE_BARS])


# Raw price lines with the first reason each cannot be used (None when usable).
MALFORMED = [
    ("KA,2020-01-02,1,4,2,3", None),
    ("KA,2020-01-02,zz,4,2,3", None),
    ("KA,2020-01-02,1,4", "too_few_fields"),
    ("ticker,date,open,high,low,close", "bad_date"),
    ("KA,2020-02-30,1,4,2,3", "bad_date"),
    ("KA,2020-01-02,1,4,,3", "bad_price"),
    ("KA,2020-01-02,1,NaN,2,3", "bad_price"),
    ("", "too_few_fields"),
    ("\r", "too_few_fields"),
    ("KA,2020-01-02,1,4,2,3\r", None),
    ("KA,01/02/2020,1,4,2,3", "bad_date"),
    ("KA,2020-01-02,1,Infinity,2,3", "bad_price"),
    ("KA,2020-01-02,1,4,2,N/A", "bad_price"),
    (" ka,2020-01-02,1, 4 ,2,3,x,y,z,1,2,3,4,5,6,7", None),
    ('"KA",2020-01-02,1,1.2E+01,2,-3', None),
]

STOP = ["the", "and", "we'll"]
TEXT = [
    "The Bond,bond. (BOND) and [yield]{yield}",
    "\"We'll\" sell well! -- re-rate Élan élan 42",
]
COUNTS_CASE_SENSITIVE = {
    "Bond": 1, "bond": 1, "BOND": 1, "yield": 2, "sell": 1, "well": 1, "rerate": 1,
    "Élan": 1, "élan": 1, "42": 1,
}
COUNTS_FOLDED = {"bond": 3, "yield": 2, "sell": 1, "well": 1, "rerate": 1, "élan": 2, "42": 1}
