"""Row-level operators on daily bars: projection, date filter, unpivot, year,
and the reductions to one current bar per ticker and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_bound
from ..schema import AGG_FIELDS, DAILY_BARS_COLUMNS


def check_field(field: str) -> str:
    """Exactly ``close``, ``low`` or ``high``; anything else is refused."""
    if field not in AGG_FIELDS:
        raise ValueError(f"field must be one of {', '.join(AGG_FIELDS)}; got {field!r}")
    return field


def project_price_field(bars: DataFrame, field: str) -> DataFrame:
    """``ticker`` and the chosen price as ``value`` for every bar, unchanged."""
    check_field(field)
    return bars.select("ticker", F.col(field).alias("value"))


def date_range_condition(start: dt.date | str, end: dt.date | str, col: str = "trade_date"):
    """``start <= col <= end`` with both bounds as date literals, so the
    comparison is pushed into the Parquet scan and prunes row groups."""
    lo, hi = parse_bound(start), parse_bound(end)
    c = F.col(col)
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def between_dates(bars: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows of ``bars`` dated ``start``..``end`` inclusive.

    When the table is stored month-partitioned (a ``trade_month`` column, see
    :mod:`pricemill.sinks.layout`), the same bounds are also stated on the
    partition column so Spark lists and reads only the months in range.
    """
    cond = date_range_condition(start, end)
    if "trade_month" in bars.columns:
        lo, hi = parse_bound(start), parse_bound(end)
        month = F.col("trade_month")
        cond = cond & (month >= F.lit(lo.replace(day=1))) & (month <= F.lit(hi.replace(day=1)))
    return bars.where(cond)


def filter_date_range(bars: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Bars dated from ``start`` to ``end``, both included; reversed gives none."""
    return between_dates(bars, start, end).select("ticker", "trade_date", "high", "low", "close")


def with_year(bars: DataFrame, date_col: str = "trade_date") -> DataFrame:
    return bars.withColumn("year", F.year(date_col).cast("int"))


def extract_year(bars: DataFrame) -> DataFrame:
    """``ticker, trade_date`` and the calendar ``year`` of the trade date."""
    return bars.select("ticker", "trade_date", F.year("trade_date").cast("int").alias("year"))


def unpivot_high_low(bars: DataFrame) -> DataFrame:
    """Two observations per bar, its high and its low, tagged with the year."""
    return (
        bars.select("ticker", F.year("trade_date").cast("int").alias("year"), "high", "low")
        .unpivot(["ticker", "year"], ["high", "low"], "side", "price")
    )


def latest_bars(bars: DataFrame, keys: tuple[str, ...] = ("ticker", "trade_date")) -> DataFrame:
    """One bar per ``keys``: the greatest ``received_at``, then greatest ``feed_file``.

    Planned as a ranking window with ``row_number() == 1``, which Spark runs
    with a partial group limit before the shuffle so repeated copies of a key
    are dropped map-side.  Remaining full ties keep the greatest row.
    """
    order = [F.col("received_at").desc(), F.col("feed_file").desc()] + [
        F.col(c).desc_nulls_last() for c in bars.columns if c not in (*keys, "received_at", "feed_file")
    ]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        bars.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def dedupe_daily_bars(bars: DataFrame) -> DataFrame:
    """Drop exact repeats over all columns (null equals null, NaN equals NaN)."""
    return bars.select(*DAILY_BARS_COLUMNS).distinct()
