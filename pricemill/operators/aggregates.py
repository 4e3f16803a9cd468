"""Grouped aggregates over daily bars.

Every aggregate here is algebraic (count, sum, min, max, avg), so Spark plans
a partial aggregate before the shuffle and a final one after it: a ticker that
holds a large share of all rows is reduced to one row per map task before it
crosses the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import finite_or_null, is_finite
from ..schema import AGG_FIELDS, AGG_OPS
from .bars import between_dates, check_field, latest_bars

_AGG = {"avg": F.avg, "min": F.min, "max": F.max}


def check_op(op: str) -> str:
    """Exactly ``avg``, ``min`` or ``max``; anything else is refused."""
    if op not in AGG_OPS:
        raise ValueError(f"op must be one of {', '.join(AGG_OPS)}; got {op!r}")
    return op


def agg_by_ticker(values: DataFrame, op: str) -> DataFrame:
    """``op`` of the finite ``value`` per ticker; tickers with none give no row."""
    check_op(op)
    return (
        values.where(is_finite("value"))
        .groupBy("ticker")
        .agg(_AGG[op]("value").alias("value"))
    )


def agg_avg_by_ticker(bars: DataFrame, field: str = "close") -> DataFrame:
    """True mean of the finite ``field`` per ticker (sum over count)."""
    return agg_by_ticker(bars.select("ticker", F.col(check_field(field)).alias("value")), "avg")


def agg_min_by_ticker(bars: DataFrame, field: str = "low") -> DataFrame:
    """Smallest finite ``field`` per ticker, zero and negative values included."""
    return agg_by_ticker(bars.select("ticker", F.col(check_field(field)).alias("value")), "min")


def agg_max_by_ticker(bars: DataFrame, field: str = "high") -> DataFrame:
    """Largest finite ``field`` per ticker, also when all values are negative."""
    return agg_by_ticker(bars.select("ticker", F.col(check_field(field)).alias("value")), "max")


def interval_aggregate(
    bars: DataFrame, start: dt.date | str, end: dt.date | str, op: str, field: str
) -> DataFrame:
    """Per ticker, ``op`` of ``field`` over bars dated ``start``..``end`` inclusive.

    Arguments are checked before any Spark work.  The date bounds become
    literals pushed into the scan, only two columns are read besides the
    date, and the aggregate is computed partially before the shuffle.
    """
    check_op(op)
    check_field(field)
    return agg_by_ticker(between_dates(bars, start, end).select("ticker", F.col(field).alias("value")), op)


def interval_aggregate_all_combos(bars: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """All nine ``op`` x ``field`` interval aggregates in one scan and one shuffle."""
    aggs = [
        _AGG[op](finite_or_null(field)).alias(f"{op}_{field}")
        for op in AGG_OPS for field in AGG_FIELDS
    ]
    wide = between_dates(bars, start, end).groupBy("ticker").agg(*aggs)
    stack = ", ".join(f"'{op}', '{field}', {op}_{field}" for op in AGG_OPS for field in AGG_FIELDS)
    return (
        wide.selectExpr("ticker", f"stack({len(AGG_OPS) * len(AGG_FIELDS)}, {stack}) AS (op, field, value)")
        .where(F.col("value").isNotNull())
        .select("op", "field", "ticker", "value")
    )


def interval_stats_by_ticker(bars: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Count, mean, minimum and maximum of the finite close per ticker in an interval."""
    return (
        between_dates(bars, start, end).where(is_finite("close"))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n"),
            F.avg("close").alias("avg_close"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
    )


def pooled_low(high: str = "high", low: str = "low") -> Column:
    """Smaller of the finite high and low of a row (nulls and NaN skipped)."""
    return F.least(finite_or_null(high), finite_or_null(low))


def pooled_high(high: str = "high", low: str = "low") -> Column:
    return F.greatest(finite_or_null(high), finite_or_null(low))


def price_range(bars: DataFrame, keys: list[Column | str], high: str = "high", low: str = "low") -> DataFrame:
    """Per ``keys``: lowest and highest of the pooled finite highs and lows.

    A row with ``low > high`` still contributes both values.  Keys with no
    finite value are dropped before the shuffle.
    """
    return (
        bars.where(is_finite(high) | is_finite(low))
        .groupBy(*keys)
        .agg(F.min(pooled_low(high, low)).alias("low"), F.max(pooled_high(high, low)).alias("high"))
        .withColumn("difference", F.col("high") - F.col("low"))
    )


def agg_yearly_range(bars: DataFrame, high: str = "high", low: str = "low") -> DataFrame:
    """Per ticker and calendar year, the whole year's low, high and difference."""
    year = F.year("trade_date").cast("int").alias("year")
    return price_range(bars, ["ticker", year], high, low).select("ticker", "year", "low", "high", "difference")


def ticker_lifetime_range(bars: DataFrame) -> DataFrame:
    """First and last trading day and the pooled low and high of every ticker."""
    return bars.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.min(pooled_low()).alias("low"),
        F.max(pooled_high()).alias("high"),
    )


def yearly_range_with_days(bars: DataFrame) -> DataFrame:
    """Yearly range per ticker with the earliest dates its low and high were reached.

    The row minimum ``least(high, low)`` equals the yearly low exactly when the
    row's high or low does, so the earliest such date is the minimum of the
    pair (row minimum, date); likewise for the high with the date negated.
    """
    year = F.year("trade_date").cast("int").alias("year")
    rlo, rhi = pooled_low(), pooled_high()
    days = F.datediff("trade_date", F.lit(dt.date(1970, 1, 1)))
    return (
        bars.where(is_finite("high") | is_finite("low"))
        .groupBy("ticker", year)
        .agg(
            F.min(F.struct(rlo.alias("v"), F.col("trade_date").alias("d"))).alias("lo"),
            F.max(F.struct(rhi.alias("v"), (-days).alias("d"))).alias("hi"),
        )
        .select(
            "ticker", "year",
            F.col("lo.v").alias("low"), F.col("lo.d").alias("low_date"),
            F.col("hi.v").alias("high"),
            F.date_add(F.lit(dt.date(1970, 1, 1)), -F.col("hi.d")).alias("high_date"),
            (F.col("hi.v") - F.col("lo.v")).alias("difference"),
        )
    )


def monthly_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and calendar month from the current daily bars.

    ``open`` is the open of the earliest-dated bar with a finite open, ``close``
    the close of the latest-dated bar with a finite close; ``high``/``low`` are
    the extremes of finite values, ``volume`` the sum of finite volumes and
    ``days`` the number of bars.  After :func:`latest_bars` each day appears
    once per ticker, so the earliest and latest bars are unique.
    """
    needed = bars.select(
        "ticker", "trade_date", "open", "high", "low", "close", "volume", "feed_file", "received_at"
    )
    current = latest_bars(needed)
    fopen, fclose = finite_or_null("open"), finite_or_null("close")
    return (
        current.groupBy("ticker", F.trunc("trade_date", "month").alias("month"))
        .agg(
            F.min_by(fopen, F.when(fopen.isNotNull(), F.col("trade_date"))).alias("open"),
            F.max(finite_or_null("high")).alias("high"),
            F.min(finite_or_null("low")).alias("low"),
            F.max_by(fclose, F.when(fclose.isNotNull(), F.col("trade_date"))).alias("close"),
            F.sum(finite_or_null("volume")).alias("volume"),
            F.count("*").alias("days"),
        )
        .select("ticker", "month", "open", "high", "low", "close", "volume", "days")
    )
