"""Prices over time: split adjustment, falls, a market index and a trading rule.

All of them first reduce the bars to one price per ticker and day.  That step
drops repeats and revisions before the shuffle by ticker, so a window over one
ticker holds at most one row per calendar day, however often its bars repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import finite_or_null

PRICES = ("open", "high", "low", "close")
# A price change spans at most so many days; after a longer pause there is none.
MAX_PAUSE_DAYS = 7
INDEX_START = 100.0
# Averages closer than this share of their size count as equal.
EQUAL_SHARE = 1e-9


def last_received(bars: DataFrame) -> DataFrame:
    """The bars of each ticker and day that came last: the greatest ``received_at``,
    then the greatest ``feed_file``.  Several can be left."""
    newest = Window.partitionBy("ticker", "trade_date").orderBy(F.desc("received_at"), F.desc("feed_file"))
    return bars.withColumn("_place", F.rank().over(newest)).where("_place = 1").drop("_place")


def rebuild_adjusted_prices(bars: DataFrame) -> DataFrame:
    """Split-adjusted prices and volume of every ticker and day, from unadjusted bars.

    A day's ``split_factor`` is the product of all later split ratios of its
    ticker; prices are divided by it and volume is multiplied.  A ratio that is
    missing, not finite or not positive counts as 1, and a value that is null or
    not finite stays null.  Of several bars received last, each column takes its
    greatest finite value.  The delivered adjusted columns are not read.
    """
    columns = (*PRICES, "volume", "split_ratio")
    days = (
        last_received(bars.select("ticker", "trade_date", *columns, "received_at", "feed_file"))
        .groupBy("ticker", "trade_date")
        .agg(*(F.max(finite_or_null(c)).alias(c) for c in columns))
    )
    later = Window.partitionBy("ticker").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    ratio = F.when(F.col("split_ratio") > 0, F.col("split_ratio")).otherwise(F.lit(1.0))
    factor = F.col("split_factor")
    return days.withColumn("split_factor", F.coalesce(F.product(ratio).over(later), F.lit(1.0))).select(
        "ticker",
        "trade_date",
        "split_factor",
        *((F.col(c) / factor).alias(f"adj_{c}") for c in PRICES),
        (F.col("volume") * factor).alias("adj_volume"),
    )


def day_prices(bars: DataFrame) -> DataFrame:
    """``ticker, trade_date, price``: the adjusted close of the bar received last.

    Of equal bars the greatest finite close counts.  Days without a finite,
    positive one are left out.
    """
    newest = F.max(F.struct("received_at", "feed_file", finite_or_null("adj_close").alias("price")))
    days = bars.groupBy("ticker", "trade_date").agg(newest.alias("last"))
    return days.select("ticker", "trade_date", F.col("last.price").alias("price")).where("price > 0")


def _by_day() -> Window:
    return Window.partitionBy("ticker").orderBy("trade_date")


def largest_price_fall(bars: DataFrame) -> DataFrame:
    """Per ticker, the deepest fall from an earlier peak, with both dates and prices.

    Of equal falls the earliest counts, and of equal peaks the first day.  A
    ticker that never falls has a fall of 0 on its first day.
    """
    # Among the highest prices so far, the earliest has the greatest distance.
    peak = F.max(F.struct("price", (-F.unix_date("trade_date")).alias("earliness"))).over(_by_day())
    falls = day_prices(bars).withColumn("peak", peak).withColumn("fall", 1 - F.col("price") / F.col("peak.price"))
    deepest = F.max(
        F.struct("fall", (-F.unix_date("trade_date")).alias("earliness"), "trade_date", "price", "peak")
    ).alias("at")
    return (
        falls.groupBy("ticker")
        .agg(deepest)
        .select(
            "ticker",
            F.date_from_unix_date(-F.col("at.peak.earliness")).alias("peak_date"),
            F.col("at.peak.price").alias("peak"),
            F.col("at.trade_date").alias("trough_date"),
            F.col("at.price").alias("trough"),
            F.col("at.fall").alias("fall"),
        )
    )


def market_index(bars: DataFrame) -> DataFrame:
    """An equally weighted index: per day the mean price change, and the level it leads to.

    A ticker's change is its price divided by the one before, if that is at most
    :data:`MAX_PAUSE_DAYS` older.  Only the days' means meet in one task, one
    row for each date.
    """
    before, when = (F.lag(c).over(_by_day()) for c in ("price", "trade_date"))
    changes = day_prices(bars).select(
        "trade_date",
        F.when(F.date_diff("trade_date", when) <= MAX_PAUSE_DAYS, F.col("price") / before).alias("change"),
    )
    days = (
        changes.where("change is not null")
        .groupBy("trade_date")
        .agg(F.count("*").alias("tickers"), F.avg("change").alias("change"))
    )
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("level", INDEX_START * F.product("change").over(so_far))


def check_spans(fast: int, slow: int) -> None:
    """Refuse anything but whole numbers with ``1 <= fast < slow``."""
    whole = all(isinstance(n, int) and not isinstance(n, bool) for n in (fast, slow))
    if not whole or not 1 <= fast < slow:
        raise ValueError(f"fast and slow must be whole numbers with 1 <= fast < slow, got {fast!r} and {slow!r}")


def moving_average_backtest(bars: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """Growth from holding a ticker only while its short-term average is the higher one.

    From its ``slow``-th price on, each day with a next price is a step.  It is
    held when the mean of the last ``fast`` prices exceeds that of the last
    ``slow``; equal means leave it out.  ``keep_growth`` is the growth over all
    steps.  Tickers without a step give no row.
    """
    check_spans(fast, slow)

    def mean(days: int) -> Column:
        return F.avg("price").over(_by_day().rowsBetween(1 - days, Window.currentRow))

    steps = (
        day_prices(bars)
        .select(
            "ticker",
            F.row_number().over(_by_day()).alias("day"),
            mean(fast).alias("fast"),
            mean(slow).alias("slow"),
            (F.lead("price").over(_by_day()) / F.col("price")).alias("growth"),
        )
        .where((F.col("day") >= slow) & F.col("growth").isNotNull())
    )
    held = F.col("fast") - F.col("slow") > EQUAL_SHARE * F.col("slow")
    return steps.groupBy("ticker").agg(
        F.count("*").alias("steps"),
        F.count_if(held).alias("held_steps"),
        F.coalesce(F.product(F.when(held, F.col("growth"))), F.lit(1.0)).alias("strategy_growth"),
        F.product("growth").alias("keep_growth"),
    )


def ticker_trading_gaps(bars: DataFrame) -> DataFrame:
    """Per ticker, each run of weekdays without a bar between its first and last one.

    Weekdays are numbered without gaps, so a run is the difference between two
    neighbouring numbers, and no calendar is built.  Bars on weekends are ignored.
    """
    # Days since Monday, 29 December 1969.
    day = F.unix_date("trade_date") + 3
    number = F.floor(day / 7) * 5 + F.pmod(day, F.lit(7))
    traded = bars.where(F.weekday("trade_date") < 5).select("ticker", number.cast("int").alias("number")).distinct()

    def date_of(n: Column) -> Column:
        return F.date_from_unix_date((F.floor(n / 5) * 7 + F.pmod(n, F.lit(5)) - 3).cast("int"))

    before = F.lag("number").over(Window.partitionBy("ticker").orderBy("number"))
    return (
        traded.withColumn("before", before)
        .where("number - before > 1")
        .select(
            "ticker",
            date_of(F.col("before") + 1).alias("first_day"),
            date_of(F.col("number") - 1).alias("last_day"),
            (F.col("number") - F.col("before") - 1).cast("long").alias("days"),
        )
    )
