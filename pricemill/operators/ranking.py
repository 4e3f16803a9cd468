"""Per-period winners and rankings.

Rankings use ``row_number()`` over a window filtered to ``<= k``; Spark plans
this with a partial ``WindowGroupLimit`` before the shuffle, so each map task
sends at most ``k`` rows per period instead of every candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import is_finite
from .aggregates import agg_yearly_range, price_range


def check_k(k) -> int:
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer >= 1, got {k!r}")
    return k


def top_k_per(ranges: DataFrame, period: str, k: int, extra_order: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` widest ranges per ``period``, ranked 1..k; ties to the smaller ticker."""
    check_k(k)
    order = [F.col("difference").desc(), F.col("ticker").asc(), *[F.col(c).asc() for c in extra_order]]
    w = Window.partitionBy(period).orderBy(*order)
    return ranges.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top1_per_year(ranges: DataFrame, extra_order: tuple[str, ...] = ()) -> DataFrame:
    """Each year's widest range with its ticker, low and high.

    A year whose ranges are all zero still has a winner, the smallest ticker.
    ``extra_order`` picks among several ranges of the same ticker.
    """
    return top_k_per(ranges, "year", 1, extra_order).select("year", "ticker", "low", "high", "difference")


def yearly_top_fluctuation(bars: DataFrame) -> DataFrame:
    """Per calendar year, the ticker with the widest whole-year range of unadjusted prices."""
    return top1_per_year(agg_yearly_range(bars))


def yearly_top_fluctuation_adjusted(bars: DataFrame) -> DataFrame:
    """As :func:`yearly_top_fluctuation` on split-adjusted highs and lows."""
    return top1_per_year(agg_yearly_range(bars, high="adj_high", low="adj_low"))


def yearly_top_k_fluctuation(bars: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` tickers with the widest yearly range, ranked."""
    return top_k_per(agg_yearly_range(bars), "year", k).select(
        "year", F.col("rank").cast("int").alias("rank"), "ticker", "low", "high", "difference"
    )


def monthly_top_fluctuation(bars: DataFrame) -> DataFrame:
    """Per calendar month (its first day), the ticker with the widest monthly range."""
    ranges = price_range(bars, ["ticker", F.trunc("trade_date", "month").alias("month")])
    return top_k_per(ranges, "month", 1).select("month", "ticker", "low", "high", "difference")


def yearly_widest_day(bars: DataFrame) -> DataFrame:
    """Per year, the single bar with the widest ``|high - low|``.

    Ties go to the smaller ticker, then the earlier date; repeated rows are
    identical, so any of them is the same answer.
    """
    days = (
        bars.where(is_finite("high") & is_finite("low"))
        .select(
            F.year("trade_date").cast("int").alias("year"),
            "ticker", "trade_date",
            F.least("high", "low").alias("low"),
            F.greatest("high", "low").alias("high"),
        )
        .withColumn("difference", F.col("high") - F.col("low"))
    )
    return top_k_per(days, "year", 1, extra_order=("trade_date",)).select(
        "year", "ticker", "trade_date", "low", "high", "difference"
    )


def yearly_winner_streaks(winners: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar years won by the same ticker.

    Gaps-and-islands over the winner table, which has one row per year: a new
    run starts where the previous year is missing or had another winner.  The
    window spans every year, a count bounded by the calendar, not by the data.
    """
    w = Window.orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_ticker = F.lag("ticker").over(w)
    starts = winners.select("year", "ticker").withColumn(
        "new_run",
        F.when(
            prev_year.isNull() | (prev_year != F.col("year") - 1) | (prev_ticker != F.col("ticker")), 1
        ).otherwise(0),
    )
    runs = starts.withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.groupBy("run", "ticker")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
        .select(
            "ticker", "first_year", "last_year",
            (F.col("last_year") - F.col("first_year") + 1).cast("int").alias("years"),
        )
    )


def sort_by_key(df: DataFrame, key: str = "ticker") -> DataFrame:
    """Rows in ascending binary order of ``key``: a range-partitioned total sort."""
    return df.orderBy(F.col(key).asc())
