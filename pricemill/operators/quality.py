"""Data-quality reports over daily bars and landed price files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import is_finite
from ..functions.records import with_reason
from ..schema import (
    DAILY_BARS_COLUMNS,
    PRICE_HEADER,
    REASON_BAD_DATE,
    REASON_BAD_PRICE,
    REASON_TOO_FEW_FIELDS,
)

_OHLC = ("open", "high", "low", "close")


def bar_quality_summary(bars: DataFrame) -> DataFrame:
    """Per feed file, the number of bars showing each kind of defect.

    Exact repeats are found by first aggregating on every column (partially,
    map-side), so ``repeats`` = rows - distinct rows needs no second scan.
    """
    copies = bars.select(*DAILY_BARS_COLUMNS).groupBy(*DAILY_BARS_COLUMNS).agg(F.count("*").alias("n"))
    null_price = F.greatest(*[F.col(c).isNull() for c in _OHLC])
    nan_price = F.greatest(*[F.coalesce(F.isnan(c), F.lit(False)) for c in _OHLC])
    nonpositive = F.greatest(*[F.coalesce(is_finite(c) & (F.col(c) <= 0), F.lit(False)) for c in ("high", "low", "close")])
    inverted = F.coalesce(is_finite("high") & is_finite("low") & (F.col("low") > F.col("high")), F.lit(False))
    weekend = F.dayofweek("trade_date").isin(1, 7)

    def weighted(flag):
        return F.sum(F.when(flag, F.col("n")).otherwise(F.lit(0))).cast("long")

    return copies.groupBy("feed_file").agg(
        F.sum("n").cast("long").alias("rows"),
        weighted(null_price).alias("null_price"),
        weighted(nan_price).alias("nan_price"),
        weighted(nonpositive).alias("nonpositive"),
        weighted(inverted).alias("inverted"),
        weighted(weekend).alias("weekend"),
        (F.sum("n") - F.count("*")).cast("long").alias("repeats"),
    )


def duplicate_bar_keys(bars: DataFrame) -> DataFrame:
    """Ticker and trading-day pairs with two or more rows, and whether copies differ.

    ``versions`` counts distinct price tuples with null equal to null and NaN
    equal to NaN (a struct is never null, and grouping normalises NaN).

    Equal copies are first added up, so that a key repeated very often is small
    by the time its rows meet.  The distinct counts, which copy each row for
    each of them, then see only the keys that occur more than once.
    """
    copies = bars.groupBy("ticker", "trade_date", *_OHLC, "feed_file").agg(F.count("*").alias("n"))
    per_key = F.sum("n").over(Window.partitionBy("ticker", "trade_date"))
    return (
        copies.withColumn("copies", per_key)
        .where(F.col("copies") >= 2)
        .groupBy("ticker", "trade_date", "copies")
        .agg(
            F.count_distinct(F.struct(*_OHLC)).alias("versions"),
            F.count_distinct("feed_file").alias("feeds"),
        )
    )


def ticker_year_coverage(bars: DataFrame) -> DataFrame:
    """Per ticker and year: bars, distinct trading days, first and last date."""
    return bars.groupBy("ticker", F.year("trade_date").cast("int").alias("year")).agg(
        F.count("*").alias("bars"),
        F.count_distinct("trade_date").alias("days"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def split_events(bars: DataFrame) -> DataFrame:
    """Split days per ticker with their ratio (finite and not 1.0), and row counts."""
    return (
        bars.where(is_finite("split_ratio") & (F.col("split_ratio") != 1.0))
        .groupBy("ticker", "trade_date", "split_ratio")
        .agg(F.count("*").alias("bars"))
    )


def ticker_spelling_variants(bars: DataFrame) -> DataFrame:
    """Stored ticker spellings whose trimmed upper-case form has other spellings.

    Rows are first counted per stored ticker (a partial aggregate, so a hot
    ticker costs nothing extra); only that small table is grouped by the
    canonical form.
    """
    per_ticker = bars.groupBy("ticker").agg(F.count("*").alias("rows"))
    canonical = F.upper(F.regexp_replace("ticker", r"^\s+|\s+$", ""))
    w = Window.partitionBy("canonical")
    return (
        per_ticker.withColumn("canonical", canonical)
        .withColumn("spellings", F.count("*").over(w))
        .where(F.col("spellings") >= 2)
        .select("canonical", "ticker", "rows")
    )


def flag_malformed_prices(lines: DataFrame) -> DataFrame:
    """Every raw line with the first reason it cannot be used, or null."""
    return with_reason(lines.select("file_path", "line_no", "line"))


def price_file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: line counts by outcome, whether it opens with the header,
    and its arrival time.  ``valid`` plus the three reason counts equals ``lines``."""
    flagged = with_reason(lines.select("file_path", "line_no", "line", "received_at"))

    def count_reason(reason):
        return F.count(F.when(F.col("reason") == reason, 1))

    return flagged.groupBy("file_path").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        count_reason(REASON_TOO_FEW_FIELDS).alias("too_few_fields"),
        count_reason(REASON_BAD_DATE).alias("bad_date"),
        count_reason(REASON_BAD_PRICE).alias("bad_price"),
        F.coalesce(
            F.max(F.when(F.col("line_no") == 1, F.col("line") == F.lit(PRICE_HEADER))), F.lit(False)
        ).alias("header_first"),
        F.max("received_at").alias("received_at"),
    )
