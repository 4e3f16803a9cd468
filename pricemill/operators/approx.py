"""Sketch-based and sampled answers: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.numbers import finite_or_null, is_finite
from .words import word_count, words_of

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_tickers_by_year(bars: DataFrame) -> DataFrame:
    """Estimated distinct tickers per calendar year (HyperLogLog++, merged map-side)."""
    return bars.groupBy(F.year("trade_date").cast("int").alias("year")).agg(
        F.approx_count_distinct("ticker", DISTINCT_RSD).alias("tickers")
    )


def approx_close_quantiles_by_ticker(bars: DataFrame) -> DataFrame:
    """Exact count and sketched quartiles of the finite closes of every ticker.

    ``percentile_approx`` returns values taken from the data, and its buffer
    is bounded by the accuracy, so a ticker with many rows stays cheap.
    """
    q = F.percentile_approx(finite_or_null("close"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        bars.where(is_finite("close"))
        .groupBy("ticker")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("ticker", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def approx_top_words(lines: DataFrame, stop_list: DataFrame, case_sensitive: bool, share: float = 0.001) -> DataFrame:
    """Words whose count is at least ``share`` of all word occurrences.

    Counts are exact partial aggregates, which meets any error bound; the
    total is a scalar subquery over the same aggregate, whose shuffle Spark
    reuses rather than recomputes.
    """
    if not (isinstance(share, (int, float)) and 0 < share <= 1):
        raise ValueError(f"share must be in (0, 1], got {share!r}")
    counts = word_count(lines, stop_list, case_sensitive)
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(share) * total)


def approx_distinct_words_by_file(lines: DataFrame, stop_list: DataFrame, case_sensitive: bool) -> DataFrame:
    """Estimated distinct words per file (HyperLogLog++ per file, merged map-side)."""
    return words_of(lines, stop_list, case_sensitive).groupBy("file_path").agg(
        F.approx_count_distinct("word", DISTINCT_RSD).alias("distinct_words")
    )


SAMPLE_COLUMNS = ["ticker", "trade_date", "close", "feed_file", "received_at"]
_UNIT = float(2**53)


def _row_draws(df: DataFrame, seed: int) -> DataFrame:
    """``df`` with ``_draw``, a uniform number in [0, 1) for each row.

    A stored row is named by its index and its file, from the first partition
    folder on, so a copied table gives the same draws.  Other rows are named by
    their values."""
    try:
        named = df.select(
            "*",
            F.regexp_extract(F.col("_metadata.file_path"), r"((?:[^/=]+=[^/]*/)*[^/]*)$", 1).alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
        names = ["_file", "_row"]
    except AnalysisException:
        named, names = df, df.columns
    draw = F.pmod(F.xxhash64(*names, F.lit(int(seed))), F.lit(2**53)) / F.lit(_UNIT)
    return named.withColumn("_draw", draw)


def sample_daily_bars(bars: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each bar kept independently with probability ``fraction``, reproducibly.

    On a Parquet table each stored row gets its own draw from a hash of its
    file, its row index in the file and ``seed``, so the sample depends only on
    the stored rows, not on how they are split into tasks; repeated rows are
    drawn separately.  In other inputs, repeated rows share one draw.
    """
    if isinstance(fraction, bool) or not isinstance(fraction, (int, float)) or not (0 < fraction <= 1):
        raise ValueError(f"fraction must be in (0, 1], got {fraction!r}")
    if fraction >= 1:
        return bars.select(*SAMPLE_COLUMNS)
    return _row_draws(bars, seed).where(F.col("_draw") < F.lit(float(fraction))).select(*SAMPLE_COLUMNS)


__all__ = [
    "approx_distinct_tickers_by_year",
    "approx_close_quantiles_by_ticker",
    "approx_top_words",
    "approx_distinct_words_by_file",
    "sample_daily_bars",
]
