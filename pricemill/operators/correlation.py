"""Groups of tickers whose daily returns move together.

A ticker's daily return is ``ln(close / previous close)`` over its current
bars (one per trading day).  Two tickers are linked when their returns over
their common days (at least ``min_days``) have a Pearson correlation of at
least ``threshold``; groups are the connected components of the links.

All pairs are scored exactly, block by block.  Tickers are hashed into blocks,
and each block's series are stored once, as one row.  A Cartesian product of the
stored blocks with themselves then reads them again for every pair, so the work
grows with the square of the tickers, but what is shuffled and written grows with
the returns alone.  For a pair of blocks, a few matrix products over their common
days give every pair's count, sums, sums of squares and cross products.  A task
holds a few pairs of blocks, bounded by the block size and the number of trading
days, and sends out only linked pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import is_finite
from ..runtime import new_work_dir
from .bars import latest_bars
from .components import connected_components

BLOCK_TICKERS = 128
LINK_SCHEMA = "src string, dst string, n long, corr double"


def daily_returns(bars: DataFrame) -> DataFrame:
    """``ticker, trade_date, r`` from the current bars; a day counts when it and
    the previous bar both have a finite, positive close.

    The window runs per ticker over its current bars: at most one row per
    ticker and trading day, whatever the raw row count.
    """
    current = latest_bars(bars.select("ticker", "trade_date", "received_at", "feed_file", "close"))
    prev = F.lag("close").over(Window.partitionBy("ticker").orderBy("trade_date"))
    ok = is_finite("close") & (F.col("close") > 0)
    r = current.select(
        "ticker", "trade_date",
        F.when(ok & is_finite(prev) & (prev > 0), F.log(F.col("close") / prev)).alias("r"),
    )
    return r.where(F.col("r").isNotNull())


class _Series(NamedTuple):
    """The returns of a block: ``r[i]`` is that of ticker ``names[of[i]]`` on ``day[i]``."""

    names: np.ndarray
    of: np.ndarray
    day: np.ndarray
    r: np.ndarray

    def on(self, days: np.ndarray) -> np.ndarray:
        """A matrix of ``days`` by tickers, with NaN where there is no return."""
        held = np.full((len(days), len(self.names)), np.nan)
        common = np.isin(self.day, days)
        held[np.searchsorted(days, self.day[common]), self.of[common]] = self.r[common]
        return held


def _series(block: pa.ListScalar) -> _Series:
    tickers = block.values
    returns = tickers.field("returns")
    held = returns.flatten()
    return _Series(
        tickers.field("ticker").to_numpy(zero_copy_only=False),
        np.repeat(np.arange(len(tickers)), returns.value_lengths().to_numpy()),
        held.field("day").to_numpy(),
        held.field("r").to_numpy(),
    )


def _links(a: _Series, b: _Series, same: bool, threshold: float, min_days: int) -> pa.RecordBatch:
    """The linked pairs of a ticker of ``a`` and one of ``b``; of a block with itself, each pair once."""
    days = np.intersect1d(a.day, b.day)
    xa, xb = a.on(days), b.on(days)
    ma, mb = ~np.isnan(xa), ~np.isnan(xb)
    xa, xb = np.where(ma, xa, 0.0), np.where(mb, xb, 0.0)
    fa, fb = ma.astype(float), mb.astype(float)
    n = fa.T @ fb
    sx, sy = xa.T @ fb, fa.T @ xb
    sxx, syy = (xa * xa).T @ fb, fa.T @ (xb * xb)
    sxy = xa.T @ xb
    with np.errstate(invalid="ignore", divide="ignore"):
        vx = sxx - sx * sx / n
        vy = syy - sy * sy / n
        cov = sxy - sx * sy / n
        # A series whose returns are constant over the common days has no
        # variance; the sums leave rounding residue, so compare relatively.
        flat = (vx <= 1e-12 * sxx) | (vy <= 1e-12 * syy)
        corr = cov / np.sqrt(vx * vy)
    keep = (n >= min_days) & ~flat & (corr >= threshold)
    if same:
        keep &= np.triu(np.ones_like(keep, dtype=bool), k=1)
    i, j = np.nonzero(keep)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(a.names[i], pa.string()),
            pa.array(b.names[j], pa.string()),
            pa.array(n[i, j].astype("int64")),
            pa.array(corr[i, j]),
        ],
        ["src", "dst", "n", "corr"],
    )


def _block_pair_links(threshold: float, min_days: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, a, b in zip(*batch.columns):
                yield _links(_series(a), _series(b), lo == hi, threshold, min_days)

    return links


def correlated_pairs(
    returns: DataFrame,
    threshold: float = 0.8,
    min_days: int = 60,
    block_tickers: int = BLOCK_TICKERS,
    tickers: int | None = None,
) -> DataFrame:
    """Every ticker pair whose returns correlate at ``threshold`` or more over
    at least ``min_days`` common days, found block pair by block pair.

    ``tickers`` is their number, if known; it is counted from ``returns`` otherwise."""
    spark = returns.sparkSession
    if tickers is None:
        tickers = returns.select("ticker").distinct().count()
    blocks = max(1, math.ceil(tickers / block_tickers))
    partitions = min(blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    stored = f"{new_work_dir(spark, 'returns')}/blocks"
    (
        returns.where("ticker is not null and trade_date is not null")
        .select(
            F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int").alias("block"),
            "ticker",
            F.struct(F.unix_date("trade_date").alias("day"), "r").alias("return"),
        )
        # Both groupings keep to this partitioning.
        .repartition(partitions, "block")
        .groupBy("block", "ticker")
        .agg(F.collect_list("return").alias("returns"))
        .groupBy("block")
        .agg(F.collect_list(F.struct("ticker", "returns")).alias("series"))
        .write.parquet(stored)
    )
    one = spark.read.parquet(stored)
    # A broadcast would leave all pairs to the few tasks that read the other side.
    other = one.toDF("other", "other_series").hint("shuffle_replicate_nl")
    return (
        one.join(other, F.col("block") <= F.col("other"))
        .select("block", "other", "series", "other_series")
        .mapInArrow(_block_pair_links(threshold, min_days), LINK_SCHEMA)
    )


def co_moving_ticker_groups(bars: DataFrame, threshold: float = 0.8, min_days: int = 60) -> DataFrame:
    """``ticker, group_id, size`` for every ticker with at least one link."""
    # Counting the stored tickers reads one column and computes no returns.
    tickers = bars.select("ticker").distinct().count()
    links = correlated_pairs(daily_returns(bars), threshold, min_days, tickers=tickers)
    comps = connected_components(links, "src", "dst")
    sizes = comps.groupBy("component").agg(F.count("*").alias("size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("ticker"), F.col("component").alias("group_id"), "size"
    )
