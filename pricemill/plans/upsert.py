"""Merge arriving daily bars into a stored table of one current bar per key.

The table is a log partitioned by trading period (month or year) and batch.
Each batch adds its latest version of every key, without reading the table.  The
current bar of a key is its version with the latest ``received_at``, then the
greatest ``feed_file``, over all batches.  So any split of the bars, applied in
any order, in part or twice, ends in the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.bars import latest_bars
from ..schema import DAILY_BARS_COLUMNS
from ..streaming.bars import BARS
from ..streaming.common import read_batches, write_batch
from .arrivals import apply_arrivals, copy_records

PERIOD = "trade_period"
PERIODS = ("month", "year")


def current_bars(spark: SparkSession, state_path: str) -> DataFrame:
    return latest_bars(read_batches(spark, state_path, BARS).select(*DAILY_BARS_COLUMNS))


def merge_bars(batch: DataFrame, state_path: str, batch_id: int, period: str = "month") -> None:
    """Add one batch to the stored table as partition ``batch_id``.

    ``period`` (``month`` or ``year``) sets the storage partitions: a table of
    many terabytes wants months, a small one years, so files stay large.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, got {period!r}")
    incoming = latest_bars(batch.select(*DAILY_BARS_COLUMNS)).withColumn(PERIOD, F.trunc("trade_date", period))
    # Range-partition on (period, ticker) so each task writes to few period folders.
    write_batch(incoming.repartitionByRange(PERIOD, "ticker"), state_path, batch_id, partition_by=(PERIOD,))


def upsert_in_batches(
    spark: SparkSession, bars: DataFrame, state_path: str, cuts: list[dt.datetime],
    order: list[int] | None = None, period: str = "month",
) -> DataFrame:
    """Split the bars that the table does not cover yet at ``cuts`` of
    ``received_at``, merge the parts in ``order`` (arrival order by default), and
    return the current table."""
    apply_arrivals(
        spark, bars, state_path, cuts, lambda batch, batch_id: merge_bars(batch, state_path, batch_id, period), order
    )
    return current_bars(spark, state_path)


def compact_bars(spark: SparkSession, state_path: str, new_path: str, period: str = "month") -> None:
    """Write the current bars as the single batch of a new table at ``new_path``.

    It covers the same arrivals.  Readers switch to it, and the old table stays
    until its owner removes it.
    """
    merge_bars(current_bars(spark, state_path), new_path, 0, period)
    copy_records(spark, state_path, new_path)
