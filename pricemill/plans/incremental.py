"""Maintain the ticker-year range table as batches of bars arrive.

Each batch adds the ranges of its own bars as partition ``year=Y/batch_id=N``.
The current table is the lowest low and highest high per ticker and year.  That
holds for any order of batches, and for a batch that is applied twice or in part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import agg_yearly_range
from ..streaming.bars import RANGES
from ..streaming.common import read_batches, write_batch
from .arrivals import apply_arrivals


def batch_cuts(bars: DataFrame, batches: int) -> list[dt.datetime]:
    """``batches - 1`` instants splitting the bars into batches by ``received_at``,
    at approximate quantiles of the arrival time (a few numbers reach the driver)."""
    if isinstance(batches, bool) or not isinstance(batches, int) or batches < 1:
        raise ValueError(f"batches must be an integer >= 1, got {batches!r}")
    if batches == 1:
        return []
    probs = [i / batches for i in range(1, batches)]
    secs = bars.select(F.unix_micros("received_at").cast("double").alias("t")).approxQuantile("t", probs, 0.001)
    return sorted({dt.datetime.fromtimestamp(s / 1e6, dt.timezone.utc) for s in secs})


def current_ranges(spark: SparkSession, state_path: str) -> DataFrame:
    """The lowest low and highest high of each ticker-year over all batches."""
    return (
        read_batches(spark, state_path, RANGES)
        .groupBy("ticker", "year")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .withColumn("difference", F.col("high") - F.col("low"))
    )


def apply_batch(batch: DataFrame, state_path: str, batch_id: int) -> None:
    """Add one batch's ranges to the stored table, without reading it."""
    write_batch(agg_yearly_range(batch), state_path, batch_id, partition_by=("year",))


def incremental_yearly_ranges(spark: SparkSession, bars: DataFrame, state_path: str, cuts: list[dt.datetime]) -> DataFrame:
    """Apply the bars that the table does not cover yet, split at ``cuts`` of
    ``received_at``, and return the resulting range table."""
    apply_arrivals(spark, bars, state_path, cuts, lambda batch, batch_id: apply_batch(batch, state_path, batch_id))
    return current_ranges(spark, state_path)
