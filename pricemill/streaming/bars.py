"""Streaming jobs over daily bars: interval aggregate, yearly ranges and
winners, current-bar upserts and weekly volume with a late-bar side output."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import finite_or_null, is_finite
from ..operators.aggregates import check_op, pooled_high, pooled_low
from ..operators.bars import between_dates, check_field, latest_bars
from ..operators.ranking import top1_per_year
from ..schema import DAILY_BARS_COLUMNS, DAILY_BARS_SCHEMA
from .common import (
    batch_writer,
    read_batches,
    read_latest_batch,
    read_upserts,
    run_available,
    start_available,
    write_batch,
)

BARS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DAILY_BARS_SCHEMA)
RANGES = "ticker string, year int, low double, high double, difference double"
MICROS_PER_DAY = 86_400_000_000
# Beside the weekly volumes; Spark skips folders with a leading underscore.
_CLOCK = "_latest_arrival"

_AGG = {"avg": F.avg, "min": F.min, "max": F.max}


def stream_interval_aggregate(
    bars: DataFrame, start: dt.date | str, end: dt.date | str, op: str, field: str,
    output_path: str, checkpoint: str,
) -> None:
    """Keep per-ticker ``op`` of ``field`` over an interval current as bars arrive.

    A stateful streaming aggregate (state: one running buffer per ticker) in
    update mode; every batch publishes the tickers it changed.
    """
    check_op(op)
    check_field(field)
    agg = (
        between_dates(bars, start, end).where(is_finite(field))
        .groupBy("ticker")
        .agg(_AGG[op](field).alias("value"))
    )
    run_available(start_available(agg, checkpoint, batch_writer(output_path)))


def read_interval_aggregate(spark: SparkSession, output_path: str) -> DataFrame:
    return read_upserts(spark, output_path, ["ticker"], "ticker string, value double").select("ticker", "value")


def _stream_ranges(bars: DataFrame) -> DataFrame:
    return (
        bars.where(is_finite("high") | is_finite("low"))
        .groupBy("ticker", F.year("trade_date").cast("int").alias("year"))
        .agg(F.min(pooled_low()).alias("low"), F.max(pooled_high()).alias("high"))
        .withColumn("difference", F.col("high") - F.col("low"))
    )


def stream_yearly_ranges(bars: DataFrame, output_path: str, checkpoint: str) -> None:
    """Upsert the ticker-years each batch changes; late bars update their year.

    State holds one low/high pair per ticker and year, so it is bounded by
    tickers times years, not by the number of bars.
    """
    run_available(start_available(_stream_ranges(bars), checkpoint, batch_writer(output_path)))


def read_yearly_ranges(spark: SparkSession, output_path: str) -> DataFrame:
    return read_upserts(spark, output_path, ["ticker", "year"], RANGES).select(
        "ticker", "year", "low", "high", "difference"
    )


def stream_yearly_winners(bars: DataFrame, output_path: str, ranges_path: str, checkpoint: str) -> None:
    """Publish the whole winner table after every batch.

    The range aggregate runs in update mode: each batch upserts only the
    ticker-years it changed into a range log partitioned by year.  Ranges only
    widen, so a year's winner is either its last one or a ticker that the batch
    changed, and the log isn't read again.  A replayed batch rewrites its own
    partitions with the same rows.
    """
    def publish(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        # Range-partition on (year, ticker) so each task writes to few year folders.
        write_batch(changed.repartitionByRange("year", "ticker"), ranges_path, batch_id, partition_by=("year",))
        before = read_latest_batch(spark_of(changed), output_path, RANGES, below=batch_id)
        # At equal width, the new range of a ticker goes before its last one.
        new = changed.where(F.isnotnull("year")).withColumn("age", F.lit(0))
        winners = top1_per_year(new.unionByName(before.withColumn("age", F.lit(1))), extra_order=("age",))
        write_batch(winners, output_path, batch_id)
        changed.unpersist()

    run_available(start_available(_stream_ranges(bars), checkpoint, publish))


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def read_yearly_winners(spark: SparkSession, output_path: str) -> DataFrame:
    return read_latest_batch(spark, output_path, RANGES).select("year", "ticker", "low", "high", "difference")


def stream_upsert_daily_bars(bars: DataFrame, output_path: str, checkpoint: str) -> None:
    """Merge streamed bars into one current bar per ticker and day.

    Each batch is reduced to one version per key and appended; the winner over
    all batches is picked on read.  No state is kept, and the result is the
    same for any arrival order and batch split.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_bars(batch.select(*DAILY_BARS_COLUMNS)), output_path, batch_id)

    run_available(start_available(bars, checkpoint, append, output_mode="append"))


def read_upserted_bars(spark: SparkSession, output_path: str) -> DataFrame:
    return latest_bars(read_batches(spark, output_path, BARS).select(*DAILY_BARS_COLUMNS))


def _with_week(bars: DataFrame, lateness_days: int) -> DataFrame:
    """Week start (Monday), and whether the bar came after its week closed.
    Instants are epoch-based, so the session time zone does not move them."""
    week = F.date_trunc("week", F.col("trade_date")).cast("date")
    close_day = F.unix_date(week) + 7 + lateness_days
    return bars.withColumn("week", week).withColumn(
        "late", F.coalesce(F.unix_micros("received_at") > close_day.cast("long") * MICROS_PER_DAY, F.lit(False))
    )


def check_lateness(lateness_days) -> int:
    if isinstance(lateness_days, bool) or not isinstance(lateness_days, int) or lateness_days < 0:
        raise ValueError(f"lateness must be a whole number of days >= 0, got {lateness_days!r}")
    return lateness_days


def stream_weekly_volume(
    bars: DataFrame, lateness_days: int, output_path: str, late_path: str, checkpoint: str,
) -> None:
    """Weekly volume and bar count per ticker, with late bars sent to a side table.

    A bar is late when it arrives after its week's end plus ``lateness_days``.
    Each batch publishes its own counts and sums, which add up on read.  So bars
    may come in any order, and no state is kept.  It also notes the latest arrival
    it read, which tells :func:`read_closed_weeks` the weeks that are complete.
    """
    check_lateness(lateness_days)

    def publish(batch: DataFrame, batch_id: int) -> None:
        weekly = _with_week(batch, lateness_days)
        counted = (
            weekly.where(~F.col("late"))
            .groupBy("ticker", "week")
            .agg(F.count("*").alias("bars"), F.sum(finite_or_null("volume")).alias("volume"))
        )
        delay = F.floor(F.unix_seconds("received_at") / 86400) - F.unix_date("trade_date")
        late = weekly.where(F.col("late")).select(
            "ticker", "trade_date", "feed_file", "received_at", delay.cast("int").alias("delay_days")
        )
        write_batch(counted, output_path, batch_id)
        write_batch(late, late_path, batch_id)
        write_batch(batch.agg(F.unix_micros(F.max("received_at")).alias("latest")), f"{output_path}/{_CLOCK}", batch_id)

    run_available(start_available(bars, checkpoint, publish, output_mode="append"))


def read_weekly_volume(spark: SparkSession, output_path: str) -> DataFrame:
    parts = read_batches(spark, output_path, "ticker string, week date, bars long, volume double")
    return parts.groupBy("ticker", "week").agg(F.sum("bars").alias("bars"), F.sum("volume").alias("volume"))


def _closes(lateness_days: int) -> Column:
    return (F.unix_date("week") + 7 + check_lateness(lateness_days)).cast("long") * MICROS_PER_DAY


def _latest_arrival(spark: SparkSession, output_path: str) -> Column:
    clock = read_batches(spark, f"{output_path}/{_CLOCK}", "latest long").agg(F.max("latest")).first()[0]
    return F.lit(clock).cast("long")


def read_closed_weeks(spark: SparkSession, output_path: str, lateness_days: int) -> DataFrame:
    """The weeks for which any further arrival would be late.

    A bar that came in time but is read afterwards still corrects its week.
    """
    closed = _closes(lateness_days) < _latest_arrival(spark, output_path)
    return read_weekly_volume(spark, output_path).where(closed)


def read_open_weeks(spark: SparkSession, output_path: str, lateness_days: int) -> DataFrame:
    """The weeks that are not closed yet, as far as their bars have come."""
    closed = _closes(lateness_days) < _latest_arrival(spark, output_path)
    return read_weekly_volume(spark, output_path).where(~F.coalesce(closed, F.lit(False)))


def read_late_bars(spark: SparkSession, late_path: str) -> DataFrame:
    return read_batches(
        spark, late_path, "ticker string, trade_date date, feed_file string, received_at timestamp, delay_days int"
    )
