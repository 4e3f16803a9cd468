"""Apply bars to a stored table batch by batch, whenever they arrive.

A table keeps a fingerprint of the bars it has taken in for each day of arrival:
their number and a checksum.  It is written after the rows of its batch, and only
it says that they are done.  A run compares the fingerprints with those of the
source and applies the days that differ.  So a bar that is read late, one from a
batch that stopped half-way and a corrected one are all found, at any time of
arrival.  Such a day is applied as a whole, which a table must bear.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import broadcast_if_small, new_work_dir
from ..streaming.common import BATCH_COL, published_batch_ids, read_log, write_batch

# Spark skips folders with a leading underscore when it reads the table.
_RECORDS = "_finished"
_DAY = "day long, n long, held long"
_SECONDS = 86_400


def finished_batches(spark: SparkSession, state_path: str) -> set[int]:
    return published_batch_ids(spark, f"{state_path}/{_RECORDS}")


def copy_records(spark: SparkSession, state_path: str, new_path: str) -> None:
    """Let the table at ``new_path`` count as having taken in what the other one has."""
    records = read_log(spark, f"{state_path}/{_RECORDS}", _DAY)
    records.coalesce(1).write.partitionBy(BATCH_COL).parquet(f"{new_path}/{_RECORDS}")


def _arrival_day():
    """Days since 1970 (UTC); bars without an arrival time count as the oldest."""
    return F.coalesce(F.floor(F.unix_seconds("received_at") / _SECONDS), F.lit(0)).cast("long")


def changed_days(spark: SparkSession, bars: DataFrame, state_path: str) -> DataFrame:
    """``day, n, held`` of the days of arrival whose bars the table lacks in part."""
    checksum = F.bit_xor(F.xxhash64(*bars.columns))
    now = bars.groupBy(_arrival_day().alias("day")).agg(F.count("*").alias("n"), checksum.alias("held"))
    newest = F.max_by(F.struct("n", "held"), BATCH_COL).alias("done")
    done = read_log(spark, f"{state_path}/{_RECORDS}", _DAY).groupBy("day").agg(newest)
    same = F.coalesce((F.col("done.n") == F.col("n")) & (F.col("done.held") == F.col("held")), F.lit(False))
    return now.join(done, "day", "left").where(~same).select("day", "n", "held")


def apply_arrivals(
    spark: SparkSession,
    bars: DataFrame,
    state_path: str,
    cuts: list[dt.datetime],
    apply: Callable[[DataFrame, int], None],
    order: list[int] | None = None,
) -> None:
    """Apply the days of arrival that the table lacks, split at the days of ``cuts``.

    ``order`` picks the parts and their order, by default all of them as they
    arrived.
    """
    work = new_work_dir(spark, "arrivals")
    changed_days(spark, bars, state_path).write.parquet(work)
    changed = spark.read.parquet(work)
    bounds = [None, *(int(cut.timestamp() // _SECONDS) for cut in sorted(cuts)), None]
    batch_id = max(finished_batches(spark, state_path), default=-1) + 1
    for part in range(len(bounds) - 1) if order is None else order:
        days, pending = changed, bars
        low, high = bounds[part], bounds[part + 1]
        # The bounds on received_at itself reach the scan.
        if low is not None:
            days = days.where(F.col("day") >= low)
            pending = pending.where(F.col("received_at") >= F.timestamp_seconds(F.lit(low * _SECONDS)))
        if high is not None:
            days = days.where(F.col("day") < high)
            before = F.col("received_at") < F.timestamp_seconds(F.lit(high * _SECONDS))
            pending = pending.where(before | F.isnull("received_at"))
        if days.isEmpty():
            continue
        apply(pending.join(broadcast_if_small(days.select("day")), _arrival_day() == F.col("day"), "left_semi"), batch_id)
        write_batch(days.coalesce(1), f"{state_path}/{_RECORDS}", batch_id)
        batch_id += 1
