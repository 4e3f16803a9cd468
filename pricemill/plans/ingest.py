"""Landed price lines to a typed bar table plus a quarantine of bad lines.

Both outcomes are written by one Spark job into one table partitioned by
``status`` (``valid`` or ``quarantine``) and by run.  Once its rows are stored, a
run records which files they came from.  Only recorded runs are read, and only
recorded files are skipped.  So a run that stopped half-way, even while its files
were being moved into place, counts for nothing and the next one starts over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.records import classify
from ..runtime import broadcast_if_small
from ..schema import BAR_COLUMNS
from ..streaming.common import BATCH_COL, read_log, write_batch

TYPED_COLUMNS = ["file_path", "line_no", *BAR_COLUMNS]
QUARANTINE_COLUMNS = ["file_path", "line_no", "line", "reason"]
_STORED = ", ".join(
    ["file_path string, line_no long, ticker string, trade_date date"]
    + [f"{c} double" for c in BAR_COLUMNS if c not in ("ticker", "trade_date")]
    + ["line string, reason string, status string"]
)
# Spark skips folders with a leading underscore when it reads the table.
_RECORDS = "_finished"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its reason (null when valid) and, for valid lines, typed
    columns parsed from the line without its trailing carriage return."""
    typed = classify(lines)
    return typed.withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine"))


def valid_bars(lines: DataFrame) -> DataFrame:
    """Typed bars of the usable lines only."""
    return classify_lines(lines).where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantine(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def _records(spark: SparkSession, table_path: str) -> DataFrame:
    """``file_path, batch_id`` of every file that a finished run has stored."""
    return read_log(spark, f"{table_path}/{_RECORDS}", "file_path string")


def ingest_price_lines(spark: SparkSession, lines: DataFrame, table_path: str) -> None:
    """Append the lines of files not yet ingested to the table at ``table_path``."""
    new = lines.join(_records(spark, table_path).select("file_path"), "file_path", "left_anti")
    run = uuid.uuid4().int >> 65
    classified = classify_lines(new).select(*TYPED_COLUMNS, "line", "reason", "status")
    write_batch(classified, table_path, run, ("status",))
    stored = read_log(spark, table_path, _STORED).where(F.col(BATCH_COL) == run)
    write_batch(stored.select("file_path").distinct(), f"{table_path}/{_RECORDS}", run)


def read_ingested(spark: SparkSession, table_path: str) -> tuple[DataFrame, DataFrame]:
    """The typed bar table and the quarantine of an ingest table."""
    finished = broadcast_if_small(_records(spark, table_path).select(BATCH_COL).distinct())
    table = read_log(spark, table_path, _STORED).join(finished, BATCH_COL, "left_semi")
    bars = table.where(F.col("status") == "valid").select(*TYPED_COLUMNS)
    bad = table.where(F.col("status") == "quarantine").select(*QUARANTINE_COLUMNS)
    return bars, bad
