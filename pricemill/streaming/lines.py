"""Streaming jobs over landed lines: price-line ingest and word count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.words import check_flag
from ..operators.words import word_count
from ..plans.ingest import QUARANTINE_COLUMNS, TYPED_COLUMNS, classify_lines
from .common import batch_writer, read_upserts, run_available, start_available


def stream_ingest_price_lines(lines: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append typed bars and quarantined lines of every new batch of lines.

    Both outcomes of a batch are written by one job into ``status=`` and
    ``batch_id=`` partitions; a replayed batch overwrites its own partitions.
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).select(*TYPED_COLUMNS, "line", "reason", "status")
        (
            classified.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("status", "batch_id")
            .parquet(table_path)
        )

    run_available(start_available(lines, checkpoint, ingest, output_mode="append"))


def read_stream_ingest(spark: SparkSession, table_path: str) -> tuple[DataFrame, DataFrame]:
    table = spark.read.parquet(table_path)
    bars = table.where(F.col("status") == "valid").select(*TYPED_COLUMNS)
    bad = table.where(F.col("status") == "quarantine").select(*QUARANTINE_COLUMNS)
    return bars, bad


def stream_word_count(lines: DataFrame, stop_list: DataFrame, case_sensitive: bool, output_path: str, checkpoint: str) -> None:
    """Running word counts; the stop list is a static table joined to the stream."""
    check_flag(case_sensitive)
    counts = word_count(lines, stop_list, case_sensitive)
    run_available(start_available(counts, checkpoint, batch_writer(output_path)))


def read_word_count(spark: SparkSession, output_path: str) -> DataFrame:
    return read_upserts(spark, output_path, ["word"], "word string, count long").select("word", "count")

