"""The three report jobs: interval aggregate, yearly fluctuation, word count.

Each takes its input as a DataFrame of lines (``file_path, line`` for price
files, ``file_path, text`` for text) so it runs the same over freshly read
files (:func:`pricemill.sources.prices.read_price_lines`,
:func:`pricemill.sources.text.scan_text_paths`) or a stored landing table.
Arguments are checked before any data is read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_bound
from ..functions.records import malformed_reason
from ..functions.words import check_flag
from ..operators.aggregates import agg_yearly_range, check_op, interval_aggregate
from ..operators.bars import check_field
from ..operators.ranking import top1_per_year
from ..operators.words import word_count
from ..sinks.reports import sink_yearly_report
from ..sinks.staging import load_yearly_ranges, stage_yearly_ranges
from ..sinks.text import check_shards, save_mode, sink_sharded, sink_sorted_key_value_tsv
from ..sources.numbered import number_marked_lines
from ..sources.prices import read_price_lines
from .ingest import QUARANTINE_COLUMNS, TYPED_COLUMNS, classify_lines, valid_bars


def _mdy_text(value: str, name: str) -> dt.date:
    if not isinstance(value, str):
        raise ValueError(f"{name} must be M/D/YYYY text, got {value!r}")
    return parse_bound(value)


def _split_lines(lines: DataFrame, quarantine_path: str | None, overwrite: bool) -> DataFrame:
    """Valid typed bars; malformed lines with their reason go to the quarantine.

    The lines are read once for the quarantine and once for the result.  Each
    read parses only the fields it needs, and no copy of the input is held."""
    classified = classify_lines(lines)
    if quarantine_path is not None:
        bad = classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        bad.write.mode(save_mode(overwrite)).parquet(quarantine_path)
    return classified.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def interval_aggregate_report(
    lines: DataFrame, start: str, end: str, op: str, field: str, output_path: str,
    quarantine_path: str | None = None, overwrite: bool = False,
) -> DataFrame:
    """Per ticker, ``op`` of ``field`` over valid lines dated ``start``..``end``,
    written as ``ticker<TAB>value`` lines in ticker order.  Returns the result."""
    lo, hi = _mdy_text(start, "start"), _mdy_text(end, "end")
    check_op(op)
    check_field(field)
    save_mode(overwrite)
    bars = _split_lines(lines, quarantine_path, overwrite)
    result = interval_aggregate(bars, lo, hi, op, field)
    sink_sorted_key_value_tsv(result, output_path, overwrite=overwrite)
    return result


def yearly_fluctuation_report(
    lines: DataFrame, stage_path: str, output_path: str,
    quarantine_path: str | None = None, overwrite: bool = False,
) -> DataFrame:
    """Per year, the ticker with the widest yearly range over valid lines.

    The ticker-year range table is staged at ``stage_path`` and the winners are
    computed from the whole staged folder, then written as report lines.
    """
    save_mode(overwrite)
    bars = _split_lines(lines, quarantine_path, overwrite)
    stage_yearly_ranges(agg_yearly_range(bars), stage_path, overwrite)
    spark = lines.sparkSession
    winners = top1_per_year(load_yearly_ranges(spark, stage_path))
    sink_yearly_report(winners, output_path, overwrite)
    return winners


def word_count_report(
    lines: DataFrame, stop_list: DataFrame, case_sensitive: bool, shards: int, output_path: str,
    overwrite: bool = False,
) -> DataFrame:
    """Word frequencies written as ``word<TAB>count`` lines into at most ``shards``
    files, each word in one file.  Returns the counts."""
    check_flag(case_sensitive)
    check_shards(shards)
    save_mode(overwrite)
    counts = word_count(lines, stop_list, case_sensitive)
    sink_sharded(counts, "word", "count", shards, output_path, overwrite)
    return counts


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Counts written by :func:`word_count_report`, with the files holding each word."""
    df = spark.read.text(path, lineSep="\n")
    parts = F.split("value", "\t")
    return (
        df.select(
            F.element_at(parts, 1).alias("word"),
            F.element_at(parts, 2).cast("long").alias("count"),
            F.input_file_name().alias("file"),
        )
        .groupBy("word")
        .agg(F.sum("count").alias("count"), F.count_distinct("file").alias("files"))
    )


def interval_aggregate_from_files(
    spark: SparkSession, paths: str | Sequence[str], start: str, end: str, op: str, field: str, quarantine_path: str,
) -> DataFrame:
    """Per ticker, ``op`` of ``field`` over the valid lines of landed files dated
    ``start``..``end``.

    ``paths`` are files or folders, searched with their subfolders; a missing one
    is an error.  Lines that cannot be used are stored below ``quarantine_path``, a new folder,
    with their file, line number and reason; read them with
    :func:`read_file_quarantine`.  Bad arguments are refused before any file is read.
    """
    lo, hi = _mdy_text(start, "start"), _mdy_text(end, "end")
    check_op(op)
    check_field(field)
    bad = number_marked_lines(spark, paths, malformed_reason("line"), f"{quarantine_path}/splits")
    bad.withColumnRenamed("mark", "reason").write.parquet(f"{quarantine_path}/lines")
    lines = read_price_lines(spark, paths).withColumn("line_no", F.lit(None).cast("long"))
    return interval_aggregate(valid_bars(lines), lo, hi, op, field)


def read_file_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """``file_path, line_no, line, reason`` of the lines set aside."""
    return spark.read.parquet(f"{quarantine_path}/lines").select(*QUARANTINE_COLUMNS)
