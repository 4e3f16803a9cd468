"""Landed price CSV files: headerless, 14 positional fields, no quoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.records import drop_line_end, parse_lines
from ..schema import BAR_COLUMNS
from .text import normalize_paths, read_lines


def read_price_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw lines of landed price files as ``file_path, line``."""
    df = read_lines(spark, normalize_paths(paths))
    return df.select(F.input_file_name().alias("file_path"), F.col("value").alias("line"))


def parse_price_csv_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed rows of every non-empty line, with the 14-field positional schema.

    A line of only a carriage return counts as empty.  Fields past the 14th are
    ignored; missing, empty or non-finite numbers are null; a date that is not
    a real ``yyyy-MM-dd`` day is null.  Header lines give nulls except ticker.
    """
    body = drop_line_end(F.col(line_col))
    return parse_lines(
        lines.where(body != "").select(body.alias(line_col)), line_col, keep=()
    ).select(*BAR_COLUMNS)


def scan_prices_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read landed headerless price CSV files into typed bar columns."""
    return parse_price_csv_lines(read_price_lines(spark, paths))


