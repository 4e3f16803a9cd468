"""The yearly winner report: ``year<TAB>ticker low high difference``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import java_double_text
from .text import write_lines


def format_report_line(winners: DataFrame) -> DataFrame:
    """``year`` and its report line: year, a tab, then ticker, low, high and
    difference separated by single spaces, numbers unrounded in Java layout."""
    line = F.concat(
        F.col("year").cast("string"), F.lit("\t"),
        F.col("ticker"), F.lit(" "),
        java_double_text("low"), F.lit(" "),
        java_double_text("high"), F.lit(" "),
        java_double_text("difference"),
    )
    return winners.select("year", line.alias("line"))


def sink_yearly_report(winners: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write one report line per year as headerless text."""
    write_lines(format_report_line(winners), path, overwrite)
