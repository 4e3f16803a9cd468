"""A staged ticker-year range table, written once and read back whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .text import save_mode

RANGES_DDL = "ticker string, year int, low double, high double, difference double"


def stage_yearly_ranges(ranges: DataFrame, path: str, overwrite: bool = False) -> None:
    """Save the range table as Parquet at the caller's path."""
    ranges.select("ticker", "year", "low", "high", "difference").write.mode(save_mode(overwrite)).parquet(path)


def load_yearly_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Every file of the staged folder, with the declared column types."""
    return spark.read.schema(RANGES_DDL).parquet(path)
