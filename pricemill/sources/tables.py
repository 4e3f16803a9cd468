"""Stored tables, one Parquet dataset per name inside a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; columns and filters the query uses
    are pruned and pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(table_path(folder, name))


def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_bars")


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_lines")


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_words")


def job_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_requests")
