"""Headerless text outputs.

Each writer goes through Spark's file commit protocol, so a failed task is
retried and a failed job leaves no partial output behind.  ``overwrite=False``
fails on an existing folder, leaving it untouched; ``overwrite=True`` replaces
it entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import java_double_text


def save_mode(overwrite: bool) -> str:
    if not isinstance(overwrite, bool):
        raise ValueError(f"overwrite must be True or False, got {overwrite!r}")
    return "overwrite" if overwrite else "errorifexists"


def key_value_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key<TAB>value`` lines; a double value prints in shortest round-trip form."""
    v = F.col(value)
    dtype = dict(df.dtypes)[value]
    text = java_double_text(v) if dtype in ("double", "float") else v.cast("string")
    return df.select(F.concat_ws("\t", F.col(key).cast("string"), text).alias("line"))


def write_lines(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a one-column ``line`` table as text files, no header or quoting."""
    lines.select("line").write.mode(save_mode(overwrite)).text(path)


def sink_key_value_tsv(df: DataFrame, path: str, key: str = "ticker", value: str = "value", overwrite: bool = False) -> None:
    """Write a two-column result as headerless ``key<TAB>value`` lines."""
    write_lines(key_value_lines(df, key, value), path, overwrite)


def sink_sorted_key_value_tsv(df: DataFrame, path: str, key: str = "ticker", value: str = "value", overwrite: bool = False) -> None:
    """As :func:`sink_key_value_tsv`, totally ordered by key across the part files.

    A range-partitioned sort: part files hold consecutive key ranges in file
    name order and are sorted inside, with no single-task bottleneck.
    """
    lines = key_value_lines(df.orderBy(F.col(key).asc()), key, value)
    write_lines(lines, path, overwrite)


def check_shards(n) -> int:
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"shard count must be an integer >= 1, got {n!r}")
    return n


def sink_sharded(df: DataFrame, key: str, value: str, n: int, path: str, overwrite: bool = False) -> None:
    """``key<TAB>value`` lines in at most ``n`` files, each key in exactly one,
    lines sorted by key inside each file.

    Hash-partitioning on the key into ``n`` partitions puts every key in one
    partition (one file); the explicit count is kept by adaptive execution.
    """
    check_shards(n)
    shards = df.repartition(n, F.col(key)).sortWithinPartitions(F.col(key).asc())
    write_lines(key_value_lines(shards, key, value), path, overwrite)


def read_key_value_tsv(spark: SparkSession, path: str, key: str = "key", value: str = "value", with_file: bool = False) -> DataFrame:
    """Read ``key<TAB>value`` lines back; the value stays text."""
    df = spark.read.text(path, lineSep="\n")
    cols = [
        F.substring_index("value", "\t", 1).alias(key),
        F.expr("substring(value, length(substring_index(value, '\t', 1)) + 2)").alias(value),
    ]
    if with_file:
        cols.append(F.input_file_name().alias("file"))
    return df.select(*cols)


def sink_overwrite(df: DataFrame, path: str, overwrite: bool) -> None:
    """Write ``df`` as Parquet, failing on an existing folder unless ``overwrite``."""
    df.write.mode(save_mode(overwrite)).parquet(path)
