"""Text files and folders read as one table of lines."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def normalize_paths(paths: str | Sequence[str]) -> list[str]:
    """A list of paths from a list or one comma-separated string; empty is refused."""
    if isinstance(paths, str):
        paths = [p for p in paths.split(",")]
    paths = [p.strip() for p in paths if p is not None and p.strip()]
    if not paths:
        raise ValueError("at least one input path is required")
    return paths


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of every file below ``paths`` (searched recursively) as ``value``.

    Spark lists each distinct path once; a path given ``k`` times is read
    ``k`` times by adding one scan per extra copy.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    df = reader.text(list(dict.fromkeys(paths)), lineSep="\n")
    for path, times in Counter(paths).items():
        for _ in range(times - 1):
            df = df.union(reader.text(path, lineSep="\n"))
    return df


def scan_text_paths(spark: SparkSession, paths: str | Sequence[str], with_path: bool = False) -> DataFrame:
    """One row per line of every file below the given files or folders.

    Lines split on line feeds only, so a trailing carriage return stays in
    ``text``.  A path listed twice is read twice; a missing path raises
    Spark's ``PATH_NOT_FOUND`` error.  The read is split across tasks by file
    and byte range, so one very large file does not land on one task.
    """
    df = read_lines(spark, normalize_paths(paths)).withColumnRenamed("value", "text")
    if with_path:
        return df.select(F.input_file_name().alias("file_path"), "text")
    return df.select("text")
