"""Line numbers within text files that Spark reads in several splits.

A task sees only its split of a file, so it can't know how many lines came
before.  It counts its own lines instead and numbers them from 1.  The counts
are one row per split; adding them up gives what to add to each number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..runtime import broadcast_if_small
from .text import normalize_paths, read_lines

_SPLIT = ("file_path", "split_start")


def number_marked_lines(
    spark: SparkSession, paths: str | Sequence[str], mark: Column, work_path: str
) -> DataFrame:
    """``file_path, line_no, line, mark`` of the lines for which ``mark`` is not null.

    ``mark`` is an expression over ``line``.  Lines count from 1 in each file, blank
    ones included.  The files are read once: the marked lines and the counts are
    stored below ``work_path``, so both come from the same splits also when
    executors are lost.
    """
    lines = read_lines(spark, normalize_paths(paths)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    # All lines of a split are in one task, and their ids follow each other.
    marked = F.struct("id", "line", mark.alias("mark"))
    splits = lines.groupBy(*_SPLIT).agg(
        F.count("*").alias("n"),
        F.min("id").alias("first_id"),
        F.collect_list(F.when(mark.isNotNull(), marked)).alias("marked"),
    )
    splits.write.parquet(work_path)
    stored = spark.read.parquet(work_path)

    before = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.select(*_SPLIT, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    found = stored.select(*_SPLIT, "first_id", F.explode("marked").alias("one"))
    return found.join(broadcast_if_small(offsets), [*_SPLIT]).select(
        "file_path",
        (F.col("one.id") - F.col("first_id") + F.col("before") + 1).alias("line_no"),
        "one.line",
        "one.mark",
    )
