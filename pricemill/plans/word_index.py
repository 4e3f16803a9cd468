"""A stored index from each word to the files and lines that hold it.

The index is a Parquet table in folders named for a checksum of the word, sorted
by word within each file.  A lookup works out the folders of its words before
Spark starts, so it lists and reads only those, and within them only the row
groups whose range of words fits.  The texts are read once, to build the index.
"""

from __future__ import annotations

import re
import string
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.words import check_flag
from ..operators.words import words_of
from ..sinks.text import save_mode

BUCKETS = 64
_BUCKET = "word_bucket"
_PUNCTUATION = re.compile(f"[{re.escape(string.punctuation)}]")


def word_index(lines: DataFrame, stop_list: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """``word, file_path, occurrences, line_nos`` of every word in every file.

    Words are formed as in the word count.  ``line_nos`` are the lines that hold
    the word, each once and ascending.  Each task gathers the lines of its words
    before the shuffle, so a word and its file are sent once, not for every line.
    """
    return (
        words_of(lines, stop_list, case_sensitive, keys=("file_path", "line_no"))
        .groupBy("word", "file_path")
        .agg(F.count("*").alias("occurrences"), F.sort_array(F.collect_set("line_no")).alias("line_nos"))
    )


def write_word_index(index: DataFrame, path: str, buckets: int = BUCKETS, overwrite: bool = False) -> None:
    """Store ``index`` for :func:`find_words`.

    ``buckets`` is the number of folders.  It suits the corpus when a folder holds
    a few large files.  A word that very many files hold is split over several
    tasks, since rows are dealt out by word and file.
    """
    if isinstance(buckets, bool) or not isinstance(buckets, int) or buckets < 1:
        raise ValueError(f"buckets must be a whole number >= 1, got {buckets!r}")
    (
        index.withColumn(_BUCKET, F.concat_ws("-", F.lit(buckets), F.crc32("word") % buckets))
        .repartitionByRange(_BUCKET, "word", "file_path")
        .sortWithinPartitions(_BUCKET, "word", "file_path")
        .write.mode(save_mode(overwrite))
        .partitionBy(_BUCKET)
        .parquet(path)
    )


def read_word_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(_BUCKET)


def find_words(spark: SparkSession, path: str, words: list[str], case_sensitive: bool = False) -> DataFrame:
    """The index rows of ``words``, written with or without punctuation.

    ``case_sensitive`` is that of the index.  Words that it lacks give no rows.
    """
    check_flag(case_sensitive)
    wanted = {_PUNCTUATION.sub("", word) for word in words} - {""}
    wanted = sorted(wanted if case_sensitive else {word.lower() for word in wanted})
    index = spark.read.parquet(path)
    first = index.select(_BUCKET).first()
    if first is None or not wanted:
        return index.drop(_BUCKET).limit(0)
    buckets = int(first[0].split("-")[0])
    folders = sorted({f"{buckets}-{zlib.crc32(word.encode()) % buckets}" for word in wanted})
    return index.where(F.col(_BUCKET).isin(folders) & F.col("word").isin(wanted)).drop(_BUCKET)


def lines_with_all(found: DataFrame) -> DataFrame:
    """``file_path, line_no`` of the lines that hold every word of ``found``, a result of :func:`find_words`."""
    words = found.select("word").distinct().count()
    held = found.select("file_path", F.explode("line_nos").alias("line_no")).groupBy("file_path", "line_no")
    return held.agg(F.count("*").alias("n")).where(F.col("n") == words).drop("n")
