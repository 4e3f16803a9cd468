"""Turn raw documents into token ids for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  It is
written as Parquet and read again as the next stage's ``docs``, so a lost
executor costs one stage at most.  ``folder`` holds the stored tables that some
stages compare with: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemill.llm.byte_bpe import encode, read_ranks
from pricemill.llm.decontaminate import without_benchmark
from pricemill.llm.line_dedup import drop_shared_lines
from pricemill.llm.near_duplicates import without_near_duplicates
from pricemill.llm.quality import only_good, train
from pricemill.runtime import new_work_dir
from pricemill.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality limits or the classifier reject."""
    return only_good(docs, train(docs, read_table(spark, folder, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each line that many documents share; ``n_chars`` follows the text.

    Of a text with many copies, one stays whole.  Documents that lose all their
    text are dropped.
    """
    cut = drop_shared_lines(docs, keep_first=True)
    cut = cut.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^ \t\n\x0B\f\r]")).select(*docs.columns)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, ids`` of the documents that are left."""
    return encode(docs, read_ranks())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the stored ``documents``."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
