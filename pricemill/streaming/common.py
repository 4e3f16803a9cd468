"""Stream sources, batch-keyed sinks and readers shared by the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH_COL = "batch_id"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_parquet(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder, or a single file) read as a stream of new files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one batch into ``path/[partition_by=.../]batch_id=N``, replacing
    only the partitions this batch writes."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COL)
        .parquet(path)
    )


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    return write


def run_available(query: StreamingQuery) -> None:
    """Wait for a stream started with ``availableNow`` to drain its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every row of a batch-keyed table with its ``batch_id``.  A table that no
    batch has written to yet is empty."""
    full = ", ".join(filter(None, (schema, f"{BATCH_COL} long")))
    if not _is_directory(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every row written by :func:`write_batch`, without the batch column."""
    return read_log(spark, path, schema).drop(BATCH_COL)


def published_batch_ids(spark: SparkSession, path: str) -> set[int]:
    """Batch ids present in a batch-keyed table (their folder names, no data)."""
    return {row[0] for row in read_log(spark, path, "").select(BATCH_COL).distinct().collect()}


def read_upserts(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The newest published row of every key from a batch-keyed upsert log."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return read_log(spark, path, schema).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", BATCH_COL)


def read_latest_batch(spark: SparkSession, path: str, schema: str, below: int | None = None) -> DataFrame:
    """The rows of the newest batch (optionally the newest before ``below``) of
    a log that republishes a whole table."""
    ids = {i for i in published_batch_ids(spark, path) if below is None or i < below}
    return read_log(spark, path, schema).where(F.col(BATCH_COL) == max(ids, default=-1)).drop(BATCH_COL)


def start_available(df: DataFrame, checkpoint: str, sink, output_mode: str = "update") -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` sink, processing what is available now."""
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
