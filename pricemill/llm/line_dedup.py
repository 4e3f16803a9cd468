"""Lines that many documents share, found and taken out of every document.

A line's key is the line without white space at its ends, A-Z lower-cased.
The steps are:

1. Each line with a key gives one row: the key's hash, the document and the
   line's position.
2. The rows are range-partitioned by hash and document and sorted, so that each
   task streams whole runs of one hash in document order.  It returns one row
   per run: how many documents it saw, and the first occurrence.  A hash that a
   third of all documents hold is spread over many tasks, and its runs are
   added up afterwards.
3. Hashes found in enough documents go back to the documents that hold them,
   as one compressed bitmap of kept lines per document.  While they are few,
   every task gets them all, so the lines stay where they are and a very common
   one fills no task.  Texts are not moved until that bitmap is applied to them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import broadcast_if_small, ensure_checkpoint_dir
from ..sources.tables import read_table
from .columns import free_name
from .text import Runs, as_bytes, find_words, fingerprints, slices

MIN_DOCUMENTS = 10
MIN_KEY_CHARS = 1


def _row_id():
    """Names a row by its id and text; rows that repeat both are one document."""
    return F.xxhash64("doc_id", "text")


def _keys(min_key_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = as_bytes(batch.column("text"))
            words = find_words(texts)
            breaks = np.concatenate(([0], np.cumsum(texts.data == 0x0A)))
            line = breaks[words.start]
            first = np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | (words.row[1:] != words.row[:-1])))
            first = first[: len(line)]
            last = np.append(first[1:], len(line))[: len(first)] - 1
            key = Runs(words.start[first], words.end[last], words.row[first], texts.at)
            chars = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
            long_enough = chars[key.end] - chars[key.start] >= min_key_chars
            row_id = batch.column("row_id").to_numpy()[key.row]
            position = line[first] - breaks[texts.at[key.row]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[long_enough]) for x in (fingerprints(texts, key).view(np.int64), row_id, position)],
                ["hash", "row_id", "position"],
            )

    return keys


def line_keys(docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``hash, row_id, position`` for each line with a key of enough characters."""
    rows = docs.select(_row_id().alias("row_id"), "text")
    return rows.mapInArrow(_keys(max(1, min_key_chars)), "hash long, row_id long, position long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of a hash: its number of documents and first line.

    A run may go on in the next batch; what is open is carried over.
    """
    names = ["hash", "documents", "row_id", "position"]
    kinds = [pa.int64()] * 4
    carried = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, row, position = (batch.column(i).to_numpy() for i in range(3))
        new_key = np.append(True, key[1:] != key[:-1])
        new_document = new_key | np.append(True, row[1:] != row[:-1])
        at = np.flatnonzero(new_key)
        documents = np.add.reduceat(new_document.astype(np.int64), at)
        first_row, first_position = row[at].copy(), position[at].astype(np.int64)
        head = []
        if carried is not None and carried[0] == key[0]:
            documents[0] += carried[1] - (carried[4] == row[0])
            first_row[0], first_position[0] = carried[2], carried[3]
        elif carried is not None:
            head = [carried[:4]]
        columns = [key[at], documents, first_row, first_position]
        carried = (*(int(c[-1]) for c in columns), int(row[-1]))
        done = [np.concatenate((np.array([h[i] for h in head], np.int64), c[:-1])) for i, c in enumerate(columns)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(done, kinds)], names=names)
    if carried is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(carried, kinds)], names=names)


def shared_lines(keys: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``hash, first_row, first_position`` of the keys that enough documents hold."""
    partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    streamed = (
        keys.repartitionByRange(partitions, "hash", "row_id")
        .sortWithinPartitions("hash", "row_id", "position")
        .mapInArrow(_runs, "hash long, documents long, row_id long, position long")
    )
    return (
        streamed.groupBy("hash")
        .agg(F.sum("documents").alias("documents"), F.min(F.struct("row_id", "position")).alias("first"))
        .where(F.col("documents") >= min_documents)
        .select("hash", F.col("first.row_id").alias("first_row"), F.col("first.position").alias("first_position"))
    )


def _bitmap(dropped: np.ndarray) -> bytes:
    keep = np.ones(int(dropped.max()) // 8 * 8 + 8, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes(), 1)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dropped = batch.column("dropped")
        at, values = dropped.offsets.to_numpy(), dropped.values.to_numpy()
        maps = [_bitmap(values[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("row_id"), pa.array(maps, pa.binary())], ["row_id", "keep"])


def keep_bitmaps(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_key_chars: int = MIN_KEY_CHARS,
    keep_first: bool = False,
) -> DataFrame:
    """``row_id, keep`` for each document that loses a line.

    ``keep`` is a zlib-compressed bitmap with one bit per line, in whole bytes
    up to the last line dropped.  With ``keep_first``, the first occurrence of a key stays.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keys = line_keys(docs, min_key_chars)
    dropped = keys.join(broadcast_if_small(shared_lines(keys, min_documents).checkpoint()), "hash")
    if keep_first:
        dropped = dropped.where("row_id != first_row or position != first_position")
    return (
        dropped.groupBy("row_id")
        .agg(F.collect_set("position").alias("dropped"))
        .mapInArrow(_bitmaps, "row_id long, keep binary")
    )


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut ``text`` by the bitmap after it, and add the two line counts."""
    for batch in batches:
        texts, total, lost = [], [], []
        for text, keep in zip(*(column.to_pylist() for column in batch.columns[-2:])):
            if keep is None:
                total.append(1 + text.count("\n") if text else 1)
                lost.append(0)
                texts.append(text)
                continue
            lines = text.split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).astype(bool)
            bits = np.append(bits, np.ones(max(0, len(lines) - len(bits)), bool))[: len(lines)]
            total.append(len(lines))
            lost.append(int((~bits).sum()))
            texts.append("\n".join(line for line, bit in zip(lines, bits) if bit))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(lost, pa.int64())],
            [*batch.schema.names[:-2], "text", "n_lines", "n_dropped"],
        )


def drop_shared_lines(docs: DataFrame, **rules) -> DataFrame:
    """``docs`` with its shared lines gone, plus ``n_lines`` and ``n_dropped``.

    A null text stays null and, like an empty one, counts as one empty line.
    Rows that repeat a ``doc_id`` and its text count as one document and lose
    the same lines.  Other columns pass through; ``rules`` are the parameters
    of :func:`keep_bitmaps`.
    """
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    marked = docs.select(*others, F.col("text").cast("string").alias("text"))
    lines_of, keep = free_name(marked, "lines_of"), free_name(marked, "keep")
    bitmaps = keep_bitmaps(marked, **rules).toDF(lines_of, keep)
    joined = marked.join(bitmaps, _row_id() == F.col(lines_of), "left").select(*others, "text", keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema.fields[:-1])
    return joined.mapInArrow(_apply, f"{schema}, n_lines long, n_dropped long")


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of the kept text for each stored document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
