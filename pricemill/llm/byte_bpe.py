"""Byte-level BPE: texts to token ids and back, by distinct words.

A split pattern cuts texts into words (with their leading space), and each word
is encoded by itself.  A corpus repeats its words, so every distinct word is
encoded once:

1. Each Arrow batch of documents is a block.  The block's words are numbered,
   and the block keeps its documents as lists of those numbers.
2. The distinct words of all blocks are shuffled by word and sorted.  A task
   meets all blocks' copies of a word in a row, encodes the first, and returns
   the ids under the block and the word's number there.
3. Ids and documents meet by block and are put together in order.

A frequent word is thus one row per block, not one per occurrence.  The
documents are cut twice, once for their words and once for their numbers, so
they must come from a stored table, which gives the same batches each time.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text import as_bytes

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# \s stands for all Unicode white space, which Java needs (?U) for.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_OUT_BYTES = 4 << 20


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The token bytes and ids of a rank file, by default in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _id_type(n_ids: int) -> type:
    """The smallest type that holds every id; most of what is shuffled is ids."""
    return np.uint16 if n_ids <= 1 << 16 else np.int32


def _by_frequency(numbered: pa.DictionaryArray) -> pa.DictionaryArray:
    """Number words from the most frequent on, so that most numbers are small and pack well."""
    numbers = numbered.indices.to_numpy()
    order = np.argsort(-np.bincount(numbers, minlength=len(numbered.dictionary)), kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return pa.DictionaryArray.from_arrays(pa.array(place[numbers]), numbered.dictionary.take(pa.array(order)))


def _numbered(batch: pa.RecordBatch) -> tuple[int, pa.DictionaryArray]:
    """A batch's words, numbered, and a name for the block made from what it holds."""
    words = batch.column("words")
    numbered = _by_frequency(words.flatten().dictionary_encode())
    held = hashlib.blake2b(digest_size=8)
    for part in (batch.column("doc_id").fill_null(-1), words.value_lengths().fill_null(0), numbered.indices):
        held.update(np.ascontiguousarray(part.to_numpy(zero_copy_only=False)))
    for part in as_bytes(numbered.dictionary):
        held.update(np.ascontiguousarray(part))
    return int.from_bytes(held.digest(), "little", signed=True), numbered


def _by_block(
    make: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``make`` to each batch with rows.

    A block takes many times what is returned of it.  Arrow would keep that
    memory for as long as the Python process waits for further tasks.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield make(batch)
            del batch
            pa.default_memory_pool().release_unused()

    return blocks


@_by_block
def _distinct_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    block, numbered = _numbered(batch)
    words = numbered.dictionary
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(words), block)), pa.array(np.arange(len(words), dtype=np.int32)), words],
        ["block", "number", "word"],
    )


@_by_block
def _numbered_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row per block: its documents as lists of word numbers, compressed."""
    block, numbered = _numbered(batch)
    sizes = batch.column("words").value_lengths().fill_null(0).to_numpy()
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    documents = pa.Table.from_arrays(
        [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), numbered.indices)], ["doc_id", "numbers"]
    )
    sink = pa.BufferOutputStream()
    pq.write_table(
        documents,
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding={"doc_id": "PLAIN", "numbers.list.element": "BYTE_STREAM_SPLIT"},
    )
    return pa.RecordBatch.from_pydict(
        {
            "block": pa.array([block], pa.int64()),
            "number": pa.array([-1], pa.int32()),
            "held": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
        }
    )


def _encode_words(ranks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ranks.value
        bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        last, ids, kind = None, b"", _id_type(max(table.values()) + 1)
        for batch in batches:
            runs = pc.run_end_encode(batch.column("word"))
            found = []
            for word in runs.values.to_pylist():
                if word != last:
                    last, ids = word, np.array(bpe._encode_single_piece(word), kind).tobytes()
                found.append(ids)
            sizes = np.diff(np.concatenate(([0], runs.run_ends.to_numpy())))
            held = pa.array(found, pa.binary()).take(pa.array(np.repeat(np.arange(len(found)), sizes)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("number"), held], ["block", "number", "held"]
            )

    return encode


def _written(documents: list[bytes], words: list[pa.Array], kind: type) -> Iterator[pa.RecordBatch]:
    """The documents of a block with each word number replaced by the word's ids."""
    table = pa.concat_arrays(words) if words else pa.array([], pa.binary())
    for held in documents:
        for batch in pq.read_table(pa.BufferReader(held)).to_batches():
            numbers = batch.column("numbers")
            at = numbers.offsets.to_numpy()
            start = 0
            while start < batch.num_rows:
                stop = max(start + 1, int(np.searchsorted(at, at[start] + _OUT_BYTES // 4, "right")) - 1)
                ids = table.take(numbers.values.slice(at[start], at[stop] - at[start]))
                ends = np.frombuffer(ids.buffers()[1], np.int32)[at[start : stop + 1] - at[start]] // np.dtype(kind).itemsize
                values = np.frombuffer(ids.buffers()[2] or b"", kind)[: ends[-1]].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, stop - start),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                    ],
                    ["doc_id", "ids"],
                )
                start = stop


def _assemble(kind: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream rows sorted by block and number: first the documents, then the words."""
        block, documents, words, reached = None, [], [], 0
        for batch in batches:
            blocks, numbers = batch.column("block").to_numpy(), batch.column("number").to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(blocks[1:] != blocks[:-1]) + 1, [len(blocks)]))
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if start == stop:
                    continue
                if blocks[start] != block:
                    yield from _written(documents, words, kind)
                    block, documents, words, reached = blocks[start], [], [], 0
                number, held = numbers[start:stop], batch.column("held").slice(start, stop - start)
                opening = int(np.searchsorted(number, 0))
                documents += held.slice(0, opening).to_pylist()
                # Blocks that are equal to the last row share a name, and each sent its words.
                new = number >= reached
                new[1:] &= number[1:] != number[:-1]
                if new.any():
                    words.append(held.filter(pa.array(new)))
                    reached = int(number[-1]) + 1
        yield from _written(documents, words, kind)
        del documents, words
        pa.default_memory_pool().release_unused()

    return assemble


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``, without special tokens.

    A null or empty text has no ids.  Only ``doc_id`` and ``text`` are read.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    cut = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.regexp_extract_all("text", F.lit("(?U)" + SPLIT_PATTERN), F.lit(0)).alias("words"),
    )
    words = (
        cut.mapInArrow(_distinct_words, "block long, number int, word string")
        .repartition(partitions, "word")
        .sortWithinPartitions("word")
        .mapInArrow(_encode_words(shared), "block long, number int, held binary")
    )
    return (
        cut.mapInArrow(_numbered_documents, "block long, number int, held binary")
        .unionByName(words)
        .repartition(partitions, "block")
        .sortWithinPartitions("block", "number")
        .mapInArrow(_assemble(_id_type(max(ranks.values()) + 1)), "doc_id long, ids array<int>")
    )


def _decode(tokens) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = pa.array(tokens.value, pa.binary())
        for batch in batches:
            ids = batch.column("ids")
            counts = ids.value_lengths().fill_null(0).to_numpy()
            joined = by_id.take(ids.flatten())
            at = np.frombuffer(joined.buffers()[1], np.int32) if len(joined) else np.zeros(1, np.int32)
            ends = at[np.concatenate(([0], np.cumsum(counts)))]
            data = joined.buffers()[2] if len(joined) else pa.py_buffer(b"")
            held = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends.copy()), data])
            yield pa.RecordBatch.from_arrays([*batch.columns, held], [*batch.schema.names, "decoded"])

    return decode_ids


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of its ``ids`` joined in order.

    The token table has one entry per id of the vocabulary, whatever the data.
    """
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(_decode(shared), "doc_id long, ids array<int>, decoded binary")


def document_tokens(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Encode the stored ``documents``, decode them again, and return digests of both."""
    ranks = read_ranks(ranks_file)
    encoded = encode(read_table(spark, folder, "documents"), ranks)
    return decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
