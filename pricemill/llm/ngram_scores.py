"""How well the rest of a corpus predicts each document, by stupid backoff.

The score of a word is its count after the words before it, divided by the count
of those words.  If they never met, the context is shortened and the score
multiplied by ``BACKOFF``.  Counts cover all other documents: a document's own
n-grams are taken off, or every document would look familiar.

1. Each block of documents lists its distinct n-grams with their counts, cut
   by hash range into cells.
2. All blocks' parts of a cell meet, are added up, and each block gets back the
   corpus counts of the n-grams it asked for.  A frequent n-gram is one entry
   per block, however often it occurs.
3. The counts meet their block's texts, where each document's words are scored
   and summed.

The documents are read for each of these steps, so they must come from a stored
table, which gives the same blocks each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text import as_bytes, find_words, fingerprints, slices, windows

ORDER = 3
BACKOFF = 0.4
_BLOCK_BYTES = 8 << 20
# With so many bytes of text to a cell, it holds about two million n-grams.
_CELL_BYTES = 8 << 20


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and text number of every word."""
    parts, before = [], 0
    for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
        held = as_bytes(part.column(0))
        found = find_words(held)
        parts.append((fingerprints(held, found), found.row + before))
        before += part.num_rows
    return tuple(map(np.concatenate, zip(*parts)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        held = as_bytes(batch.column("text"))
        yield pa.RecordBatch.from_pydict({"bytes": [len(held.data)], "words": [len(find_words(held).start)]})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Blocks of documents, each with a name made from what it holds."""
    for block in slices(batches, size=_BLOCK_BYTES):
        held = as_bytes(block.column("text"))
        name = hashlib.blake2b(np.ascontiguousarray(held.data), digest_size=8)
        name.update(held.at)
        name.update(block.column("doc_id").fill_null(-1).to_numpy())
        yield int.from_bytes(name.digest(), "little", signed=True), block


def _pack(values: np.ndarray) -> bytes:
    """Values as bytes of equal weight side by side, compressed, after their number of bytes."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(held: bytes, kind: type) -> np.ndarray:
    packed = pa.decompress(held[8:], int.from_bytes(held[:8], "little"), "zstd")
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _ask(order: int, cell_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, block in _blocks(batches):
            words, row = _words(block.column("text"))
            grams = np.concatenate([windows(words, row, n)[0] for n in range(1, order + 1)])
            grams, counts = np.unique(grams, return_counts=True)
            # Sorted n-grams are stored by their distances, which are smaller numbers.
            cells = (grams >> np.uint64(64 - cell_bits)).astype(np.int32) if cell_bits else np.zeros(len(grams), np.int32)
            at = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))[: len(grams)]
            ends = np.append(at[1:], len(grams))[: len(at)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(cells[at]),
                    pa.array(np.full(len(at), name)),
                    pa.array([_pack(np.diff(grams[a:b], prepend=np.uint64(0))) for a, b in zip(at, ends)], pa.binary()),
                    pa.array([_pack(counts[a:b].astype(np.uint32)) for a, b in zip(at, ends)], pa.binary()),
                ],
                ["cell", "block", "grams", "counts"],
            )

    return ask


def _answer(cell: pa.Table) -> pa.Table:
    """Add up one cell's counts and give each block those of its n-grams."""
    grams = [np.cumsum(_unpack(g, np.uint64), dtype=np.uint64) for g in cell.column("grams").to_pylist()]
    counts = [_unpack(c, np.uint32) for c in cell.column("counts").to_pylist()]
    known, place = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(place, np.concatenate(counts), len(known)).astype(np.uint64)[place]
    ends = np.cumsum([len(g) for g in grams])
    answers = [_pack(part) for part in np.split(totals, ends[:-1])]
    return pa.table(
        {"block": cell.column("block"), "cell": cell.column("cell"), "held": pa.array(answers, pa.binary())}
    )


def _send_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for name, block in _blocks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(block)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([-1], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
            ["block", "cell", "held"],
        )


def _places(grams: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram's place among the distinct ones, and how often its own text has it.

    Texts must come one after the other for each length of n-gram.  One stable
    sort then brings equal n-grams together, those of one text side by side.
    """
    order = np.argsort(grams, kind="stable")
    gram, text = grams[order], row[order]
    new = np.append(True, gram[1:] != gram[:-1])[: len(gram)]
    run = np.cumsum(new | np.append(True, text[1:] != text[:-1])[: len(gram)]) - 1
    place, own = np.empty_like(order), np.empty_like(order)
    place[order] = np.cumsum(new) - 1
    own[order] = np.bincount(run)[run]
    return place, own


def score_texts(texts: pa.Array, totals: np.ndarray, n_words: int, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text and the sum of their log10 scores.

    ``totals`` holds the corpus counts of the distinct n-grams of all ``texts``,
    in the order of their fingerprints, and ``n_words`` is the corpus size.  A
    word that no other document has counts as seen once, one backoff step below
    the known words.
    """
    words, row = _words(texts)
    found = [windows(words, row, n) for n in range(1, order + 1)]
    place, own = _places(np.concatenate([grams for grams, _ in found]), np.concatenate([row[first] for _, first in found]))
    if place.max(initial=-1) + 1 != len(totals):
        raise RuntimeError("the documents changed while they were scored")
    elsewhere = np.maximum(totals.astype(np.int64)[place] - own, 0)
    many = np.bincount(row, minlength=len(texts))
    others = np.maximum(n_words - many[row], 1).astype(float)
    score = np.log10(BACKOFF / others)
    context, done = others, 0
    for n, (_, first) in enumerate(found, 1):
        count = np.zeros(len(words))
        count[first + n - 1] = elsewhere[done : done + len(first)]
        done += len(first)
        seen = count > 0
        if n > 1:
            # A shorter context costs one step only where a longer one exists.
            score[first + n - 1] += np.log10(BACKOFF)
        score[seen] = np.log10(count[seen] / context[seen])
        context = np.append(0.0, count[:-1])
        context[np.append(True, row[1:] != row[:-1])[: len(row)]] = 0
    return many, np.bincount(row, score, minlength=len(texts))


def _score(n_words: int, order: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def finish(documents: list[bytes], answers: list[bytes]) -> Iterator[pa.RecordBatch]:
        if not documents:
            return
        totals = np.concatenate([_unpack(a, np.uint64) for a in answers] or [np.empty(0, np.uint64)])
        for held in documents:
            for block in pa.ipc.open_stream(held):
                many, score = score_texts(block.column("text"), totals, n_words, order)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(many, pa.int64()), pa.array(score)],
                    ["doc_id", "n_words", "log10_score"],
                )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream rows sorted by block and cell: first the texts, then the counts."""
        current, documents, answers, last = None, [], [], -1
        for batch in batches:
            for name, cell, held in zip(*(column.to_pylist() for column in batch.columns)):
                if name != current:
                    yield from finish(documents, answers)
                    current, documents, answers, last = name, [], [], -1
                if cell == -1:
                    documents.append(held)
                elif cell != last:
                    # Equal blocks share a name and got the same counts.
                    answers.append(held)
                    last = cell
        yield from finish(documents, answers)

    return score


def ngram_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id, n_words, log10_score, mean_log10_score`` for every row of ``docs``.

    ``log10_score`` is the sum over the words of a text.  A null text, or one
    without words, has 0 words, a sum of 0 and no mean.  Of repeated rows, each
    counts as another document.  Only ``doc_id`` and ``text`` are read.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.select("text").mapInArrow(_measure, "bytes long, words long").agg(F.sum("bytes"), F.sum("words")).first()
    n_bytes, n_words = (x or 0 for x in size)
    cell_bits = min(30, (n_bytes // _CELL_BYTES).bit_length())
    answers = (
        docs.mapInArrow(_ask(order, cell_bits), "cell int, block long, grams binary, counts binary")
        .groupBy("cell")
        .applyInArrow(_answer, "block long, cell int, held binary")
    )
    return (
        docs.mapInArrow(_send_texts, "block long, cell int, held binary")
        .unionByName(answers)
        .repartition(partitions, "block")
        .sortWithinPartitions("block", "cell")
        .mapInArrow(_score(n_words, order), "doc_id long, n_words long, log10_score double")
        .withColumn("mean_log10_score", F.when(F.col("n_words") > 0, F.col("log10_score") / F.col("n_words")))
    )


def document_ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stored ``documents`` against each other."""
    return ngram_scores(read_table(spark, folder, "documents"))
