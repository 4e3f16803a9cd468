"""Quality rules: fixed limits on simple counts, then a trained classifier.

The classifier is a logistic regression over hashed word and character n-grams,
fitted on labelled documents and calibrated to probabilities on rows it was not
fitted on.  It is fitted in one task on at most ``MAX_LABELLED`` labelled rows,
so its cost and size are the same for any corpus.  Every document is then
scored against the fixed threshold ``MIN_PROBABILITY``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text import (
    BYTE_CODE,
    Bytes,
    Runs,
    as_bytes,
    find_words,
    fingerprints,
    mix,
    powers,
    runs,
    slices,
    windows,
    within_texts,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

MAX_LABELLED = 4000
MIN_PROBABILITY = 0.5
FEATURE_BITS = 18
CHARACTERS = 4
_STEPS = 150
_FIT_SHARE = 0.8

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_LETTER_START = (np.arange(256) & 0xC0) != 0x80


class Model(NamedTuple):
    """Feature weights, and the slope and offset that turn a score into a probability."""

    weights: np.ndarray
    slope: float
    offset: float


def _per_text(texts: Bytes, marked: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    return np.diff(np.concatenate(([0], np.cumsum(marked)))[texts.at])


def _first_seen(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: is it the first of its kind in its text, and is it the only one?"""
    keys = within_texts(values, row)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    opens = np.ones(len(keys), bool)
    opens[1:] = ordered[1:] != ordered[:-1]
    closes = np.append(opens[1:], True)[: len(keys)]
    first, only = np.empty(len(keys), bool), np.empty(len(keys), bool)
    first[order], only[order] = opens, opens & closes
    return first, only


def base_counts(texts: Bytes, found: Runs) -> dict[str, np.ndarray]:
    """Simple counts for each text; words and lines repeat only in the same case."""
    words = fingerprints(texts, found, exact_case=True)
    n = len(texts.at) - 1
    in_word = np.zeros(len(texts.data) + 1, np.int8)
    in_word[found.start] += 1
    in_word[found.end] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)

    lines = runs(texts, texts.data != 0x0A)
    worded = np.concatenate(([0], np.cumsum(in_word)))
    has_word = worded[lines.end] > worded[lines.start]
    first_line, _ = _first_seen(fingerprints(texts, lines, exact_case=True)[has_word], lines.row[has_word])

    value, first = windows(words, found.row, REPEAT_WINDOW)
    _, only = _first_seen(value, found.row[first])
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, first[~only], 1)
    np.add.at(cover, first[~only] + REPEAT_WINDOW, -1)
    repeated = np.cumsum(cover[:-1]) > 0
    return {
        "n_words": np.diff(found.at),
        "word_chars": _per_text(texts, in_word & _LETTER_START[texts.data]),
        "n_symbols": _per_text(texts, _SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(lines.row[has_word][~first_line], minlength=n),
        "n_repeat_words": np.bincount(found.row[repeated], minlength=n),
    }


def features(texts: Bytes, found: Runs, words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed words, word pairs and character n-grams, each as (feature, text)."""
    shift = np.uint64(64 - FEATURE_BITS)
    pairs, first = windows(words, found.row, 2)
    codes = BYTE_CODE[texts.data]
    n = max(0, len(codes) - CHARACTERS + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(CHARACTERS):
        grams += codes[k : k + n] * powers(CHARACTERS)[k]
    row = np.repeat(np.arange(len(texts.at) - 1), np.diff(texts.at))
    inside = row[:n] == row[CHARACTERS - 1 :] if n else np.empty(0, bool)
    return [
        ((words >> shift).astype(np.int64), found.row),
        ((mix(pairs) >> shift).astype(np.int64), found.row[first]),
        ((mix(grams[inside]) >> shift).astype(np.int64), row[:n][inside]),
    ]


def _scores(weights: np.ndarray, parts: list[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    """The mean weight of each kind of feature, summed over the kinds."""
    total = np.full(n, float(weights[-1]))
    for feature, row in parts:
        many = np.bincount(row, minlength=n)
        total += np.bincount(row, weights[feature], minlength=n) / np.maximum(many, 1)
    return total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _weighed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each feature of each text with its share of the text's features of that kind.

    Texts are taken a slice at a time, since their n-grams need many times their size.
    """
    size, at = 1 << FEATURE_BITS, 0
    columns: tuple[list[np.ndarray], ...] = ([], [], [])
    for piece in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
        held = as_bytes(piece.column("text"))
        found = find_words(held)
        for feature, row in features(held, found, fingerprints(held, found)):
            key, times = np.unique(row * size + feature, return_counts=True)
            many = np.maximum(np.bincount(row, minlength=piece.num_rows), 1)
            for column, part in zip(columns, (key % size, key // size + at, times / many[key // size])):
                column.append(part)
        at += piece.num_rows
    return tuple(np.concatenate(column) if column else np.empty(0, np.int64) for column in columns)


def fit(texts: pa.Array, good: np.ndarray) -> Model:
    """Fit on the first ``_FIT_SHARE`` of the rows and calibrate on the rest."""
    cut, size = int(len(good) * _FIT_SHARE), 1 << FEATURE_BITS
    f, r, v = _weighed_features(texts[:cut])
    # Both classes weigh the same, whatever their numbers.
    share = good[:cut].mean()
    balance = np.where(good[:cut], 0.5 / share, 0.5 / (1 - share)) / cut
    weights, gathered = np.zeros(size + 1), np.full(size + 1, 1e-12)
    for _ in range(_STEPS):
        wrong = (_sigmoid(np.bincount(r, v * weights[f], minlength=cut) + weights[-1]) - good[:cut]) * balance
        slope = np.append(np.bincount(f, v * wrong[r], minlength=size), wrong.sum())
        gathered += slope**2
        weights -= 0.5 * slope / np.sqrt(gathered)
    f, r, v = _weighed_features(texts[cut:])
    score = np.bincount(r, v * weights[f], minlength=len(good) - cut) + weights[-1]
    return Model(weights.astype(np.float32), *_calibrate(score, good[cut:]))


def _calibrate(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through held-out scores.

    The targets are drawn in from 0 and 1 by the class sizes, so that classes
    without overlap still give a finite curve.
    """
    yes, no = good.sum(), (~good).sum()
    target = np.where(good, (yes + 1) / (yes + 2), 1 / (no + 2))
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = _sigmoid(slope * score + offset)
        w = p * (1 - p) + 1e-9
        grad = np.array([((p - target) * score).sum(), (p - target).sum()])
        curve = np.array([[(w * score**2).sum(), (w * score).sum()], [(w * score).sum(), w.sum()]])
        step = np.linalg.solve(curve + 1e-6 * np.eye(2), grad)
        slope, offset = slope - step[0], offset - step[1]
        if np.abs(step).max() < 1e-8:
            break
    return float(slope), float(offset)


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held).sort_by("turn")
    good = rows.column("quality").to_numpy() == 1
    cut = int(len(good) * _FIT_SHARE)
    if any(len(set(part)) < 2 for part in (good[:cut], good[cut:])):
        return
    model = fit(rows.column("text").combine_chunks(), good)
    yield pa.RecordBatch.from_pydict(
        {"weights": [model.weights.tobytes()], "slope": [model.slope], "offset": [model.offset]}
    )


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model | None:
    """Fit the classifier on up to ``max_labelled`` labelled documents.

    The rows are those with the lowest hash of their id.  Ids labelled both
    ways are left out.  Without enough rows of both classes there is no model.
    """
    labelled = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").cast("int").alias("quality"), F.max("quality").alias("high"))
        .where("quality = high")
        .select("doc_id", "quality", F.xxhash64("doc_id").alias("turn"))
        .orderBy("turn")
        .limit(max_labelled)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = texts.join(F.broadcast(labelled), "doc_id").groupBy("turn").agg(
        F.first("quality").alias("quality"), F.min("text").alias("text")
    )
    row = rows.coalesce(1).mapInArrow(_fit_rows, "weights binary, slope double, offset double").first()
    return row and Model(np.frombuffer(row.weights, np.float32), row.slope, row.offset)


def _verdicts(texts: pa.Array, model: Model | None) -> dict[str, pa.Array]:
    """The counts, the two verdicts and the probability for each text."""
    held = as_bytes(texts)
    found = find_words(held)
    counts = base_counts(held, found)
    failed = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    p = np.ones(len(texts))
    if model is not None:
        score = _scores(model.weights, features(held, found, fingerprints(held, found)), len(texts))
        p = _sigmoid(model.slope * score + model.offset)
    return {name: pa.array(count, pa.int64()) for name, count in counts.items()} | {
        "base_failed": pa.array(failed),
        "kept": pa.array(~failed & (p >= MIN_PROBABILITY)),
        "probability": pa.array(p),
    }


def judge_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """Counts, limits and verdict for every row of ``docs``.

    A null or empty text has no words and fails the limits.  Without a model
    only the limits decide.  Only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            verdicts = _verdicts(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | verdicts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean, probability double",
    )


def only_good(docs: DataFrame, model: Model | None) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(_verdicts(batch.column("text"), shared.value)["kept"])

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the stored ``documents``, with a classifier fitted on ``labels``."""
    docs = read_table(spark, folder, "documents")
    return judge_quality(docs, train(docs, read_table(spark, folder, "labels")))
