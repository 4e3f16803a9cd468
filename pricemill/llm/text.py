"""Words and word windows of many texts at once, as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased.  Texts come as Arrow columns,
and every step works on all words of a slice together.  Words and windows are
compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(2024)
BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
BYTE_CODE[ord("A") : ord("Z") + 1] = BYTE_CODE[ord("a") : ord("z") + 1]
_EXACT_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the fingerprint base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 2 * len(_powers)), _BASE, np.uint64)
        grown[0] = 1
        _powers = np.cumprod(grown, dtype=np.uint64)
    return _powers[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def within_texts(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Values that are equal only where both the given ones and their texts are."""
    return mix(values + row.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))


class Bytes(NamedTuple):
    """UTF-8 bytes of texts laid end to end; text ``i`` is ``data[at[i]:at[i + 1]]``."""

    data: np.ndarray
    at: np.ndarray


def as_bytes(texts: pa.Array) -> Bytes:
    """The bytes of a string column; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[at[0] : at[-1]] if held else np.empty(0, np.uint8)
    return Bytes(data, at - at[0])


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``size`` bytes of text, or one text."""
    for batch in batches:
        ends = np.cumsum(np.diff(as_bytes(batch.column(column)).at))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class Runs(NamedTuple):
    """Runs of bytes: ``start``, ``end`` and the ``row`` each is in, with ``at`` as in Bytes."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    at: np.ndarray


def runs(texts: Bytes, inside: np.ndarray) -> Runs:
    """The longest runs of bytes marked in ``inside``; none crosses from text to text."""
    n = len(texts.data)
    edge = np.zeros(n + 1, bool)
    edge[texts.at] = True
    before = np.concatenate(([False], inside[:-1])) if n else inside
    after = np.concatenate((inside[1:], [False])) if n else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    row = np.searchsorted(texts.at, start, "right") - 1
    return Runs(start, end, row, np.searchsorted(row, np.arange(len(texts.at))))


def find_words(texts: Bytes) -> Runs:
    return runs(texts, _IN_WORD[texts.data])


def fingerprints(texts: Bytes, found: Runs, exact_case: bool = False) -> np.ndarray:
    """One fingerprint for each run of bytes."""
    if not len(found.start):
        return np.empty(0, np.uint64)
    size = found.end - found.start
    first = np.concatenate(([0], np.cumsum(size)[:-1]))
    offset = np.arange(int(size.sum())) - np.repeat(first, size)
    values = (_EXACT_CODE if exact_case else BYTE_CODE)[texts.data[np.repeat(found.start, size) + offset]]
    return mix(np.add.reduceat(values * powers(int(size.max()))[offset], first) + size.astype(np.uint64))


def windows(words: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every ``width`` consecutive words of one text, and their first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = np.flatnonzero(row[:n] == row[width - 1 :])
    value = np.zeros(len(first), np.uint64)
    for k in range(width):
        value = value * _BASE + words[first + k]
    return mix(value + np.uint64(width)), first


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's sorted set of ``width``-word shingles.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words, or a null one, has none.
    """
    held = as_bytes(texts)
    found = find_words(held)
    words = fingerprints(held, found)
    value, first = windows(words, found.row, width)
    cut = np.searchsorted(found.row[first], np.arange(len(texts) + 1))
    out = []
    for i in range(len(texts)):
        a, b = found.at[i], found.at[i + 1]
        if 0 < b - a < width:
            out.append(windows(words[a:b], found.row[a:b], int(b - a))[0])
        else:
            out.append(np.unique(value[cut[i] : cut[i + 1]]))
    return out
