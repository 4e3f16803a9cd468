"""How many tokens a tokenizer makes of each text, without making them.

Text is cut before every space, each space written as ``▁``, and a ``▁`` put
before the text unless it begins with one.  Within such a word, an
Aho-Corasick automaton lists every vocabulary piece that ends at each
character.  The best way to reach a character is the highest sum of piece
scores; of equal sums, the one with the longest last piece.  Only that sum and
its number of pieces are carried on, so there is no path to walk back.  A
character that no piece covers alone can be written as its UTF-8 bytes, one
token each.

A BPE vocabulary has merge ranks for scores, and their sum means nothing.  There
the pass carries the last piece instead: a piece may follow it if merging would
leave the two apart.  At each character that holds for one piece alone, so the
count is that of the merges.

Words repeat, so each distinct word of a batch is counted once.  Merges also never
cross two characters that stand side by side in no piece, such as a letter and a
comma, so a BPE word is cut there and its parts, which repeat more, are counted.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text import slices

VOCABULARY_FILE = "piece_bpe_32k.model"
# How far an uncovered character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
_MAX_REMEMBERED = 500_000
_NEVER = float("inf")


def model_path(path: str | None = None) -> str:
    """``path``, or the model file in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def has_merge_ranks(path: str | None = None) -> bool:
    """Whether a model file holds a BPE vocabulary."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path(path), "rb") as held:
        model.ParseFromString(held.read())
    return model.trainer_spec.model_type == model.trainer_spec.BPE


def read_pieces(path: str | None = None) -> dict[str, float]:
    """Pieces and scores of a model file, by default in ``TOKENIZER_DIR``.

    Control and byte pieces never match text and are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path(path))
    return {
        model.id_to_piece(i): model.get_score(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))
    }


def _matches(pieces: dict[str, object]) -> Callable[[str], Iterable[tuple[int, object]]]:
    """Lists the last place and the value of each piece in a word."""
    automaton = ahocorasick.Automaton()
    for piece, value in pieces.items():
        automaton.add_word(piece, value)
    if not pieces:
        return lambda word: ()
    automaton.make_automaton()
    return automaton.iter


class Counter:
    """Counts the tokens of words over one vocabulary and remembers them."""

    def __init__(self, pieces: dict[str, float]):
        self.matches = _matches({piece: (len(piece), score) for piece, score in pieces.items()})
        self.single = {piece for piece in pieces if len(piece) == 1}
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        best, pieces = [float("-inf")] * (len(word) + 1), [0] * (len(word) + 1)
        best[0], done = 0.0, 0

        def close(end: int) -> None:
            """Let the last character stand alone once all pieces that end there are seen."""
            for i in range(done, end):
                if word[i] not in self.single and best[i] + self.unknown > best[i + 1]:
                    best[i + 1] = best[i] + self.unknown
                    pieces[i + 1] = pieces[i] + len(word[i].encode())

        # Longer pieces come first at each end, so an equal sum never replaces them.
        for last, (size, score) in self.matches(word):
            if done < last:
                close(last)
                done = last
            start = last + 1 - size
            if best[start] + score > best[last + 1]:
                best[last + 1] = best[start] + score
                pieces[last + 1] = pieces[start] + 1
        close(len(word))
        return pieces[-1]

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null or empty text has none."""
        spaced = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "▁", " ")
        words = pc.split_pattern(spaced, " ")
        numbered = words.flatten().dictionary_encode()
        if len(self.known) > _MAX_REMEMBERED:
            self.known.clear()
        counts = np.empty(len(numbered.dictionary), np.int64)
        for i, word in enumerate(numbered.dictionary.to_pylist()):
            found = self.known.get(word)
            if found is None:
                found = self.known[word] = self.count("▁" + word)
            counts[i] = found
        total = np.concatenate(([0], np.cumsum(counts[numbered.indices.to_numpy()])))
        ends = np.concatenate(([0], np.cumsum(words.value_lengths().to_numpy())))
        # A text that begins with a space gets no further mark before it.
        extra = pc.starts_with(spaced, " ").to_numpy(zero_copy_only=False) * self.count("▁")
        return np.where(pc.equal(spaced, "").to_numpy(zero_copy_only=False), 0, np.diff(total[ends]) - extra)


def parts_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Cuts a word wherever no piece could hold the characters on both sides.

    Characters that are neighbours in some piece are of one group, and so are
    their neighbours; a part is a run of one group, or one character of none.
    """
    group: dict[str, set[str]] = {}
    for one, two in {pair for piece in pieces for pair in zip(piece, piece[1:]) if "▁" not in pair}:
        small, large = sorted((group.setdefault(one, {one}), group.setdefault(two, {two})), key=len)
        if small is not large:
            large |= small
            group.update(dict.fromkeys(small, large))
    groups = {id(held): held for held in group.values()}.values()
    runs = ["[" + "".join(map(re.escape, sorted(held))) + "]+" for held in sorted(groups, key=len, reverse=True)]
    return re.compile("|".join([*runs, "."]), re.DOTALL)


class _Followers(dict):
    """For each piece that may come after ``last``, what may follow that one in turn."""

    def __init__(self, counter: MergeCounter, last: str):
        self.counter, self.last = counter, last

    def __missing__(self, piece: str) -> _Followers | None:
        self[piece] = found = self.counter.follow(self.last, piece)
        return found


class MergeCounter:
    """Counts the tokens that merging the best-ranked neighbours leaves.

    Pieces hold a ``▁`` only as their first character or as a run of it, and runs
    merge last.  So words are counted apart, and each run of spaces takes in the
    ``▁`` of the word after it if that stands alone.
    """

    def __init__(self, pieces: dict[str, float]):
        self.matches = _matches({piece: piece for piece in pieces if "▁▁" not in piece})
        self.single = {piece for piece in pieces if len(piece) == 1}
        self.known: dict[str, int] = {}
        self.rank = {p: -s for p, s in pieces.items()}
        self.edges: dict[str, tuple[list[str], list[str]] | None] = {}
        self.followers: dict[str, _Followers] = {}
        self.opening = _Followers(self, "")
        self.runs: dict[int, int] = {}
        self.cut = parts_pattern(pieces).findall
        self.parts: dict[str, int] = {}

    def _edges(self, piece: str) -> tuple[list[str], list[str]] | None:
        """What stood first and last in a piece while it was merged; None if it never is."""
        if piece not in self.edges:
            parts, first, last = list(piece), [piece[0]], [piece[-1]]
            while len(parts) > 1:
                rank, i = min((self.rank.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == _NEVER:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                if i == 0:
                    first.append(parts[0])
                if i == len(parts) - 1:
                    last.append(parts[-1])
            self.edges[piece] = (first, last) if len(parts) == 1 else None
        return self.edges[piece]

    def _stay_apart(self, one: str, two: str) -> bool:
        """Whether no merge ever joins the end of ``one`` with the start of ``two``."""
        ends, starts = self._edges(one)[1], self._edges(two)[0]
        i = k = 0
        while True:
            left = self.rank[ends[i + 1]] if i + 1 < len(ends) else _NEVER
            right = self.rank[starts[k + 1]] if k + 1 < len(starts) else _NEVER
            across = self.rank.get(ends[i] + starts[k], _NEVER)
            # Of equal ranks the left one merges first.
            if across < left and across <= right and across != _NEVER:
                return False
            if left == right == _NEVER:
                return True
            i, k = (i + 1, k) if left <= right else (i, k + 1)

    def follow(self, last: str, piece: str) -> _Followers | None:
        """What may follow ``piece``, or None if it can't stand after ``last``."""
        if not self._edges(piece) or last and not self._stay_apart(last, piece):
            return None
        if piece not in self.followers:
            self.followers[piece] = _Followers(self, piece)
        return self.followers[piece]

    def count(self, word: str) -> int:
        """Twice the tokens of a word, and one more if its ``▁`` is one of them."""
        after: list[_Followers | None] = [None] * (len(word) + 1)
        after[0], tokens, done = self.opening, [0] * (len(word) + 1), 0
        covered = self.single.issuperset(word)

        def close(end: int) -> None:
            """Write characters that are no pieces as their bytes."""
            for i in range(done, end):
                if word[i] not in self.single:
                    after[i + 1], tokens[i + 1] = self.opening, tokens[i] + 2 * len(word[i].encode())

        for end, piece in self.matches(word):
            if not covered and done < end:
                close(end)
                done = end
            end += 1
            if after[end] is None:
                start = end - len(piece)
                before = after[start]
                if before is not None and (found := before[piece]) is not None:
                    after[end] = found
                    tokens[end] = tokens[start] + (3 if piece == "▁" else 2)
        if not covered:
            close(len(word))
        return tokens[-1]

    def _of_word(self, word: str) -> int:
        """As ``count``, with a ``▁`` before the word, part by part."""
        first, *others = self.cut(word)
        total = 0
        for part in ("▁" + first, *others):
            found = self.parts.get(part)
            if found is None:
                found = self.parts[part] = self.count(part)
            total += found
        return total

    def _run(self, spaces: int) -> int:
        """Tokens of a run of ``▁``, which merges from the left."""
        if spaces not in self.runs:
            sizes: list[int] = []
            for _ in range(spaces):
                sizes.append(1)
                while len(sizes) > 1 and "▁" * (sizes[-1] + sizes[-2]) in self.rank:
                    sizes[-2:] = [sizes[-1] + sizes[-2]]
            self.runs[spaces] = len(sizes)
        return self.runs[spaces]

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null or empty text has none."""
        spaced = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "▁", " ")
        words = pc.split_pattern(spaced, " ")
        numbered = words.flatten().dictionary_encode()
        if len(self.known) > _MAX_REMEMBERED:
            self.known.clear()
        if len(self.parts) > _MAX_REMEMBERED:
            self.parts.clear()
            self.followers.clear()
            self.opening.clear()
        distinct = numbered.dictionary.to_pylist()
        for word in distinct:
            if word not in self.known:
                self.known[word] = self._of_word(word) if word else 3
        found = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        number, text = numbered.indices.to_numpy(), np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy())
        tokens, alone, empty = found[number] >> 1, found[number] & 1 == 1, np.array([not w for w in distinct], bool)[number]
        # A mark that stands alone joins those before it, with nothing between them.
        joins = np.append(False, empty[:-1] & (text[1:] == text[:-1]))[: len(text)]
        opens = alone & ~joins
        sizes, which = np.unique(np.bincount(np.cumsum(opens)[alone] - 1), return_inverse=True)
        runs = np.array([self._run(int(size)) for size in sizes], np.int64)[which]
        total = np.bincount(text, tokens - alone, len(texts)) + np.bincount(text[opens], runs, len(texts))
        return np.where(pc.equal(spaced, "").to_numpy(zero_copy_only=False), 0, total.astype(np.int64))


def count_tokens(docs: DataFrame, pieces: dict[str, float], merge_ranks: bool = False) -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``docs``.

    ``merge_ranks`` says that the scores of ``pieces`` are those of a BPE
    vocabulary.  A null or empty text has no tokens, repeated rows have equal
    counts, and only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = (MergeCounter if merge_ranks else Counter)(shared.value)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counter.of_texts(batch.column("text")))], ["doc_id", "n_tokens"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_tokens long"
    )


def document_token_counts(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts of the stored ``documents``."""
    docs = read_table(spark, folder, "documents")
    return count_tokens(docs, read_pieces(vocabulary_file), has_merge_ranks(vocabulary_file))
