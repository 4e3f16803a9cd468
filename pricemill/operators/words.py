"""Word counting over text lines.

Tokens come from ``posexplode`` over a split array, stop words are removed
with an anti-join against the (size-checked, broadcast) stop list, and counts
are partial aggregates, so a very frequent word or a very large file is
reduced map-side before the shuffle on the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import words as W
from ..runtime import broadcast_if_small
from .ranking import check_k

# Stop lists are small by nature; a larger one is joined with a shuffle instead.
STOP_LIST_BROADCAST_ROWS = 1_000_000


def normalize_stop_list(stop_words: DataFrame) -> DataFrame:
    """Stop entries trimmed and lower-cased, empty ones dropped, each kept once."""
    return (
        stop_words.select(W.normalize_stop_word("word").alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )


def tokenize_words(lines: DataFrame, keys: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """One row per token with its 1-based position among the line's tokens."""
    return lines.select(*keys, F.posexplode(W.tokens("text")).alias("pos", "token")).select(
        *keys, (F.col("pos") + 1).cast("int").alias("pos"), "token"
    )


def _stop_side(stop_list: DataFrame) -> DataFrame:
    return broadcast_if_small(stop_list.select(F.col("word").alias("_stop")), STOP_LIST_BROADCAST_ROWS)


def filter_stop_words(tokens: DataFrame, stop_list: DataFrame, token_col: str = "token") -> DataFrame:
    """Tokens whose lower-cased, edge-punctuation-stripped form is not a stop word."""
    stop = _stop_side(stop_list)
    return tokens.join(stop, W.stop_key(token_col) == F.col("_stop"), "left_anti")


def strip_punctuation(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Tokens without ASCII punctuation as ``word``; tokens left empty are dropped."""
    others = [c for c in tokens.columns if c != token_col]
    return (
        tokens.select(*others, W.strip_punctuation(token_col).alias("word"))
        .where(F.col("word") != "")
    )


def fold_case(words: DataFrame, case_sensitive: bool) -> DataFrame:
    """Lower-case ``word`` unless ``case_sensitive``."""
    W.check_flag(case_sensitive)
    if case_sensitive:
        return words
    return words.withColumn("word", W.fold_case("word", False))


def words_of(lines: DataFrame, stop_list: DataFrame, case_sensitive: bool, keys: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """The counted words of every line, carrying ``keys``: split, drop stop
    words, strip punctuation, drop empties and fold case."""
    W.check_flag(case_sensitive)
    toks = lines.select(*keys, F.explode(F.split("text", W.DELIMITERS)).alias("token")).where(F.col("token") != "")
    kept = filter_stop_words(toks, stop_list)
    return fold_case(strip_punctuation(kept), case_sensitive)


def word_count(lines: DataFrame, stop_list: DataFrame, case_sensitive: bool) -> DataFrame:
    """Occurrences of every distinct word over all lines."""
    return words_of(lines, stop_list, case_sensitive, keys=()).groupBy("word").agg(F.count("*").alias("count"))


def word_count_by_file(lines: DataFrame, stop_list: DataFrame, case_sensitive: bool) -> DataFrame:
    """Occurrences of every word in every file."""
    return (
        words_of(lines, stop_list, case_sensitive)
        .groupBy("file_path", "word")
        .agg(F.count("*").alias("count"))
    )


def top_words(lines: DataFrame, stop_list: DataFrame, case_sensitive: bool, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words ranked by count, then word.

    Each partition keeps its own top ``k`` and only those rows are merged, so
    the final step handles ``k`` rows per task whatever the vocabulary size.
    """
    check_k(k)
    counts = word_count(lines, stop_list, case_sensitive)
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc())).cast("int"),
    )
    return ranked.select("rank", "word", "count")


def word_case_variants(lines: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Every case-sensitive word with its folded form and its count."""
    return word_count(lines, stop_list, True).select(
        W.fold_case("word", False).alias("folded"), F.col("word").alias("variant"), "count"
    )


def vocabulary_summary(lines: DataFrame, stop_list: DataFrame, case_sensitive: bool) -> DataFrame:
    """Per file and for the whole corpus (``file_path`` null): lines, word
    occurrences and distinct words.  Files without words show zeros.

    One pass over the lines: every line is exploded (a blank line still gives
    one empty token, which marks the line), stop words are marked with a
    broadcast left join, and a single aggregate per file and word carries both
    the word counts and the line counts; a rollup over it adds the corpus row.
    """
    W.check_flag(case_sensitive)
    toks = lines.select("file_path", F.posexplode(F.split("text", W.DELIMITERS)).alias("pos", "token"))
    marked = toks.join(_stop_side(stop_list), W.stop_key("token") == F.col("_stop"), "left")
    stripped = W.strip_punctuation("token")
    is_word = (F.col("token") != "") & F.col("_stop").isNull() & (stripped != "")
    per_word = (
        marked.select("file_path", "pos", F.when(is_word, W.fold_case(stripped, case_sensitive)).alias("word"))
        .groupBy("file_path", "word")
        .agg(F.count("word").alias("n"), F.count(F.when(F.col("pos") == 0, 1)).alias("line_starts"))
    )
    # A rollup on the file adds the corpus row (file_path null) from the same
    # per-word rows, so the lines are scanned once.
    summary = per_word.rollup("file_path").agg(
        F.coalesce(F.sum("line_starts"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("words"),
        F.count_distinct("word").cast("long").alias("distinct_words"),
    )
    return summary.select("file_path", "lines", "words", "distinct_words")


def stop_word_share_by_file(lines: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Per file: tokens, tokens dropped as stop words, tokens emptied by the
    punctuation rule, remaining words, and the stop share."""
    toks = lines.select("file_path", F.explode_outer(W.tokens("text")).alias("token"))
    stop = _stop_side(stop_list)
    marked = toks.join(stop, W.stop_key("token") == F.col("_stop"), "left")
    is_stop = F.col("_stop").isNotNull()
    empty = F.col("token").isNotNull() & ~is_stop & (W.strip_punctuation("token") == "")
    return (
        marked.groupBy("file_path")
        .agg(
            F.count("token").alias("tokens"),
            F.count(F.when(is_stop, 1)).alias("stop"),
            F.count(F.when(empty, 1)).alias("empty"),
        )
        .select(
            "file_path", "tokens", "stop", "empty",
            (F.col("tokens") - F.col("stop") - F.col("empty")).alias("words"),
            F.when(F.col("tokens") > 0, F.col("stop") / F.col("tokens")).alias("stop_share"),
        )
    )
