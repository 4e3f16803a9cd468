"""Documents that hold a benchmark question, also with its numbers or names changed.

Texts become templates: numbers, the units after them and names turn into typed
placeholders, and every other word is lower-cased without punctuation.  Windows
of ``WINDOW`` template words are hashed and joined.  Where enough neighbouring
windows of one question match, the placeholders are compared: a question asked
again with other values replaces each value by the same new value throughout.
Questions shorter than a window are matched by one hash of their whole template.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import broadcast_if_small, new_work_dir
from ..sources.tables import read_table
from .columns import free_name

WINDOW = 8
# Six neighbouring windows of 8 words are a passage of 13 words.
MIN_WINDOWS = 6
MIN_PLAIN_WORDS = 4
# Shorter questions can't be told from ordinary text.
MIN_QUESTION_WORDS = 4
UNITS = (
    "mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr hrs ms "
    "seconds minutes hours days weeks months years miles meters metres grams "
    "pounds dollars euros cents percent degrees"
).split()

# Marks put before a value: number, unit, name.
_NUMBER, _UNIT, _NAME = "\x01", "\x02", "\x03"
# Stands between the words of one name.
_JOINT = "\x06"
_MARKS = f"{_NUMBER}{_UNIT}{_NAME}{_JOINT}"


def marked_words(text: Column) -> Column:
    """The words of a text, each number, unit and name with its mark before it.

    Every number is followed by a unit word, which is empty when there is none.
    Capitalised words are names, also where they begin a sentence: whether such a
    word is a name must not depend on the text around it.  Neighbouring ones are
    one name.
    """
    joined = F.regexp_replace(
        text, r" (?=\p{Lu})(?<=(?<![\p{L}\p{N}])\p{Lu}[\p{L}\p{N}]{0,30} )", _JOINT
    )
    named = F.regexp_replace(joined, rf"(?<![\p{{L}}\p{{N}}{_JOINT}])(?=\p{{Lu}})", _NAME)
    numbered = F.regexp_replace(
        named, rf"([0-9][0-9.,]*)(?: ?({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}]))?", f" {_NUMBER}$1 {_UNIT}$2 "
    )
    plain = F.regexp_replace(F.lower(numbered), rf"[.,](?![0-9])|[^\p{{L}}\p{{N}}.,{_MARKS}]+|(?<![0-9])[.,]", " ")
    return F.filter(F.split(plain, " +"), lambda word: word != "")


def _template(words: Column) -> Column:
    return F.transform(words, lambda w: F.when(w < "\x04", F.substring(w, 1, 1)).otherwise(w))


def template_windows(rows: DataFrame, *keys: str, widths: tuple[int, ...] = (WINDOW,)) -> DataFrame:
    """``keys, position, window`` for every window of the column ``words``, of each width."""
    template = rows.select(*keys, _template(F.col("words")).alias("t"))

    def hashes(width: int) -> Column:
        # A text that is too short gives null and so no rows.  As a filter, this
        # check would be pushed below and build the template a second time.
        starts = F.when(F.size("t") >= width, F.sequence(F.lit(0), F.size("t") - width))
        return F.transform(
            starts,
            lambda i: F.struct(i.alias("position"), F.xxhash64(*[F.get("t", i + k) for k in range(width)]).alias("window")),
        )

    found = hashes(widths[0])
    if len(widths) > 1:
        found = F.flatten(F.array_compact(F.array(*map(hashes, widths))))
    return template.select(*keys, F.inline(found))


def _plain(words: Column) -> Column:
    return F.size(F.filter(words, lambda w: w >= "\x04"))


def _question_windows(questions: DataFrame) -> DataFrame:
    """Windows of the questions that hold enough plain words to be telling."""
    return (
        template_windows(questions, "item_id", "words")
        .where(_plain(F.slice("words", F.col("position") + 1, WINDOW)) >= MIN_PLAIN_WORDS)
        .select("item_id", "window", F.col("position").alias("item_position"))
    )


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_windows, verbatim`` for each document and question in it.

    A question counts as found when at least ``MIN_WINDOWS`` of its windows, or
    all of them if it has fewer, match in their order, and each of its numbers,
    units and names has one counterpart throughout.  ``verbatim`` says that all
    of these are unchanged.  A question of fewer than ``WINDOW`` words must match
    as a whole, and word for word if it has under ``MIN_PLAIN_WORDS`` plain ones.
    Null texts and questions under ``MIN_QUESTION_WORDS`` words match nothing; a
    repeated row gives no further row.  Only ``doc_id`` and ``text``, and
    ``item_id`` and ``text``, are read.
    """
    questions = benchmark.select("item_id", marked_words(F.col("text")).alias("words")).dropDuplicates()
    windows, widths = _question_windows(questions), [WINDOW]
    short = questions.where(F.size("words").between(MIN_QUESTION_WORDS, WINDOW - 1))
    # At most one width for each length below a window.
    for (width,) in sorted(short.select(F.size("words")).distinct().collect()):
        whole = template_windows(short.where(F.size("words") == width), "item_id", widths=(width,))
        windows = windows.union(whole.select("item_id", "window", F.col("position").alias("item_position")))
        widths.append(width)
    enough = windows.groupBy("item_id").agg(F.least(F.count("*"), F.lit(MIN_WINDOWS)).alias("enough"))
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"))
    offset = F.col("position") - F.col("item_position")
    aligned = (
        template_windows(texts.select("row_id", marked_words(F.col("text")).alias("words")), "row_id", widths=tuple(widths))
        .join(broadcast_if_small(windows), "window")
        .groupBy("row_id", "item_id", offset.alias("offset"))
        .agg(
            F.count_distinct("item_position").alias("n_windows"),
            F.min("item_position").alias("low"),
            F.max("item_position").alias("high"),
        )
        .join(broadcast_if_small(enough), "item_id")
        .where("n_windows >= enough")
    )
    # Only documents with such a passage are read again for their values.
    work = new_work_dir(docs.sparkSession, "contaminated")
    aligned.write.parquet(work)
    aligned = broadcast_if_small(docs.sparkSession.read.parquet(work))

    def values(i: Column) -> Column:
        """What was asked and found at a place, word by word if both names have as many."""
        asked, found = F.get("asked", i), F.get("words", (i + F.col("offset")).cast("int"))
        mark = F.substring(asked, 1, 1)
        one, two = (F.split(F.substring(x, 2, 1 << 30), _JOINT) for x in (asked, found))
        same = F.zip_with(one, two, lambda x, y: F.struct(F.concat(mark, x).alias("asked"), F.concat(mark, y).alias("found")))
        pair = F.when(F.size(one) == F.size(two), same).otherwise(F.array(F.struct(asked.alias("asked"), found.alias("found"))))
        is_value = (asked < "\x04") & (mark == F.substring(found, 1, 1))
        return F.when(is_value, pair).otherwise(F.array().cast("array<struct<asked:string,found:string>>"))

    pairs = F.flatten(F.transform(F.sequence(F.col("low"), F.col("high") + WINDOW - 1), values))
    verbatim = F.forall("pairs", lambda p: p.asked == p.found)
    return (
        texts.join(aligned, "row_id")
        .withColumn("words", marked_words(F.col("text")))
        .join(broadcast_if_small(questions.withColumnRenamed("words", "asked")), "item_id")
        .withColumn("pairs", F.array_distinct(pairs))
        .where(F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p.asked))))
        .where((_plain(F.col("asked")) >= MIN_PLAIN_WORDS) | verbatim)
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_windows").alias("n_windows"), F.max(verbatim).alias("verbatim"))
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark question."""
    found_in = free_name(docs, "found_in")
    found = contaminated(docs, benchmark).select(F.col("doc_id").alias(found_in)).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(found_in)), "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions found in the stored ``documents``."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
