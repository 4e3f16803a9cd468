"""Fill-in-the-middle training texts: the middle of a text moves behind its suffix.

A text is cut at two of its line starts, drawn from its id.  The parts are written
with a marker before each, either prefix first (``psm``) or suffix first
(``spm``).  ``regexp_count`` gives the number of lines, and one match of a pattern
made for the row captures all three parts: possessive groups take a counted
number of lines each and never give one back, so a match costs one pass over the
text, however many lines it has.

Everything runs as column expressions in the scan's own tasks, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A line with its line feed, or what follows the last one.
UNIT = r"(?:[^\n]*+\n|[^\n]++)"
RESULTS = ("n", "form", "output", "prefix_chars", "middle_chars")


def _draw(digest: Column, number: int) -> Column:
    """One of eight unsigned integers held by a hexadecimal SHA-256 digest."""
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``docs`` with ``n`` lines, the ``form`` chosen, the ``output`` text and the
    characters of prefix and middle.

    ``percent`` of the texts are rearranged, and of these ``suffix_first_percent``
    as ``spm``.  The draws depend on ``seed`` and ``doc_id`` alone, so a rerun
    gives the same texts.  A text that is null, empty or holds a marker stays as
    it is (form ``plain``, null lengths, a null text as an empty one).  Repeated
    rows get the same result, a null ``doc_id`` draws like an empty one, and
    other columns pass through unless a result has their name.
    """
    others = [c for c in docs.columns if c not in (*RESULTS, "text")]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    text, n = F.col("text"), F.col("n")
    counted = docs.select(
        *others, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), digest.alias("_digest")
    ).withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))

    cuts = [F.pmod(_draw(F.col("_digest"), i), n + 1) for i in (0, 1)]
    plain = (text == "") | (_draw(F.col("_digest"), 2) % 100 >= percent)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | text.contains(marker)
    form = F.when(plain, "plain").when(_draw(F.col("_digest"), 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, second = F.least(*cuts), F.greatest(*cuts)
    pattern = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*)\z", first, second - first)
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    written = counted.withColumns({"form": form, "_pattern": pattern}).withColumn(
        "output", F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, F.col("_pattern"), order))
    )

    output = F.col("output")
    prefix_at, suffix_at, middle_at = (F.instr(output, marker) for marker in (PREFIX, SUFFIX, MIDDLE))
    prefix_end = F.when(F.col("form") == "psm", suffix_at).otherwise(middle_at)
    moved = F.col("form") != "plain"
    return written.select(
        *others,
        "text",
        "n",
        "form",
        "output",
        F.when(moved, prefix_end - prefix_at - len(PREFIX)).cast("long").alias("prefix_chars"),
        F.when(moved, F.char_length(output) - middle_at - len(MIDDLE) + 1).cast("long").alias("middle_chars"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    psm = rf"(?s)\A{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)\z"
    spm = rf"(?s)\A{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)\z"
    return (
        F.when(form == "psm", F.regexp_replace(output, psm, "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, spm, "$2$3$1"))
        .otherwise(output)
    )


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange the stored ``documents``; digests of the outputs and of the texts rebuilt from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
