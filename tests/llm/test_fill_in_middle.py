"""Fill-in-the-middle texts against a plain Python version."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from pricemill.llm.fill_in_middle import fill_in_middle, restored

from .rows import ODD_TEXTS, documents, prose


def by_hand(doc_id, text, percent, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent, suffix_first", [(100, 50), (60, 20)])
def test_outputs_equal_the_plain_version_and_round_trip(spark, percent, suffix_first):
    texts = [*ODD_TEXTS, "has <S> in it\nb", "$1 \\n \\E\n\r\n$2\n", "\n" * 40_000, "é\U0001F600\n" * 500 + "end"]
    texts += ["\n".join(prose(100 * i + k, 5) for k in range(i)) + "\n" * (i % 3) for i in range(40)]
    rows = fill_in_middle(documents(spark, texts), percent=percent, suffix_first_percent=suffix_first)
    rows = rows.withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        want = by_hand(r.doc_id, texts[r.doc_id], percent, suffix_first)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == want
        assert r.again == (texts[r.doc_id] or "") and r.kept == "x"


def test_missing_ids_clashing_names_and_an_empty_table(spark):
    rows = [(None, "a\nb\n", "x", 1.5), (None, "a\nb\n", "x", 1.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, output double")
    got = fill_in_middle(docs).collect()
    assert got[0] == got[1] and got[0].output == by_hand(None, "a\nb\n", 100, 50)[4]
    assert fill_in_middle(docs.limit(0)).count() == 0
