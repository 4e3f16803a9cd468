"""Line numbers over split files, and the stored word index.  All texts are made up."""

import os

import pytest

from pricemill.operators import words as W
from pricemill.plans import reports as P
from pricemill.plans import word_index as WI
from pricemill.sources import tables as T

from .conftest import table_folder
from .test_plans import plan, shuffles

BAD = ["", "ticker,date,open,high,low,close", "KA,2020-02-30,1,4,2,3", "KA,2020-01-02,1,4", "KA,2020-01-02,1,x,2,3"]


@pytest.fixture()
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, "400")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_bad_lines_are_numbered_within_files_read_in_splits(spark, scratch, small_splits):
    want, closes = {}, []
    for name, n in (("a.csv", 1), ("sub/b.csv", 700), ("sub/deep/c.txt", 90), ("empty.csv", 0)):
        path = f"{scratch}/in/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        lines = []
        for i in range(n):
            if i % 7 in (0, 3):
                lines.append(BAD[i % len(BAD)] + "\r" * (i % 2))
                want[name, i + 1] = lines[-1]
            else:
                lines.append(f"KA,1999-03-0{i % 9 + 1},1,9,{i % 50},5" + "\r" * (i % 2))
                closes.append(i % 50)
        with open(path, "w", newline="") as f:
            f.write("\n".join(lines) + "\n" * (n in (1, 700)))
    got = P.interval_aggregate_from_files(spark, f"{scratch}/in", "3/1/1999", "03/31/1999", "avg", "low", f"{scratch}/bad")
    assert [tuple(r) for r in got.collect()] == [("KA", pytest.approx(sum(closes) / len(closes)))]
    assert spark.read.parquet(f"{scratch}/bad/splits").count() > 20
    bad = P.read_file_quarantine(spark, f"{scratch}/bad").collect()
    assert {(r.file_path.split("/in/")[1], r.line_no): r.line for r in bad} == want and len(bad) == len(want)
    assert {r.reason for r in bad} == {"too_few_fields", "bad_date", "bad_price"}


def test_bad_arguments_and_missing_folders_are_refused(spark, scratch):
    for bad in (("13/1/1999", "1/1/2000", "avg", "low"), ("1/1/1999", "1/1/2000", "sum", "low"), ("1/1/1999", "1/1/2000", "avg", "open")):
        with pytest.raises(ValueError):
            P.interval_aggregate_from_files(spark, "/not/there", *bad, f"{scratch}/q")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        P.interval_aggregate_from_files(spark, f"{scratch}/missing", "1/1/1999", "1/1/2000", "avg", "low", f"{scratch}/q")


@pytest.mark.parametrize("case_sensitive", [False, True])
def test_lookups_read_only_their_part_of_the_index(spark, scratch, case_sensitive):
    folder = table_folder("sf0.001")
    lines, stop = T.corpus_lines(spark, folder), W.normalize_stop_list(T.stop_words(spark, folder))
    WI.write_word_index(WI.word_index(lines, stop, case_sensitive), f"{scratch}/index", buckets=8)
    index = WI.read_word_index(spark, f"{scratch}/index").collect()
    counts = {r.word: r["count"] for r in W.word_count(lines, stop, case_sensitive).collect()}
    added = {}
    for r in index:
        added[r.word] = added.get(r.word, 0) + r.occurrences
        assert r.line_nos == sorted(set(r.line_nos)) and r.occurrences >= len(r.line_nos)
    assert added == counts
    words = [*sorted(counts)[:: max(1, len(counts) // 4)][:3], "notinthetexts"]
    found = WI.find_words(spark, f"{scratch}/index", [f"({word}!)" for word in words], case_sensitive)
    assert sorted(map(tuple, found.collect())) == sorted(tuple(r) for r in index if r.word in words)
    p = plan(found)
    assert "PartitionFilters: [isnotnull(word_bucket" in p or "PartitionFilters: [word_bucket" in p
    assert "PushedFilters: [In(word" in p and "corpus_lines" not in p
    assert WI.find_words(spark, f"{scratch}/index", ["...", ""]).count() == 0


def test_lines_that_hold_every_word(spark, scratch):
    rows = [("f", 1, "red fox, Red hen"), ("f", 2, "fox"), ("g", 1, "fox red"), ("g", 2, "the red")]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, text string")
    stop = spark.createDataFrame([("the",)], "word string")
    WI.write_word_index(WI.word_index(lines, stop), f"{scratch}/index")
    found = WI.find_words(spark, f"{scratch}/index", ["RED", "fox"])
    assert {tuple(r) for r in WI.lines_with_all(found).collect()} == {("f", 1), ("g", 1)}


def test_the_index_is_gathered_before_its_only_shuffle(spark):
    rows = [("f", 2, "fox, Fox red"), ("f", 1, "fox"), ("f", 1, "fox"), ("g", None, "red"), ("g", 3, None), (None, 4, "red the")]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, text string")
    index = WI.word_index(lines, spark.createDataFrame([("the",)], "word string"))
    p = plan(index)
    assert shuffles(p) == 1 and "partial_collect_set(line_no" in p
    # Lines that come twice count twice, but are listed once; a line without a number isn't listed.
    assert {(r.word, r.file_path): (r.occurrences, r.line_nos) for r in index.collect()} == {
        ("fox", "f"): (4, [1, 2]), ("red", "f"): (1, [2]), ("red", "g"): (1, []), ("red", None): (1, [4]),
    }
