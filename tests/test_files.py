"""Readers and writers: exact separators, overwrite rules, shards, staged tables,
and the ingest table that a rerun leaves unchanged."""

import glob
import os

import pytest

from pricemill.functions.records import parse_lines
from pricemill.operators import aggregates as A
from pricemill.operators import ranking as R
from pricemill.plans import ingest as I
from pricemill.plans import reports as P
from pricemill.sinks import reports as SR
from pricemill.sinks import staging as SS
from pricemill.sinks import text as ST
from pricemill.sources.prices import scan_prices_csv
from pricemill.sources.text import scan_text_paths
from pricemill.streaming.common import write_batch

from .fixtures import MALFORMED, edge_bars


def read_lines(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8", newline="") as fh:
            out.append(fh.read().split("\n")[:-1])
    return out


def test_key_value_tsv_round_trip(spark, scratch):
    result = A.agg_max_by_ticker(edge_bars(spark))
    ST.sink_key_value_tsv(result, f"{scratch}/kv")
    lines = [line for part in read_lines(f"{scratch}/kv") for line in part]
    back = {line.split("\t")[0]: float(line.split("\t")[1]) for line in lines}
    assert all(line.count("\t") == 1 for line in lines)
    assert back == {r.ticker: r.value for r in result.collect()}


def test_overwrite_rules(spark, scratch):
    bars = edge_bars(spark)
    path = f"{scratch}/out"
    ST.sink_overwrite(A.agg_min_by_ticker(bars), path, overwrite=False)
    with pytest.raises(Exception):
        ST.sink_overwrite(A.agg_max_by_ticker(bars, "close"), path, overwrite=False)
    first = {r.ticker: r.value for r in spark.read.parquet(path).collect()}
    assert first == {r.ticker: r.value for r in A.agg_min_by_ticker(bars).collect()}
    ST.sink_overwrite(A.agg_max_by_ticker(bars, "close"), path, overwrite=True)
    second = {r.ticker: r.value for r in spark.read.parquet(path).collect()}
    assert second == {r.ticker: r.value for r in A.agg_max_by_ticker(bars, "close").collect()}


@pytest.mark.parametrize("n", [1, 3, 8])
def test_sharded_output(spark, scratch, n):
    words = spark.createDataFrame([(w, i) for i, w in enumerate("delta Alpha beta gamma alpha epsilon zeta eta theta iota".split())], "word string, count long")
    ST.sink_sharded(words, "word", "count", n, f"{scratch}/s")
    parts = read_lines(f"{scratch}/s")
    assert 1 <= len(parts) <= n
    seen = [line.split("\t")[0] for part in parts for line in part]
    assert sorted(seen) == sorted(r.word for r in words.collect())
    for part in parts:
        keys = [line.split("\t")[0] for line in part]
        assert keys == sorted(keys, key=lambda k: k.encode())
    back = P.read_word_counts(spark, f"{scratch}/s")
    assert {r.files for r in back.collect()} == {1}


def test_yearly_report_and_staging(spark, scratch):
    ranges = A.agg_yearly_range(edge_bars(spark))
    SS.stage_yearly_ranges(ranges, f"{scratch}/stage")
    loaded = SS.load_yearly_ranges(spark, f"{scratch}/stage")
    assert loaded.schema.simpleString() == "struct<ticker:string,year:int,low:double,high:double,difference:double>"
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, ranges.collect()))
    winners = R.top1_per_year(loaded)
    SR.sink_yearly_report(winners, f"{scratch}/report")
    lines = sorted(line for part in read_lines(f"{scratch}/report") for line in part)
    assert "2020\tKA 1.0 21.0 20.0" in lines and len(lines) == 6


def test_price_csv_scan(spark, scratch):
    folder = f"{scratch}/landed"
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w", newline="") as fh:
        fh.write("\n".join(line for line, _ in MALFORMED) + "\n")
    got = scan_prices_csv(spark, folder).collect()
    non_empty = [line for line, _ in MALFORMED if line.rstrip("\r") != ""]
    assert len(got) == len(non_empty)
    header = [r for r in got if r.ticker == "ticker"][0]
    assert header.trade_date is None and header.high is None


def test_text_paths(spark, scratch):
    os.makedirs(f"{scratch}/d/sub")
    with open(f"{scratch}/d/a.txt", "w", newline="") as fh:
        fh.write("one\r\n\n  \ntwo")
    with open(f"{scratch}/d/sub/noext", "w", newline="") as fh:
        fh.write("three\n")
    got = sorted(r.text for r in scan_text_paths(spark, f"{scratch}/d").collect())
    assert got == ["", "  ", "one\r", "three", "two"]
    twice = scan_text_paths(spark, [f"{scratch}/d/a.txt", f"{scratch}/d/a.txt"]).count()
    assert twice == 8


def test_ingest_rerun_adds_nothing(spark, scratch):
    rows = [("f1", i + 1, line) for i, (line, _) in enumerate(MALFORMED)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    table = f"{scratch}/table"
    I.ingest_price_lines(spark, lines, table)
    I.ingest_price_lines(spark, lines, table)
    bars, bad = I.read_ingested(spark, table)
    valid = [r for r in rows if dict((l, reason) for l, reason in MALFORMED)[r[2]] is None]
    assert bars.count() == len(valid)
    assert bad.count() == len(rows) - len(valid)
    typed = {r.line_no: r for r in bars.collect()}
    assert typed[10].close == 3.0 and typed[14].ticker == " ka" and typed[14].high == 4.0
    more = spark.createDataFrame([("f2", 1, "KB,2020-01-03,1,2,1,1.5")], "file_path string, line_no long, line string")
    I.ingest_price_lines(spark, lines.union(more), table)
    assert I.read_ingested(spark, table)[0].count() == len(valid) + 1


def test_a_half_stored_ingest_counts_for_nothing(spark, scratch):
    rows = [("f1", n, f"KA,2020-01-0{n},1,2,1,1.5") for n in (1, 2, 3)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    table = f"{scratch}/table"
    I.ingest_price_lines(spark, lines.limit(0), table)
    assert I.read_ingested(spark, table)[0].count() == 0
    # What a run leaves that stops while its files are moved: some rows, but no record.
    part = I.classify_lines(lines.limit(1)).select(*I.TYPED_COLUMNS, "line", "reason", "status")
    write_batch(part, table, 5, ("status",))
    assert I.read_ingested(spark, table)[0].count() == 0
    I.ingest_price_lines(spark, lines, table)
    assert sorted(r.line_no for r in I.read_ingested(spark, table)[0].collect()) == [1, 2, 3]


def test_parse_lines_keeps_field_values(spark):
    df = spark.createDataFrame([("Z,2020-01-02, 1.5 ,2e1,-3,+4.25\r",)], "line string")
    r = parse_lines(df, "line", keep=()).collect()[0]
    assert (r.open, r.high, r.low, r.close, r.volume) == (1.5, 20.0, -3.0, 4.25, None)
