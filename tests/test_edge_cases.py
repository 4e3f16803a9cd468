"""Hand-made edge cases: bounds, negative prices, ties, flat years, inverted rows,
blank-containing tickers, malformed lines and the word rules."""

import datetime as dt

import pytest

from pricemill.functions.records import malformed_reason
from pricemill.operators import aggregates as A
from pricemill.operators import ranking as R
from pricemill.operators import words as W
from pricemill.sinks.reports import format_report_line

from .fixtures import (
    COUNTS_CASE_SENSITIVE, COUNTS_FOLDED, MALFORMED, STOP, TEXT, bar_row, bars_df, edge_bars,
)


def as_dict(df, key="ticker", value="value"):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("op,field,expected", [
    ("avg", "low", {"KA": 4.0, "KB": 30.0, "NEG": -8.0}),
    ("min", "low", {"KA": 1.0, "KB": 30.0, "NEG": -8.0}),
    ("max", "close", {"KA": 11.0, "KB": 40.0, "NEG": -5.0}),
])
def test_interval_aggregate_edges(spark, op, field, expected):
    got = A.interval_aggregate(edge_bars(spark), "01/01/2020", "06/30/2020", op, field)
    assert as_dict(got) == expected


def test_mean_does_not_depend_on_partitioning(spark):
    bars = edge_bars(spark)
    one = as_dict(A.interval_aggregate(bars.repartition(1), "1/1/2020", "6/30/2020", "avg", "low"))
    many = as_dict(A.interval_aggregate(bars.repartition(7), "1/1/2020", "6/30/2020", "avg", "low"))
    assert one == many


def test_reversed_interval_is_empty(spark):
    assert A.interval_aggregate(edge_bars(spark), "6/30/2020", "1/1/2020", "max", "high").count() == 0


def test_non_finite_values_are_skipped(spark):
    rows = [
        bar_row("X", "2020-01-02", float("nan"), 1, None),
        bar_row("X", "2020-01-03", 5, float("-inf"), 3),
        bar_row("Y", "2020-01-02", None, None, float("nan")),
    ]
    bars = bars_df(spark, rows)
    assert as_dict(A.agg_max_by_ticker(bars)) == {"X": 5.0}
    assert as_dict(A.agg_avg_by_ticker(bars)) == {"X": 3.0}
    ranges = {(r.ticker, r.year): (r.low, r.high) for r in A.agg_yearly_range(bars).collect()}
    assert ranges == {("X", 2020): (1.0, 5.0)}


def test_all_negative_maximum(spark):
    bars = bars_df(spark, [bar_row("N", "2020-01-02", -3, -5, -4), bar_row("N", "2020-01-03", -2, -6, -4)])
    assert as_dict(A.agg_max_by_ticker(bars)) == {"N": -2.0}


def test_yearly_winners(spark):
    got = {r.year: (r.ticker, r.low, r.high, r.difference) for r in R.yearly_top_fluctuation(edge_bars(spark)).collect()}
    assert got == {
        2019: ("KA", 40.0, 50.0, 10.0),
        2020: ("KA", 1.0, 21.0, 20.0),
        2021: ("KB", 10.0, 15.0, 5.0),
        2022: ("FLAT", 7.0, 7.0, 0.0),
        2023: ("INV", 3.0, 9.0, 6.0),
        2024: ("K D", 6.0, 8.0, 2.0),
    }


def test_top_k_ranks_and_ties(spark):
    got = [(r.year, r.rank, r.ticker) for r in R.yearly_top_k_fluctuation(edge_bars(spark), 3).orderBy("year", "rank").collect()]
    assert (2021, 1, "KB") in got and (2021, 2, "KC") in got
    assert [g for g in got if g[0] == 2020] == [(2020, 1, "KA"), (2020, 2, "KB"), (2020, 3, "NEG")]


def test_widest_single_day_differs_from_yearly_range(spark):
    got = {r.year: (r.ticker, r.trade_date) for r in R.yearly_widest_day(edge_bars(spark)).collect()}
    assert got[2020] == ("KB", dt.date(2020, 2, 3))


def test_yearly_range_dates(spark):
    got = {(r.ticker, r.year): (r.low_date, r.high_date) for r in A.yearly_range_with_days(edge_bars(spark)).collect()}
    assert got[("KA", 2020)] == (dt.date(2020, 1, 1), dt.date(2020, 7, 1))
    assert got[("INV", 2023)] == (dt.date(2023, 1, 3), dt.date(2023, 1, 3))


def test_winner_streaks(spark):
    rows = [bar_row(t, f"{y}-06-01", h, 0, 1) for t, y, h in [
        ("A", 2000, 9), ("B", 2000, 1), ("A", 2001, 9), ("B", 2001, 1), ("B", 2002, 9),
        ("A", 2002, 1), ("A", 2004, 9), ("A", 2005, 9),
    ]]
    winners = R.yearly_top_fluctuation(bars_df(spark, rows))
    got = sorted(tuple(r) for r in R.yearly_winner_streaks(winners).collect())
    assert got == [("A", 2000, 2001, 2), ("A", 2004, 2005, 2), ("B", 2002, 2002, 1)]


def test_report_line_layout(spark):
    winners = spark.createDataFrame(
        [(1963, "AA", 51.25, 70.37, 70.37 - 51.25), (2020, "K D", 1e7, 2e7, 1e7), (2021, "Z", 0.0005, 45.0, 44.9995)],
        "year int, ticker string, low double, high double, difference double",
    )
    got = {r.year: r.line for r in format_report_line(winners).collect()}
    assert got[1963] == "1963\tAA 51.25 70.37 19.120000000000005"
    assert got[2020] == "2020\tK D 1.0E7 2.0E7 1.0E7"
    assert got[2021] == "2021\tZ 5.0E-4 45.0 44.9995"


def test_malformed_reasons(spark):
    df = spark.createDataFrame([(line,) for line, _ in MALFORMED], "line string")
    got = [r.reason for r in df.select(malformed_reason("line").alias("reason")).collect()]
    assert got == [reason for _, reason in MALFORMED]


def _word_counts(spark, case_sensitive):
    lines = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(TEXT)], "file_path string, line_no long, text string")
    stop = W.normalize_stop_list(spark.createDataFrame([(w,) for w in STOP], "word string"))
    return {r.word: r["count"] for r in W.word_count(lines, stop, case_sensitive).collect()}


def test_word_count_case_sensitive(spark):
    assert _word_counts(spark, True) == COUNTS_CASE_SENSITIVE


def test_word_count_folded(spark):
    assert _word_counts(spark, False) == COUNTS_FOLDED


def test_total_count_same_in_both_modes(spark):
    assert sum(_word_counts(spark, True).values()) == sum(_word_counts(spark, False).values())


def test_stop_list_normalisation(spark):
    stop = spark.createDataFrame([(w,) for w in [" the", "The", "AND ", "we’ll", "we'll", "  "]], "word string")
    got = sorted(r.word for r in W.normalize_stop_list(stop).collect())
    assert got == ["and", "the", "we'll", "we’ll"]


def test_unicode_case_folding(spark):
    # Made-up tokens in several scripts.
    lines = spark.createDataFrame([("f", 1, "ǅemal ΑΒΓ Привет THE the")], "file_path string, line_no long, text string")
    stop = W.normalize_stop_list(spark.createDataFrame([("x",)], "word string"))
    got = {r.word: r["count"] for r in W.word_count(lines, stop, False).collect()}
    assert got == {"ǆemal": 1, "αβγ": 1, "привет": 1, "the": 2}


def test_tokenize_positions(spark):
    lines = spark.createDataFrame([("f", 1, "  a,,b\t(c) "), ("f", 2, "   ")], "file_path string, line_no long, text string")
    got = [(r.line_no, r.pos, r.token) for r in W.tokenize_words(lines).orderBy("line_no", "pos").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c")]


def test_split_fields_other_separators(spark):
    from pricemill.functions.records import split_fields

    df = spark.createDataFrame([("1963\tAA 51.25 70.37",)], "line string")
    tab = split_fields(df, keep=(), sep="\t").collect()[0]
    assert (tab.f1, tab.f2, tab.f3) == ("1963", "AA 51.25 70.37", None)
    space = split_fields(df, keep=(), sep=" ").collect()[0]
    assert (space.f1, space.f2, space.f3, space.f4) == ("1963\tAA", "51.25", "70.37", None)
