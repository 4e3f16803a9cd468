"""Bad arguments are refused before any data is read."""

import datetime as dt

import pytest

from pricemill.functions.dates import parse_bound
from pricemill.operators import aggregates as A
from pricemill.operators import approx as X
from pricemill.operators import bars as B
from pricemill.operators import ranking as R
from pricemill.operators import words as W
from pricemill.plans import reports as P
from pricemill.sinks import text as ST
from pricemill.sources.prices import scan_prices_csv
from pricemill.sources.text import normalize_paths, scan_text_paths

from .fixtures import edge_bars


def test_bounds():
    assert parse_bound("6/3/2010") == dt.date(2010, 6, 3)
    assert parse_bound("06/03/2010") == dt.date(2010, 6, 3)
    assert parse_bound(dt.date(2010, 6, 3)) == dt.date(2010, 6, 3)
    for bad in ["02/30/2011", "13/01/2010", "2010-06-03", "6/3/10", "", None, "6/3/2010 "]:
        with pytest.raises(ValueError):
            parse_bound(bad)


@pytest.mark.parametrize("op,field", [("mean", "close"), ("AVG", "close"), (" avg", "low"), ("avg", "open"), ("max", "Close"), ("min", "volume")])
def test_interval_aggregate_refuses(spark, op, field):
    with pytest.raises(ValueError):
        A.interval_aggregate(edge_bars(spark), "1/1/2020", "1/2/2020", op, field)


def test_project_refuses_open(spark):
    with pytest.raises(ValueError):
        B.project_price_field(edge_bars(spark), "open")


def test_other_parameters(spark):
    bars = edge_bars(spark)
    with pytest.raises(ValueError):
        R.yearly_top_k_fluctuation(bars, 0)
    with pytest.raises(ValueError):
        X.sample_daily_bars(bars, 0.0, 1)
    with pytest.raises(ValueError):
        X.sample_daily_bars(bars, 1.5, 1)
    with pytest.raises(ValueError):
        W.fold_case(bars, "false")
    with pytest.raises(ValueError):
        ST.check_shards(0)
    with pytest.raises(ValueError):
        normalize_paths([])
    with pytest.raises(ValueError):
        normalize_paths(" , ")


def test_reports_refuse_before_reading(spark, scratch):
    lines = spark.createDataFrame([], "file_path string, line_no long, line string")
    with pytest.raises(ValueError):
        P.interval_aggregate_report(lines, "1/1/2020", "2020-02-01", "avg", "low", f"{scratch}/out")
    with pytest.raises(ValueError):
        P.interval_aggregate_report(lines, "1/1/2020", "2/1/2020", "median", "low", f"{scratch}/out")
    text = spark.createDataFrame([], "file_path string, text string")
    with pytest.raises(ValueError):
        P.word_count_report(text, text, "yes", 2, f"{scratch}/words")
    with pytest.raises(ValueError):
        P.word_count_report(text, text, True, 0, f"{scratch}/words")


def test_missing_paths_are_errors(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        scan_prices_csv(spark, f"{scratch}/nothing-here").count()
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        scan_text_paths(spark, [f"{scratch}/nothing-here"]).count()
