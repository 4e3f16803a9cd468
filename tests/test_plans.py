"""Physical plans: filters reach the scan, columns are pruned, shuffles are the
expected few, rankings use group limits, and no Python runs in the core queries."""

import re

from pricemill.plans import on_tables

from .conftest import table_folder


def plan(df):
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def shuffles(p):
    """Number of shuffle exchanges (broadcasts not counted)."""
    return len(re.findall(r"^\(\d+\) Exchange$", p, re.M))


def test_interval_aggregate_pushes_date_filter_and_prunes(spark):
    p = plan(on_tables.interval_aggregate(spark, table_folder("sf0.01")))
    assert "GreaterThanOrEqual(trade_date,1995-01-01)" in p and "LessThanOrEqual(trade_date,2000-01-01)" in p
    assert "ReadSchema: struct<ticker:string,trade_date:date,low:double>" in p
    assert shuffles(p) == 1
    assert "partial_avg" in p


def test_yearly_top_fluctuation_shuffles_twice_with_group_limit(spark):
    p = plan(on_tables.yearly_top_fluctuation(spark, table_folder("sf0.01")))
    assert shuffles(p) == 2
    assert "WindowGroupLimit" in p
    assert "partial_min" in p and "partial_max" in p


def test_word_count_broadcasts_the_stop_list(spark):
    p = plan(on_tables.word_count(spark, table_folder("sf0.01")))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p
    assert "partial_count" in p


def test_core_queries_run_no_python(spark):
    folder = table_folder("sf0.01")
    for name in ["interval_aggregate", "yearly_top_fluctuation", "word_count", "flag_malformed_prices",
                 "format_report_line", "monthly_bars", "batch_interval_requests", "bar_quality_summary"]:
        p = plan(getattr(on_tables, name)(spark, folder))
        assert "Python" not in p and "ArrowEval" not in p, name


def test_month_partitioned_bars_are_pruned(spark, tmp_path):
    from pricemill.operators.aggregates import interval_aggregate
    from pricemill.sinks.layout import write_daily_bars
    from pricemill.sources.tables import daily_bars

    bars = daily_bars(spark, table_folder("sf0.01"))
    write_daily_bars(bars, str(tmp_path / "bars"))
    laid_out = spark.read.parquet(str(tmp_path / "bars"))
    query = interval_aggregate(laid_out, "3/15/1996", "2/1/1997", "max", "high")
    p = plan(query)
    assert "PartitionFilters: [isnotnull(trade_month" in p and "(trade_month#" in p
    want = {r.ticker: r.value for r in interval_aggregate(bars, "3/15/1996", "2/1/1997", "max", "high").collect()}
    assert {r.ticker: r.value for r in query.collect()} == want
