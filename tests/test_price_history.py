"""Prices over time and the reconciliation against plain loops.  All series are made up."""

import datetime as dt
import math
import random

import pytest

from pricemill.operators import price_history as H
from pricemill.plans.reconcile import reconcile_landed_prices

from .fixtures import RECEIVED, bar_row, bars_df

DAY0 = dt.date(2024, 1, 1)  # a Monday


def series(spark, prices, ticker="KA", step=1):
    """One bar per price, ``step`` days apart, every bar delivered twice."""
    rows = [bar_row(ticker, DAY0 + dt.timedelta(i * step), p, p, p) for i, p in enumerate(prices)]
    return bars_df(spark, rows * 2)


def test_a_late_split_changes_the_whole_earlier_history(spark):
    days = [DAY0 + dt.timedelta(i) for i in range(4)]
    bars = [bar_row("KA", d, 100 + i, 90 + i, 95 + i) for i, d in enumerate(days)]
    before = {r.trade_date: r for r in H.rebuild_adjusted_prices(bars_df(spark, bars)).collect()}
    assert all(r.split_factor == 1 for r in before.values())
    # The last day's bar comes again months later, now with its split.
    late = bar_row("KA", days[3], 103, 93, 98, received=RECEIVED + dt.timedelta(90), split_ratio=2.0)
    after = {r.trade_date: r for r in H.rebuild_adjusted_prices(bars_df(spark, [*bars, late, late])).collect()}
    for d in days[:3]:
        assert after[d].split_factor == 2 and after[d].adj_close == before[d].adj_close / 2
        assert after[d].adj_volume == before[d].adj_volume * 2
    assert after[days[3]] == before[days[3]]


def test_unusable_ratios_count_as_one_and_bad_values_are_null(spark):
    ratios = (3.0, None, math.nan, math.inf, 0.0, -2.0, 0.5)
    rows = [bar_row("KA", DAY0 + dt.timedelta(i), 8, math.nan, None, split_ratio=r) for i, r in enumerate(ratios)]
    got = sorted(H.rebuild_adjusted_prices(bars_df(spark, rows)).collect(), key=lambda r: r.trade_date)
    assert [r.split_factor for r in got] == [0.5] * 6 + [1.0]
    assert all(r.adj_low is None and r.adj_close is None for r in got) and got[0].adj_high == 16


@pytest.mark.parametrize("prices, peak, trough, fall", [
    ([5, 10, 8, 10, 5, 5, 20, 11], (1, 10), (4, 5), 0.5),
    ([1, 2, 2, 3], (0, 1), (0, 1), 0.0),
    ([7], (0, 7), (0, 7), 0.0),
    ([4, 1, 8, 2], (0, 4), (1, 1), 0.75),
])
def test_largest_fall(spark, prices, peak, trough, fall):
    (row,) = H.largest_price_fall(series(spark, prices)).collect()
    at = lambda day, price: (DAY0 + dt.timedelta(day), price)
    assert (row.peak_date, row.peak) == at(*peak) and (row.trough_date, row.trough) == at(*trough) and row.fall == fall


def test_index_skips_long_pauses(spark):
    bars = series(spark, [10, 11, 22], "KA", 7).union(series(spark, [10, 20, 10], "KB", 8)).union(series(spark, [4, 2], "KC", 7))
    got = H.market_index(bars).orderBy("trade_date").collect()
    assert [(r.tickers, r.change) for r in got] == [(2, pytest.approx(0.8)), (1, 2.0)]
    assert [r.level for r in got] == [pytest.approx(80), pytest.approx(160)]


def test_backtest_matches_a_plain_loop(spark):
    pick, fast, slow = random.Random(4), 3, 5
    paths = {"KA": [100.0] * 9, "KB": [1.0, 2, 3, 4], "KC": [1.0, 2, 3, 4, 5], "KD": [1.0, 2, 3, 4, 5, 4]}
    paths |= {f"R{i}": [round(pick.uniform(5, 9), 2) for _ in range(40)] for i in range(5)}
    bars = None
    for ticker, prices in paths.items():
        one = series(spark, prices, ticker)
        bars = one if bars is None else bars.union(one)
    got = {r.ticker: r for r in H.moving_average_backtest(bars, fast, slow).collect()}
    assert "KB" not in got and "KC" not in got and (got["KD"].steps, got["KD"].held_steps) == (1, 1)
    assert (got["KA"].held_steps, got["KA"].strategy_growth) == (0, 1.0)
    for ticker, row in got.items():
        p, held, kept, n = paths[ticker], 1.0, 1.0, 0
        for i in range(slow - 1, len(p) - 1):
            kept *= p[i + 1] / p[i]
            if sum(p[i + 1 - fast : i + 1]) / fast > (1 + 1e-9) * sum(p[i + 1 - slow : i + 1]) / slow:
                held, n = held * p[i + 1] / p[i], n + 1
        assert (row.steps, row.held_steps) == (len(p) - slow, n)
        assert row.strategy_growth == pytest.approx(held) and row.keep_growth == pytest.approx(kept)
    for spans in ((0, 5), (5, 5), (2.0, 5), (True, 5)):
        with pytest.raises(ValueError):
            H.moving_average_backtest(bars, *spans)


def test_gaps_and_traded_days_add_up_to_all_weekdays(spark):
    pick = random.Random(9)
    for start in (DAY0, dt.date(1969, 12, 25)):
        days = sorted({start + dt.timedelta(pick.randrange(60)) for _ in range(15)})
        rows = [bar_row("KA", d, 1, 1, 1) for d in days for _ in range(2)]
        gaps = H.ticker_trading_gaps(bars_df(spark, rows)).collect()
        traded = [d for d in days if d.weekday() < 5]
        every = [d for i in range((traded[-1] - traded[0]).days + 1) if (d := traded[0] + dt.timedelta(i)).weekday() < 5]
        missing = {d for g in gaps for d in every if g.first_day <= d <= g.last_day}
        assert missing == set(every) - set(traded) and sum(g.days for g in gaps) == len(missing)
        assert all(g.first_day.weekday() < 5 and g.last_day.weekday() < 5 for g in gaps)


def test_reconciliation_counts_both_sides(spark):
    lines = ["KA,2024-01-01,1,4,2,3", "KA,2024-01-01,1,4,2,3.0\r", "KB,2024-01-01,1,4,2,3", "KC,2024-01-01,1,4,2,3",
             "KC,2024-01-01,1,4,2,5", "KE,2024-01-01,1,4,2,7", "ka,2024-01-01,1,4,2", "KF,2024-01-01,1,4,2,0"]
    landed = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_path string, line_no long, line string")
    closes = {"KA": [3, 8, 3], "KC": [3, 4], "KD": [None, math.nan], "KE": [None, math.nan], "KF": [-0.0]}
    bars = bars_df(spark, [bar_row(t, DAY0, 4, 2, c) for t, held in closes.items() for c in held])
    got = {r.ticker: (r.lines, r.bars, r.status) for r in reconcile_landed_prices(landed, bars).collect()}
    assert got == {
        "KA": (2, 3, "same"), "KB": (1, 0, "missing_bar"), "KC": (2, 2, "different"), "KD": (0, 2, "missing_line"),
        "KE": (1, 2, "different"), "KF": (1, 1, "same"),
    }
