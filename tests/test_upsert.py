"""The stored current-bar table ends the same for any batch split and order,
and re-applying a batch changes nothing."""

import datetime as dt

from pyspark.sql import functions as F

from pricemill.operators.aggregates import agg_yearly_range
from pricemill.operators.bars import latest_bars
from pricemill.plans import arrivals as AR
from pricemill.plans import incremental as INC
from pricemill.plans import upsert as U
from pricemill.sources import tables as T

from .compare import as_multiset
from .conftest import table_folder
from .fixtures import bar_row, bars_df


def test_upsert_any_order_and_replay(spark, scratch):
    bars = T.daily_bars(spark, table_folder("odd"))
    want = as_multiset(map(tuple, latest_bars(bars).collect()))
    cuts = INC.batch_cuts(bars, 4)
    forward = U.upsert_in_batches(spark, bars, f"{scratch}/a", cuts, period="year")
    assert as_multiset(map(tuple, forward.collect())) == want
    shuffled = U.upsert_in_batches(spark, bars, f"{scratch}/b", cuts, order=[2, 0, 3, 1], period="year")
    assert as_multiset(map(tuple, shuffled.collect())) == want
    U.merge_bars(bars.where(F.col("received_at") < F.lit(cuts[0])), f"{scratch}/b", 9, period="year")
    assert as_multiset(map(tuple, U.current_bars(spark, f"{scratch}/b").collect())) == want


def test_upsert_resumes_after_a_stop(spark, scratch):
    bars = T.daily_bars(spark, table_folder("sf0.001"))
    cuts = INC.batch_cuts(bars, 3)
    U.upsert_in_batches(spark, bars, f"{scratch}/s", cuts, order=[0])
    assert AR.finished_batches(spark, f"{scratch}/s") == {0}
    done = U.upsert_in_batches(spark, bars, f"{scratch}/s", cuts)
    assert AR.finished_batches(spark, f"{scratch}/s") == {0, 1, 2}
    assert as_multiset(map(tuple, done.collect())) == as_multiset(map(tuple, latest_bars(bars).collect()))


def test_compacted_log_reads_the_same(spark, scratch):
    bars = T.daily_bars(spark, table_folder("sf0.001"))
    cuts = INC.batch_cuts(bars, 3)
    before = U.upsert_in_batches(spark, bars, f"{scratch}/log", cuts, period="year")
    U.compact_bars(spark, f"{scratch}/log", f"{scratch}/compact", period="year")
    assert AR.finished_batches(spark, f"{scratch}/compact") == AR.finished_batches(spark, f"{scratch}/log")
    after = U.current_bars(spark, f"{scratch}/compact")
    assert as_multiset(map(tuple, after.collect())) == as_multiset(map(tuple, before.collect()))


def test_bars_that_arrive_after_a_full_run_are_merged(spark, scratch):
    bars = T.daily_bars(spark, table_folder("sf0.001"))
    cut = INC.batch_cuts(bars, 2)[0]
    early = bars.where(F.col("received_at") < F.lit(cut))
    U.upsert_in_batches(spark, early, f"{scratch}/bars", [], period="year")
    INC.incremental_yearly_ranges(spark, early, f"{scratch}/ranges", [])
    current = U.upsert_in_batches(spark, bars, f"{scratch}/bars", [], period="year")
    assert as_multiset(map(tuple, current.collect())) == as_multiset(map(tuple, latest_bars(bars).collect()))
    ranges = INC.incremental_yearly_ranges(spark, bars, f"{scratch}/ranges", [])
    assert as_multiset(map(tuple, ranges.collect())) == as_multiset(map(tuple, agg_yearly_range(bars).collect()))


def test_a_half_written_batch_is_applied_again(spark, scratch):
    bars = T.daily_bars(spark, table_folder("sf0.001"))
    # Rows of one year only, and no record that the batch is finished.
    INC.apply_batch(bars.where("year(trade_date) = 2001"), f"{scratch}/ranges", 0)
    U.merge_bars(bars.where("year(trade_date) = 2001"), f"{scratch}/bars", 0, period="year")
    ranges = INC.incremental_yearly_ranges(spark, bars, f"{scratch}/ranges", [])
    assert as_multiset(map(tuple, ranges.collect())) == as_multiset(map(tuple, agg_yearly_range(bars).collect()))
    current = U.upsert_in_batches(spark, bars, f"{scratch}/bars", [], period="year")
    assert as_multiset(map(tuple, current.collect())) == as_multiset(map(tuple, latest_bars(bars).collect()))


def test_the_latest_version_wins_under_a_lower_batch_number(spark, scratch):
    bars = T.daily_bars(spark, table_folder("sf0.001"))
    cut = F.lit(INC.batch_cuts(bars, 2)[0])
    U.merge_bars(bars.where(F.col("received_at") < cut), f"{scratch}/bars", 5, period="year")
    U.merge_bars(bars.where(F.col("received_at") >= cut), f"{scratch}/bars", 1, period="year")
    current = U.current_bars(spark, f"{scratch}/bars")
    assert as_multiset(map(tuple, current.collect())) == as_multiset(map(tuple, latest_bars(bars).collect()))


def test_a_bar_read_late_is_merged_at_any_time_of_arrival(spark, scratch):
    def bar(minute, price, day=2):
        received = dt.datetime(2024, 1, day, 0, minute)
        return bar_row("KA", dt.date(2020, 1, minute + 1), price, price, price, received=received, feed=f"f{minute}")

    rows = [bar(1, 5), bar(10, 6), bar(3, 7, day=9)]
    for late in ([], [bar(5, 90)], [bar(5, 90), bar(7, 1)], [bar(5, 90), bar(7, 1), bar(0, 3, day=1)]):
        bars = bars_df(spark, rows + late)
        current = U.upsert_in_batches(spark, bars, f"{scratch}/bars", [], period="year")
        assert as_multiset(map(tuple, current.collect())) == as_multiset(map(tuple, bars.collect()))
        ranges = INC.incremental_yearly_ranges(spark, bars, f"{scratch}/ranges", [])
        assert as_multiset(map(tuple, ranges.collect())) == as_multiset(map(tuple, agg_yearly_range(bars).collect()))
    assert len(AR.finished_batches(spark, f"{scratch}/bars")) == 4
    # Nothing is left to apply, and only the days that changed were applied again.
    assert AR.changed_days(spark, bars, f"{scratch}/bars").isEmpty()
    days = [r.day for r in spark.read.parquet(f"{scratch}/bars/_finished").collect()]
    assert len(days) == 5 and len(set(days)) == 3
