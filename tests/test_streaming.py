"""Streams fed in several arrivals, restarted from their checkpoints between
arrivals, end equal to the batch queries; a rerun with nothing new changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricemill.operators import aggregates as A
from pricemill.operators import bars as B
from pricemill.operators import ranking as R
from pricemill.operators import words as W
from pricemill.plans import ingest as I
from pricemill.schema import CORPUS_LINES_SCHEMA, DAILY_BARS_SCHEMA, PRICE_LINES_SCHEMA
from pricemill.sources import tables as T
from pricemill.streaming import bars as SB
from pricemill.streaming import lines as SL
from pricemill.streaming.common import stream_parquet

from .compare import as_multiset
from .conftest import table_folder
from .fixtures import bar_row, bars_df


def rows(df):
    return as_multiset(map(tuple, df.collect()))


def land_in_parts(df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files, split at quantiles of ``order_col``, and
    return the file folders in arrival order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    out = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def run_in_arrivals(spark, scratch, df, schema, order_col, start_stream):
    """Land ``df`` in three arrivals; after each, restart the stream."""
    staged = land_in_parts(df, f"{scratch}/staged", order_col, 3)
    landing = f"{scratch}/landing"
    for i, part in enumerate(staged):
        spark.read.schema(schema).parquet(part).write.mode("append").parquet(landing)
        start_stream(stream_parquet(spark, landing, schema, max_files_per_trigger=1))
    start_stream(stream_parquet(spark, landing, schema, max_files_per_trigger=1))  # nothing new


@pytest.fixture()
def bars(spark):
    return T.daily_bars(spark, table_folder("sf0.001"))


def test_stream_interval_aggregate(spark, scratch, bars):
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    run_in_arrivals(spark, scratch, bars, DAILY_BARS_SCHEMA, "received_at",
                    lambda s: SB.stream_interval_aggregate(s, "1/1/1970", "12/31/2019", "avg", "close", out, cp))
    got = SB.read_interval_aggregate(spark, out)
    want = A.interval_aggregate(bars, "1/1/1970", "12/31/2019", "avg", "close")
    assert {r.ticker: round(r.value, 9) for r in got.collect()} == {r.ticker: round(r.value, 9) for r in want.collect()}


def test_stream_ranges_and_winners(spark, scratch, bars):
    # Arrive in trade-date order reversed, so late bars reach years already published.
    run_in_arrivals(spark, scratch, bars, DAILY_BARS_SCHEMA, F.col("trade_date").desc(),
                    lambda s: SB.stream_yearly_ranges(s, f"{scratch}/ranges", f"{scratch}/cp1"))
    assert rows(SB.read_yearly_ranges(spark, f"{scratch}/ranges")) == rows(A.agg_yearly_range(bars))
    SB.stream_yearly_winners(
        stream_parquet(spark, f"{scratch}/landing", DAILY_BARS_SCHEMA, max_files_per_trigger=1),
        f"{scratch}/winners", f"{scratch}/winner_ranges", f"{scratch}/cp2",
    )
    assert rows(SB.read_yearly_winners(spark, f"{scratch}/winners")) == rows(R.yearly_top_fluctuation(bars))


def test_winners_follow_from_the_last_ones_and_the_changed_ranges(spark, scratch):
    def arrive(log, *bars):
        bars_df(spark, [bar_row(*bar, close=1) for bar in bars]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = stream_parquet(spark, f"{scratch}/in", DAILY_BARS_SCHEMA)
        SB.stream_yearly_winners(stream, f"{scratch}/win", f"{scratch}/{log}", f"{scratch}/cp")
        found = SB.read_yearly_winners(spark, f"{scratch}/win").orderBy("year").collect()
        return [(r.year, r.ticker, r.low, r.high) for r in found]

    # A bar without a date belongs to no year.
    assert arrive("a", ("KB", "2020-01-02", 1e17, 1), ("KA", "2021-01-04", 9, 1), ("KC", None, 5, 1)) == [
        (2020, "KB", 1, 1e17), (2021, "KA", 1, 9)
    ]
    # The first winners stand against narrower ranges, also when the log of ranges begins anew.
    assert arrive("b", ("KC", "2020-01-03", 9, 1), ("KC", "2021-01-05", 4, 1)) == [(2020, "KB", 1, 1e17), (2021, "KA", 1, 9)]
    # A lower low that is too small to widen the range is still shown, and ties go to the smallest ticker.
    assert arrive("b", ("KB", "2020-01-06", 5, 0), ("K", "2021-01-06", 10, 2)) == [(2020, "KB", 0, 1e17), (2021, "K", 2, 10)]
    assert arrive("b", ("KC", "2021-01-07", 20, 3), (None, "2022-01-07", 3, 1)) == [
        (2020, "KB", 0, 1e17), (2021, "KC", 1, 20), (2022, None, 1, 3)
    ]


def test_a_batch_logs_the_ranges_of_a_year_in_few_files(spark, scratch):
    days = [dt.date(year, 1, 2) for year in range(2000, 2020)]
    bars_df(spark, [bar_row(f"K{i}", day, 2, 1, 1) for i in range(20) for day in days]).write.parquet(f"{scratch}/in")
    stream = stream_parquet(spark, f"{scratch}/in", DAILY_BARS_SCHEMA)
    SB.stream_yearly_winners(stream, f"{scratch}/win", f"{scratch}/log", f"{scratch}/cp")
    log = spark.read.parquet(f"{scratch}/log")
    assert log.count() == 20 * 20
    # A year takes a file more only where two tasks share it.
    assert len(log.inputFiles()) < 20 + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_stream_upsert(spark, scratch, bars):
    run_in_arrivals(spark, scratch, bars, DAILY_BARS_SCHEMA, F.col("received_at").desc(),
                    lambda s: SB.stream_upsert_daily_bars(s, f"{scratch}/cur", f"{scratch}/cp"))
    assert rows(SB.read_upserted_bars(spark, f"{scratch}/cur")) == rows(B.latest_bars(bars))


def test_stream_weekly_volume_and_late_bars(spark, scratch, bars):
    run_in_arrivals(spark, scratch, bars, DAILY_BARS_SCHEMA, "received_at",
                    lambda s: SB.stream_weekly_volume(s, 7, f"{scratch}/w", f"{scratch}/late", f"{scratch}/cp"))
    weekly = SB.read_weekly_volume(spark, f"{scratch}/w")
    late = SB.read_late_bars(spark, f"{scratch}/late")
    counted = weekly.agg(F.sum("bars")).first()[0]
    assert counted + late.count() == bars.count()
    week = F.date_trunc("week", "trade_date").cast("date")
    cutoff = (F.unix_date(week) + 14).cast("long") * 86_400_000_000
    want_late = bars.where(F.unix_micros("received_at") > cutoff).count()
    assert late.count() == want_late
    assert late.where(F.col("delay_days") < 7).count() == 0


def test_weekly_volume_counts_every_bar_in_any_order(spark, scratch, bars):
    run_in_arrivals(spark, scratch, bars, DAILY_BARS_SCHEMA, F.col("trade_date").desc(),
                    lambda s: SB.stream_weekly_volume(s, 7, f"{scratch}/w", f"{scratch}/late", f"{scratch}/cp"))
    weekly = SB.read_weekly_volume(spark, f"{scratch}/w")
    assert weekly.agg(F.sum("bars")).first()[0] + SB.read_late_bars(spark, f"{scratch}/late").count() == bars.count()


def test_closed_weeks_stand_apart_and_take_corrections(spark, scratch):
    monday = dt.date(2024, 1, 1)

    def read(*rows):
        day = lambda i: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(i)
        bars = [bar_row("KA", monday + dt.timedelta(d), 1, 1, 1, volume=v, received=day(r)) for d, r, v in rows]
        bars_df(spark, bars).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        SB.stream_weekly_volume(stream_parquet(spark, f"{scratch}/in", DAILY_BARS_SCHEMA), 7, f"{scratch}/w", f"{scratch}/late", f"{scratch}/cp")
        weeks = [f(spark, f"{scratch}/w", 7).orderBy("week").collect() for f in (SB.read_closed_weeks, SB.read_open_weeks)]
        return [[((r.week - monday).days // 7, r.bars, r.volume) for r in found] for found in weeks]

    # The first week closes two weeks after its Monday.
    assert read((0, 1, 5.0), (8, 14, 7.0)) == [[], [(0, 1, 5.0), (1, 1, 7.0)]]
    assert read((9, 15, 2.0)) == [[(0, 1, 5.0)], [(1, 2, 9.0)]]
    # In time, but read late; then one that came too late.
    assert read((3, 13, 1.0)) == [[(0, 2, 6.0)], [(1, 2, 9.0)]]
    assert read((3, 16, 50.0)) == [[(0, 2, 6.0)], [(1, 2, 9.0)]]


def test_streams_without_a_result_read_as_empty(spark, scratch, bars):
    one = bars.where("received_at < trade_date + interval 2 days").limit(1)
    one.withColumns({"high": F.lit(float("nan")), "low": F.lit(None).cast("double")}).write.parquet(f"{scratch}/in")
    stream = lambda: stream_parquet(spark, f"{scratch}/in", DAILY_BARS_SCHEMA)
    SB.stream_interval_aggregate(stream(), "1/1/2010", "1/1/2000", "avg", "close", f"{scratch}/a", f"{scratch}/c1")
    assert SB.read_interval_aggregate(spark, f"{scratch}/a").count() == 0
    SB.stream_weekly_volume(stream(), 7, f"{scratch}/w", f"{scratch}/late", f"{scratch}/c2")
    assert SB.read_late_bars(spark, f"{scratch}/late").count() == 0
    SB.stream_yearly_winners(stream(), f"{scratch}/win", f"{scratch}/ranges", f"{scratch}/c3")
    assert SB.read_yearly_winners(spark, f"{scratch}/win").count() == 0


def test_stream_word_count(spark, scratch):
    lines = T.corpus_lines(spark, table_folder("sf0.001"))
    stop = W.normalize_stop_list(T.stop_words(spark, table_folder("sf0.001")))
    run_in_arrivals(spark, scratch, lines, CORPUS_LINES_SCHEMA, "line_no",
                    lambda s: SL.stream_word_count(s, stop, False, f"{scratch}/wc", f"{scratch}/cp"))
    assert rows(SL.read_word_count(spark, f"{scratch}/wc")) == rows(W.word_count(lines, stop, False))


def test_stream_ingest(spark, scratch):
    lines = T.price_lines(spark, table_folder("sf0.001"))
    run_in_arrivals(spark, scratch, lines, PRICE_LINES_SCHEMA, "received_at",
                    lambda s: SL.stream_ingest_price_lines(s, f"{scratch}/table", f"{scratch}/cp"))
    got_bars, got_bad = SL.read_stream_ingest(spark, f"{scratch}/table")
    assert rows(got_bars) == rows(I.valid_bars(lines))
    assert rows(got_bad) == rows(I.quarantine(lines))
