"""Analytics and approximate queries, checked against brute force, exact counts,
bounds or held-out accuracy on inputs built here.  All series are made up."""

import datetime as dt
import math
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricemill.operators import approx as X
from pricemill.operators import words as W
from pricemill.operators.components import connected_components
from pricemill.operators.correlation import co_moving_ticker_groups, correlated_pairs, daily_returns
from pricemill.plans import incremental as INC
from pricemill.operators import aggregates as A
from pricemill.sources import tables as T

from .compare import as_multiset
from .conftest import table_folder
from .fixtures import bar_row, bars_df

DAY0 = dt.date(2020, 1, 1)


def made_up_closes(seed=3, days=120):
    """Price paths: A, B and C follow one common factor; D and E another; F is a flat
    line; G walks alone; H copies G for 40 days only (too few common days)."""
    rng = np.random.default_rng(seed)
    d1, d2 = rng.normal(0, 0.02, days), rng.normal(0, 0.02, days)
    noise = lambda: rng.normal(0, 0.002, days)
    rets = {"A": d1 + noise(), "B": d1 + noise(), "C": 0.5 * d1 + noise() * 0.5, "D": d2 + noise(),
            "E": d2 + noise(), "F": np.zeros(days), "G": rng.normal(0, 0.02, days)}
    rets["H"] = rets["G"][:40] + noise()[:40]
    paths = {}
    for t, r in rets.items():
        paths[t] = 100 * np.exp(np.cumsum(np.concatenate([[0.0], r])))
    return paths


def closes_to_bars(spark, paths, repeat=("A",)):
    rows = []
    for t, p in paths.items():
        for i, c in enumerate(p):
            day = DAY0 + dt.timedelta(days=i)
            rows.append(bar_row(t, day, c + 1, c - 1, float(c)))
            if t in repeat:  # an exact repeat and an older revision must not change returns
                rows.append(bar_row(t, day, c + 1, c - 1, float(c)))
                rows.append(bar_row(t, day, c + 1, c - 1, float(c) * 3, received=dt.datetime(2024, 1, 1)))
    return bars_df(spark, rows)


def brute_force_groups(paths, threshold=0.8, min_days=60):
    rets = {t: np.diff(np.log(p)) for t, p in paths.items()}
    names = sorted(rets)
    parent = {t: t for t in names}

    def find(t):
        while parent[t] != t:
            t = parent[t]
        return t

    for i, a in enumerate(names):
        for b in names[i + 1:]:
            n = min(len(rets[a]), len(rets[b]))
            x, y = rets[a][:n], rets[b][:n]
            if n < min_days or np.std(x) == 0 or np.std(y) == 0:
                continue
            if np.corrcoef(x, y)[0, 1] >= threshold:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for t in names:
        groups.setdefault(find(t), []).append(t)
    return {t: (min(g), len(g)) for g in groups.values() if len(g) > 1 for t in g}


@pytest.mark.parametrize("block", [1, 2, 128])
def test_co_moving_groups_match_brute_force(spark, block, monkeypatch):
    paths = made_up_closes()
    import pricemill.operators.correlation as C
    monkeypatch.setattr(C, "BLOCK_TICKERS", block)
    got = {r.ticker: (r.group_id, r.size) for r in co_moving_ticker_groups(closes_to_bars(spark, paths)).collect()}
    assert got == brute_force_groups(paths)
    assert got["A"] == ("A", 3) and got["D"] == ("D", 2) and "F" not in got and "H" not in got


def test_pairs_of_many_blocks_need_no_copies_of_the_returns(spark):
    bars = closes_to_bars(spark, made_up_closes())
    whole, parts = (correlated_pairs(daily_returns(bars), 0.5, 30, block_tickers=n) for n in (128, 2))
    pairs = [{(*sorted((r.src, r.dst)), r.n, round(r.corr, 9)) for r in found.collect()} for found in (whole, parts)]
    assert pairs[0] == pairs[1] and len(pairs[0]) == parts.count() > 3
    # Each block is read where it is stored, not shuffled once for every other one.
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_returns_use_current_bars(spark):
    paths = {"A": np.array([100.0, 110.0, 99.0])}
    got = sorted((r.trade_date, round(r.r, 12)) for r in daily_returns(closes_to_bars(spark, paths)).collect())
    assert [g[1] for g in got] == [round(math.log(1.1), 12), round(math.log(0.9), 12)]


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("s", f"t{i}") for i in range(10)] + [("z", "y")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert {got[f"n{i:03d}"] for i in range(41)} == {"n000"}
    assert {got[f"t{i}"] for i in range(10)} | {got["s"]} == {"s"}
    assert got["z"] == got["y"] == "y"


def test_approx_distinct_and_quantiles_within_bounds(spark):
    bars = T.daily_bars(spark, table_folder("sf0.01"))
    exact = {r.year: r.n for r in bars.groupBy(F.year("trade_date").alias("year")).agg(F.count_distinct("ticker").alias("n")).collect()}
    got = {r.year: r.tickers for r in X.approx_distinct_tickers_by_year(bars).collect()}
    assert got.keys() == exact.keys()
    for y, n in exact.items():
        assert abs(got[y] - n) <= max(1, 0.05 * n)
    closes = {}
    for r in bars.select("ticker", "close").collect():
        if r.close is not None and math.isfinite(r.close):
            closes.setdefault(r.ticker, []).append(r.close)
    for r in X.approx_close_quantiles_by_ticker(bars).collect():
        vals = sorted(closes[r.ticker])
        n = len(vals)
        assert r.n == n and r.q25 <= r.q50 <= r.q75
        for q, p in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            ranks = [i for i, v in enumerate(vals, 1) if v == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_and_distinct_words(spark):
    folder = table_folder("sf0.01")
    lines, stop = T.corpus_lines(spark, folder), W.normalize_stop_list(T.stop_words(spark, folder))
    exact = {r.word: r["count"] for r in W.word_count(lines, stop, False).collect()}
    total = sum(exact.values())
    got = {r.word: r["count"] for r in X.approx_top_words(lines, stop, False, 0.001).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= set(got)
    assert all(exact[w] >= 0.0005 * total and abs(c - exact[w]) <= 0.0001 * total for w, c in got.items())
    per_file = {}
    for r in W.word_count_by_file(lines, stop, False).collect():
        per_file[r.file_path] = per_file.get(r.file_path, 0) + 1
    est = {r.file_path: r.distinct_words for r in X.approx_distinct_words_by_file(lines, stop, False).collect()}
    assert est.keys() == per_file.keys()
    assert all(abs(est[f] - n) <= max(1, 0.05 * n) for f, n in per_file.items())


def test_sample_is_reproducible_and_sized(spark):
    bars = T.daily_bars(spark, table_folder("sf0.01"))
    n = bars.count()
    a = as_multiset(map(tuple, X.sample_daily_bars(bars, 0.3, 11).collect()))
    b = as_multiset(map(tuple, X.sample_daily_bars(bars, 0.3, 11).collect()))
    assert a == b
    k = sum(a.values())
    assert abs(k - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7)
    assert X.sample_daily_bars(bars, 1.0, 11).count() == n
    # The same rows whatever the split of the scan into tasks.
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        finer = T.daily_bars(spark, table_folder("sf0.01"))
        assert finer.rdd.getNumPartitions() > 1
        assert as_multiset(map(tuple, X.sample_daily_bars(finer, 0.3, 11).collect())) == a
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_incremental_ranges_resume_and_replay(spark, scratch):
    bars = T.daily_bars(spark, table_folder("sf0.001"))
    cuts = INC.batch_cuts(bars, 5)
    state = f"{scratch}/state"
    # Stop after two batches, then run the whole sequence again.
    first_two = bars.where(F.col("received_at") < F.lit(cuts[1]))
    INC.incremental_yearly_ranges(spark, first_two, state, cuts[:1] + [cuts[1]])
    got = INC.incremental_yearly_ranges(spark, bars, state, cuts)
    assert as_multiset(map(tuple, got.collect())) == as_multiset(map(tuple, A.agg_yearly_range(bars).collect()))
    for batch in range(3):  # re-applying a batch changes nothing
        INC.apply_batch(bars.where(F.col("received_at") < F.lit(cuts[0])), state, 100 + batch)
    again = INC.current_ranges(spark, state)
    assert as_multiset(map(tuple, again.collect())) == as_multiset(map(tuple, A.agg_yearly_range(bars).collect()))


def test_a_copied_table_gives_the_same_sample(spark, scratch):
    folder = table_folder("odd")
    copied = f"{scratch}/daily_bars.parquet"
    shutil.copyfile(f"{folder}/daily_bars.parquet", copied)
    one = X.sample_daily_bars(T.daily_bars(spark, folder), 0.1, 3)
    two = X.sample_daily_bars(T.daily_bars(spark, scratch), 0.1, 3)
    assert as_multiset(map(tuple, one.collect())) == as_multiset(map(tuple, two.collect()))
