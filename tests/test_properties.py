"""Properties over generated bars: results do not depend on row order or the
number of partitions, min <= avg <= max, and no yearly range beats its winner.
The generated rows are made up for the test."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricemill.operators import aggregates as A
from pricemill.operators import ranking as R

from .compare import as_multiset
from .fixtures import bar_row, bars_df

prices = st.one_of(
    st.floats(min_value=-50, max_value=500, allow_nan=False, allow_infinity=False),
    st.sampled_from([float("nan"), float("inf"), None, 0.0]),
)
bars = st.lists(
    st.tuples(
        st.sampled_from(["A", "a", "B ", " B", "C.B", "Z"]),
        st.dates(min_value=dt.date(1999, 12, 25), max_value=dt.date(2001, 1, 5)),
        prices, prices, prices,
    ),
    min_size=1, max_size=40,
)


def rows(df):
    return as_multiset(map(tuple, df.collect()), digits=12)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(bars)
def test_partitioning_and_order_do_not_matter(spark, generated):
    df = bars_df(spark, [bar_row(t, d, h, lo, c) for t, d, h, lo, c in generated])
    shuffled = df.orderBy("close", "ticker").repartition(5)
    for fn in (
        lambda b: A.interval_aggregate(b, "1/1/2000", "12/31/2000", "avg", "close"),
        A.agg_yearly_range,
        R.yearly_top_fluctuation,
    ):
        assert rows(fn(df.coalesce(1))) == rows(fn(shuffled))
    stats = {r.ticker: r for r in A.interval_stats_by_ticker(df, "1/1/1999", "12/31/2001").collect()}
    for r in stats.values():
        assert r.min_close <= r.avg_close + 1e-9 and r.avg_close <= r.max_close + 1e-9
    winners = {r.year: r.difference for r in R.yearly_top_fluctuation(df).collect()}
    for r in A.agg_yearly_range(df).collect():
        assert r.difference <= winners[r.year]


def test_yearly_range_equals_min_max_of_unpivoted_prices(spark):
    from pyspark.sql import functions as F

    from pricemill.functions.numbers import is_finite
    from pricemill.operators.bars import unpivot_high_low
    from pricemill.sources.tables import daily_bars

    from .conftest import table_folder

    bars = daily_bars(spark, table_folder("odd"))
    via_unpivot = (
        unpivot_high_low(bars).where(is_finite("price"))
        .groupBy("ticker", "year").agg(F.min("price").alias("low"), F.max("price").alias("high"))
        .withColumn("difference", F.col("high") - F.col("low"))
    )
    assert rows(A.agg_yearly_range(bars)) == rows(via_unpivot.select("ticker", "year", "low", "high", "difference"))
