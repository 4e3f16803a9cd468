"""Compare landed price files with the stored bars they should have become."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import finite_or_null
from .ingest import valid_bars


def reconcile_landed_prices(lines: DataFrame, bars: DataFrame) -> DataFrame:
    """``lines, bars, status`` of each ticker and day found on either side.

    Both sides hold many rows for a key.  They are counted by key and close in one
    aggregate, partly before the shuffle, and the counts are then added up by
    key.  So no row meets another, however often a key is repeated.

    ``status`` is ``missing_bar`` or ``missing_line`` when one side lacks the key,
    ``same`` when each landed close is the close of some bar, else ``different``.
    Only valid lines count.  A close that is null or not a number equals nothing.
    """
    key = ("ticker", "trade_date")
    landed = valid_bars(lines).select(*key, "close", F.lit(1).alias("line"), F.lit(0).alias("bar"))
    stored = bars.select(*key, finite_or_null("close").alias("close"), F.lit(0).alias("line"), F.lit(1).alias("bar"))
    closes = landed.unionByName(stored).groupBy(*key, "close").agg(F.sum("line").alias("line"), F.sum("bar").alias("bar"))
    unmatched = F.count_if((F.col("line") > 0) & (F.col("bar") == 0))
    counted = closes.groupBy(*key).agg(
        F.sum("line").alias("lines"), F.sum("bar").alias("bars"), unmatched.alias("unmatched")
    )
    status = (
        F.when(F.col("bars") == 0, "missing_bar")
        .when(F.col("lines") == 0, "missing_line")
        .when(F.col("unmatched") == 0, "same")
        .otherwise("different")
    )
    return counted.select(*key, "lines", "bars", status.alias("status"))
