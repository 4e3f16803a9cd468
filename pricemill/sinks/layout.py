"""Storage layout for large daily-bar tables.

Bars are written partitioned by ``trade_month`` (the first day of the trade
date's month) and sorted by ticker and date inside each file.  A date-bounded
query then reads only the month folders it needs (partition pruning), and
Parquet min/max statistics on ``ticker`` and ``trade_date`` let it skip row
groups within them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import save_mode

MONTH_COL = "trade_month"


def with_trade_month(bars: DataFrame) -> DataFrame:
    return bars.withColumn(MONTH_COL, F.trunc("trade_date", "month"))


def write_daily_bars(bars: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``bars`` month-partitioned, clustered by ticker and date.

    Rows are range-partitioned on (month, ticker) so each task writes a
    slice of one or few months; a hot ticker spreads over its months.
    """
    laid_out = with_trade_month(bars)
    (
        laid_out.repartitionByRange(MONTH_COL, "ticker")
        .sortWithinPartitions(MONTH_COL, "ticker", "trade_date")
        .write.mode(save_mode(overwrite))
        .partitionBy(MONTH_COL)
        .parquet(path)
    )
