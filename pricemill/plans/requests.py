"""Many interval-aggregate requests answered in one pass over the bars.

The requests' bounds cut the calendar into segments; every bar falls in at
most one segment, found with an equi-join against a calendar of the covered
days.  Bars are aggregated once per (segment, ticker) with count, sum, min
and max of each field.  The bars are scanned and shuffled once, whatever the
number of requests, and no bar is copied per request.

Segments are then combined into blocks of 1, 2, 4, ... of them, each of which
starts at a multiple of its length.  Any interval is made up of at most two
blocks of each length, so the work per request grows with the logarithm of the
number of requests, and every step is an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_mdy
from ..functions.numbers import finite_or_null
from ..runtime import broadcast_if_small
from ..schema import AGG_FIELDS, AGG_OPS

# Covered calendar days are few (one row per day); above this they are shuffled.
CALENDAR_BROADCAST_ROWS = 1_000_000


def check_requests(requests: DataFrame) -> DataFrame:
    """Every request with parsed bounds and the first reason it is refused."""
    start, end = parse_mdy("start_date"), parse_mdy("end_date")
    reason = (
        F.when(~F.coalesce(F.col("op").isin(*AGG_OPS), F.lit(False)), F.lit("bad_op"))
        .when(~F.coalesce(F.col("field").isin(*AGG_FIELDS), F.lit(False)), F.lit("bad_field"))
        .when(start.isNull(), F.lit("bad_start_date"))
        .when(end.isNull(), F.lit("bad_end_date"))
    )
    return requests.select(
        "request_id", "op", "field", start.alias("start"), end.alias("end"), reason.alias("reason")
    )


def refused_requests(requests: DataFrame) -> DataFrame:
    return check_requests(requests).where(F.col("reason").isNotNull()).select("request_id", "reason")


def batch_interval_requests(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """``request_id, ticker, value`` for every valid request, in one pass over ``bars``."""
    return _answers(requests, bars).select("request_id", "ticker", "value")


def request_audit(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per request: ``status`` (``run`` or ``refused``), the refusal
    ``reason``, and for a run the number of tickers answered and of bars used."""
    per_request = _answers(requests, bars).groupBy("request_id").agg(
        F.count("*").alias("tickers"), F.sum("n").alias("bars")
    )
    checked = check_requests(requests).select("request_id", "reason")
    return checked.join(per_request, "request_id", "left").select(
        "request_id",
        F.when(F.col("reason").isNull(), F.lit("run")).otherwise(F.lit("refused")).alias("status"),
        "reason",
        F.coalesce("tickers", F.lit(0)).cast("long").alias("tickers"),
        F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
    )


def _blocks_of_requests(valid: DataFrame, segments: DataFrame, levels: Column) -> DataFrame:
    """``request_id, op, field, level, block``: the fewest blocks that make up each request.

    Block ``b`` of a level holds the segments whose number, without its last
    ``level`` bits, is ``b``.  A block is needed if it lies within the request
    and the one twice as long around it doesn't.  That leaves the first block
    within the request if its number is odd, and the last one if it is even.
    """
    starts = segments.select(F.col("seg_start").alias("start"), F.col("segment").alias("from"))
    ends = segments.select(F.date_sub("seg_stop", 1).alias("end"), (F.col("segment") + 1).alias("to"))
    within = (
        valid.join(starts, "start").join(ends, "end").select("request_id", "op", "field", "from", "to", levels)
        .withColumn("first", F.expr("shiftright(`from` + shiftleft(1L, level) - 1, level)"))
        .withColumn("last", F.expr("shiftright(`to`, level) - 1"))
        .where("first <= last")
    )
    needed = F.array_compact(F.array(F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("last") % 2 == 0, F.col("last"))))
    return within.select("request_id", "op", "field", "level", F.explode(needed).alias("block"))


def _answers(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """``request_id, ticker, value, n`` (bars with a finite value) per valid request."""
    valid = check_requests(requests).where(F.col("reason").isNull()).where(F.col("start") <= F.col("end"))
    valid = broadcast_if_small(valid.select("request_id", "op", "field", "start", "end"))
    # The requests' overall span (two dates) becomes a literal range filter that
    # reaches the Parquet scan, so row groups outside every request are skipped.
    first, last, n_requests = valid.agg(F.min("start"), F.max("end"), F.count("*")).first()
    if first is None:
        return bars.sparkSession.createDataFrame([], "request_id bigint, ticker string, value double, n bigint")
    bars = bars.where(F.col("trade_date").between(F.lit(first), F.lit(last)))
    cuts = valid.select(F.col("start").alias("cut")).union(valid.select(F.date_add("end", 1).alias("cut"))).distinct()
    in_order = Window.orderBy("cut")
    segments = cuts.select(
        F.row_number().over(in_order).cast("long").alias("segment"),
        F.col("cut").alias("seg_start"),
        F.lead("cut").over(in_order).alias("seg_stop"),
    ).where(F.col("seg_stop").isNotNull())
    calendar = broadcast_if_small(
        segments.select(
            "segment", F.explode(F.sequence("seg_start", F.date_sub("seg_stop", 1))).alias("trade_date")
        ),
        CALENDAR_BROADCAST_ROWS,
    )
    partial_aggs = []
    for f in AGG_FIELDS:
        v = finite_or_null(f)
        partial_aggs += [
            F.count(v).alias(f"n_{f}"), F.sum(v).alias(f"s_{f}"),
            F.min(v).alias(f"lo_{f}"), F.max(v).alias(f"hi_{f}"),
        ]
    partials = bars.join(calendar, "trade_date").groupBy("segment", "ticker").agg(*partial_aggs)
    combined_aggs = []
    for f in AGG_FIELDS:
        combined_aggs += [
            F.sum(f"n_{f}").alias(f"n_{f}"), F.sum(f"s_{f}").alias(f"s_{f}"),
            F.min(f"lo_{f}").alias(f"lo_{f}"), F.max(f"hi_{f}").alias(f"hi_{f}"),
        ]
    # There are at most two cuts per request, so no block is longer than this power of two.
    levels = F.explode(F.sequence(F.lit(0), F.lit((2 * n_requests).bit_length()))).alias("level")
    covers = broadcast_if_small(_blocks_of_requests(valid, segments, levels))
    parts = (
        segments.select("segment", levels)
        .withColumn("block", F.expr("shiftright(segment, level)"))
        .join(covers.select("level", "block").distinct(), ["level", "block"])
    )
    blocks = partials.join(broadcast_if_small(parts), "segment").groupBy("level", "block", "ticker").agg(*combined_aggs)
    combined = blocks.join(covers, ["level", "block"]).groupBy("request_id", "op", "field", "ticker").agg(*combined_aggs)
    value, count = None, None
    for f in AGG_FIELDS:
        chosen = F.col("field") == f
        count = F.when(chosen, F.col(f"n_{f}")) if count is None else count.when(chosen, F.col(f"n_{f}"))
    for f in AGG_FIELDS:
        for op, expr in (
            ("avg", F.col(f"s_{f}") / F.col(f"n_{f}")),
            ("min", F.col(f"lo_{f}")),
            ("max", F.col(f"hi_{f}")),
        ):
            cond = (F.col("op") == op) & (F.col("field") == f) & (F.col(f"n_{f}") > 0)
            value = F.when(cond, expr) if value is None else value.when(cond, expr)
    return combined.select("request_id", "ticker", value.alias("value"), count.alias("n")).where(
        F.col("value").isNotNull()
    )
