"""Fixed schemas and names shared by the price and text jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 positional fields of a landed price line, in file order.  Field 8 is
# written ``ex-dividend`` in the files and stored as ``ex_dividend``.
PRICE_FIELDS = [
    "ticker", "date", "open", "high", "low", "close", "volume", "ex_dividend",
    "split_ratio", "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume",
]

# The header line some landed price files begin with (and which turns up mid-file).
PRICE_HEADER = (
    "ticker,date,open,high,low,close,volume,ex-dividend,split_ratio,"
    "adj_open,adj_high,adj_low,adj_close,adj_volume"
)

# Numeric columns of a daily bar, fields 3 to 14 of a line.
NUMERIC_FIELDS = PRICE_FIELDS[2:]

# Price fields an interval aggregate may read, and the aggregates it may apply.
AGG_FIELDS = ("close", "low", "high")
AGG_OPS = ("avg", "min", "max")

BAR_COLUMNS = ["ticker", "trade_date", *NUMERIC_FIELDS]
BAR_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("trade_date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in NUMERIC_FIELDS]
)

# Daily bars as stored, with their delivery metadata.
DAILY_BARS_COLUMNS = [*BAR_COLUMNS, "feed_file", "received_at"]
DAILY_BARS_SCHEMA = T.StructType(
    BAR_SCHEMA.fields
    + [T.StructField("feed_file", T.StringType()), T.StructField("received_at", T.TimestampType())]
)

PRICE_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

CORPUS_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

# Reasons a price line cannot be used, in the order they are checked.
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_DATE = "bad_date"
REASON_BAD_PRICE = "bad_price"
