"""Column names and types of the event tables.

The common event schema is a tagged union: a row is a trade ``T``, a quote
``Q`` or a bad record ``B``.  Columns that do not apply to a record type are
null, and ``partition`` always equals ``rec_type``.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(18, 4)

# Record classes of the common event schema.
TRADE = "T"
QUOTE = "Q"
BAD = "B"

# One event is identified by this key; later arrivals of the same key are
# corrections of earlier ones.
EVENT_KEY = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]

# A time series: one symbol on one trade date, over all exchanges.
SERIES = ["trade_dt", "symbol"]

EVENT_COLUMNS = [
    "trade_dt", "rec_type", "symbol", "exchange", "event_tm", "event_seq_nb",
    "arrival_tm", "trade_pr", "bid_pr", "bid_size", "ask_pr", "ask_size",
    "partition",
]

TRADE_COLUMNS = [
    "rec_type", "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb",
    "arrival_tm", "trade_pr",
]

QUOTE_COLUMNS = [
    "rec_type", "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb",
    "arrival_tm", "bid_pr", "bid_size", "ask_pr", "ask_size",
]

# End-of-day rows of both classes in one frame (no partition column).
EOD_ORDER = [
    "rec_type", "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb",
    "arrival_tm", "trade_pr", "bid_pr", "bid_size", "ask_pr", "ask_size",
]

# Payload compared, in this order, to break ties between versions of one
# event that share an arrival time.
TRADE_PAYLOAD = ["trade_pr"]
QUOTE_PAYLOAD = ["bid_pr", "bid_size", "ask_pr", "ask_size"]

ENRICHED_COLUMNS = [
    "trade_dt", "event_tm", "symbol", "event_seq_nb", "bid_pr", "bid_size",
    "ask_pr", "ask_size", "last_trade_pr", "last_mov_avg_pr", "bid_pr_mv",
    "ask_pr_mv",
]


def event_schema(price_type: T.DecimalType = PRICE_TYPE) -> T.StructType:
    """The 13-column common event schema."""
    return T.StructType([
        T.StructField("trade_dt", T.DateType()),
        T.StructField("rec_type", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("event_tm", T.TimestampNTZType()),
        T.StructField("event_seq_nb", T.IntegerType()),
        T.StructField("arrival_tm", T.TimestampNTZType()),
        T.StructField("trade_pr", price_type),
        T.StructField("bid_pr", price_type),
        T.StructField("bid_size", T.IntegerType()),
        T.StructField("ask_pr", price_type),
        T.StructField("ask_size", T.IntegerType()),
        T.StructField("partition", T.StringType(), nullable=False),
    ])


def avg_type(price_type: T.DecimalType) -> T.DecimalType:
    """Type of a mean of prices: four more digits of scale and precision."""
    return T.DecimalType(min(38, price_type.precision + 4), price_type.scale + 4)


def movement_type(price_type: T.DecimalType) -> T.DecimalType:
    """Type of a price minus a mean price."""
    a = avg_type(price_type)
    return T.DecimalType(min(38, a.precision + 1), a.scale)


def spread_type(price_type: T.DecimalType) -> T.DecimalType:
    """Type of the difference of two prices."""
    return T.DecimalType(min(38, price_type.precision + 1), price_type.scale)


LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])
