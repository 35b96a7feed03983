"""Schemas of the bar, quote and message tables."""

from pyspark.sql import types as T

# The eight bar columns, bound by position when files are read.
BAR_COLUMNS = ["time", "open", "high", "low", "close", "volume", "ticker", "type"]
PRICE_COLUMNS = ["open", "high", "low", "close"]

BAR_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

# Legacy intraday files write the time last under a time-first header.
TIME_LAST_COLUMNS = ["open", "high", "low", "close", "volume", "ticker", "type", "time"]
TIME_LAST_SCHEMA = T.StructType([BAR_SCHEMA[c] for c in TIME_LAST_COLUMNS])

QUOTE_COLUMNS = [
    "quote_time",
    "ticker",
    "ref_price",
    "ceiling_price",
    "floor_price",
    "matched_price",
    "volume",
]

# Typed quote table fed by the message log.
QUOTE_TABLE_COLUMNS = ["message_id", "publish_time"] + QUOTE_COLUMNS

# Keys of a quote message body that hold numbers.
MESSAGE_NUMBER_KEYS = ["Reference", "Ceiling", "Floor", "Matched", "Volume"]

# Price-board columns and the quote columns they become.
BOARD_COLUMNS = {
    "ref_px": "ref_price",
    "ceil_px": "ceiling_price",
    "floor_px": "floor_price",
    "match_px": "matched_price",
    "total_vol": "volume",
}

# Exchange-local time is UTC+7 all year (Asia/Ho_Chi_Minh has no daylight saving).
EXCHANGE_TZ = "Asia/Ho_Chi_Minh"
EXCHANGE_UTC_OFFSET_HOURS = 7
