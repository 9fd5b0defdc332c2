"""Explicit schemas for every stored relation.

Reading with a declared schema keeps types stable when a vendor file or an
upstream writer drifts, and lets Spark skip schema inference at scale.
"""

from __future__ import annotations

from pyspark.sql import types as T

SYMBOLS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("tz", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
        T.StructField("is_benchmark", T.BooleanType()),
    ]
)

LOAD_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("symbols_requested", T.StringType()),
        T.StructField("history_days", T.IntegerType()),
        T.StructField("target", T.StringType()),
    ]
)

DELIVERIES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("requested_start", T.DateType()),
        T.StructField("requested_end", T.DateType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_text", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

# One row of a landed vendor file, tagged with its delivery and position.
FEED_BARS = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("row_num", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
    ]
)

# The ten-column raw bar table.  date and symbol are declared required, but
# the storage does not enforce it; the key checks report violations.
RAW_BARS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("load_timestamp", T.TimestampType()),
        T.StructField("load_date", T.DateType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_BARS.fields]
STAGING_COLUMNS = ["date", "symbol", "open", "high", "low", "close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close"]

DAILY_COLUMNS = STAGING_COLUMNS + [
    "daily_return",
    "daily_volatility",
    "moving_avg_5d",
    "day_of_week",
    "day_direction",
]

WEEKLY_COLUMNS = [
    "week_starting",
    "symbol",
    "avg_daily_return",
    "avg_daily_volatility",
    "weekly_high",
    "weekly_low",
    "weekly_volume",
    "trading_days",
    "week_open",
    "week_close",
    "weekly_return",
]

LAG_CLOSE_COLUMNS = [f"prev_close_{k}" for k in range(1, 6)]

FEATURE_COLUMNS = (
    ["symbol", "date", "close"]
    + LAG_CLOSE_COLUMNS
    + ["volume", "prev_volume_1", "price_change", "price_change_pct", "volume_change_pct"]
)

# The nine model inputs, in the order the forests see them.
MODEL_FEATURES = LAG_CLOSE_COLUMNS + [
    "prev_volume_1",
    "price_change",
    "price_change_pct",
    "volume_change_pct",
]

TABLE_SCHEMAS = {
    "symbols": SYMBOLS,
    "load_runs": LOAD_RUNS,
    "deliveries": DELIVERIES,
    "feed_bars": FEED_BARS,
    "raw_bars": RAW_BARS,
}
