"""Declared schemas of every table the library reads or writes.

Nothing is inferred from data: each reader passes one of these schemas, so a
malformed file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)
RATIO = T.DecimalType(12, 6)

#: Longest symbol the stored layers accept.
MAX_SYMBOL_LENGTH = 10

#: Stored-layer key: one row per symbol and trading day.
KEY = ["symbol", "date"]

LANDING = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("outputsize", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

BAR_VALUES = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = ["symbol", "date", *BAR_VALUES]

BARS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

METRIC_VALUES = [
    "close",
    "ma_7",
    "ma_21",
    "ma_50",
    "volatility_21",
    "daily_return",
    "cumulative_return",
]
METRIC_COLUMNS = ["symbol", "date", *METRIC_VALUES]

METRICS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("close", PRICE),
        T.StructField("ma_7", PRICE),
        T.StructField("ma_21", PRICE),
        T.StructField("ma_50", PRICE),
        T.StructField("volatility_21", RATIO),
        T.StructField("daily_return", RATIO),
        T.StructField("cumulative_return", RATIO),
        T.StructField("calculated_at", T.TimestampNTZType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("quarantined_at", T.TimestampNTZType()),
    ]
)

#: Tables of a store folder, by name.
#: Bars of a second source: every field but the row's position is text.
BULK_BARS = T.StructType([T.StructField("row_id", T.LongType()), *[T.StructField(c, T.StringType()) for c in BAR_COLUMNS]])

TABLES = {
    "price_payloads": LANDING,
    "daily_prices": BARS,
    "price_metrics": METRICS,
    "watchlist": WATCHLIST,
}


def metric_type(name: str) -> T.DataType:
    """Stored type of a metric column."""
    return RATIO if name in ("volatility_21", "daily_return", "cumulative_return") else PRICE
