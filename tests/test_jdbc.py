"""The database bridge's masking, which needs no database."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from barsmith.sources.jdbc import mask_nan_metrics, masked_metrics_query


def test_nan_metrics_read_back_as_null(spark):
    # A made-up metrics row as a database returns it: doubles, undefined values as NaN.
    nan = math.nan
    raw = spark.createDataFrame(
        [(7, "QRST", dt.date(2025, 6, 3), 41.2, 40.75, 40.75, 40.75, nan, 0.0222777, nan, dt.datetime(2025, 6, 4))],
        "id long, symbol string, date date, close double, ma_7 double, ma_21 double, ma_50 double, "
        "volatility_21 double, daily_return double, cumulative_return double, calculated_at timestamp_ntz",
    )
    (row,) = mask_nan_metrics(raw).collect()
    assert row.volatility_21 is None and row.cumulative_return is None
    assert row.daily_return == Decimal("0.022278") and row.ma_7 == Decimal("40.7500")


def test_masking_subquery_names_every_metric():
    sql = masked_metrics_query("analytics.price_metrics")
    for c in ("close", "ma_7", "ma_21", "ma_50", "volatility_21", "daily_return", "cumulative_return"):
        assert f"NULLIF({c}, 'NaN') AS {c}" in sql
    assert sql.endswith(") masked")
