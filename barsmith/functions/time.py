"""Run timestamps, kept as UTC wall-clock ``timestamp_ntz`` values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utc_now() -> dt.datetime:
    """The current UTC wall-clock time, without a zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def timestamp_literal(ts: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal that no session time zone can shift."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())
