"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def canon(v, places: int | None = None):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) if places is not None else v
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, places) for x in v)
    if hasattr(v, "item"):
        return canon(v.item(), places)
    return v


def canon_rows(rows, places: int | None = None) -> Counter:
    return Counter(tuple(canon(v, places) for v in r) for r in rows)


def diff_rows(got, expected, places: int | None = None, show: int = 5) -> str:
    """Empty when both row multisets are equal, else a short description."""
    a, b = canon_rows(got, places), canon_rows(expected, places)
    if a == b:
        return ""
    extra = list((a - b).elements())[:show]
    missing = list((b - a).elements())[:show]
    return (
        f"got {sum(a.values())} rows, expected {sum(b.values())}; "
        f"unexpected {extra}; missing {missing}"
    )


def duck_rows(sql: str, folder: str, tables=("price_payloads", "daily_prices", "price_metrics", "watchlist", "bulk_bars")):
    """Runs ``sql`` in DuckDB over the folder's tables registered as views."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()
