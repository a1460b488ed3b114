"""Merging freshly computed metrics into the stored metrics layer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsmith.operators.metrics import COMPUTE_METRICS_SQL
from barsmith.schemas import KEY, METRIC_COLUMNS

__all__ = ["upsert_metrics"]


def upsert_metrics(old: DataFrame, new: DataFrame) -> DataFrame:
    """Last write wins: old rows without a new row of the same key, plus all new rows.

    A new row replaces all seven values of the old one, nulls included; a full
    join with ``coalesce`` would wrongly keep an old value where the new one is
    null. Extra columns (such as ``calculated_at``) pass through when both
    sides carry them.
    """
    cols = [c for c in old.columns if c in new.columns] or METRIC_COLUMNS
    kept = old.join(new.select(*KEY), on=KEY, how="left_anti")
    return kept.select(*cols).unionByName(new.select(*cols))


#: The stored metrics merged with a recomputation from the stored bars, in DuckDB SQL.
UPSERT_METRICS_SQL = f"""
WITH fresh AS ({COMPUTE_METRICS_SQL})
SELECT symbol, date, close, ma_7, ma_21, ma_50, volatility_21, daily_return, cumulative_return
FROM price_metrics o
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.symbol = o.symbol AND f.date = o.date)
UNION ALL
SELECT * FROM fresh
"""
