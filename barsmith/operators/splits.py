"""Share splits the vendor did not adjust for: finding them, and metrics without them.

After an unadjusted split the price drops to a half, a third or a quarter while the
volume grows by the inverse. Every return and moving average after it is then wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.metrics import compute_metrics, series_window
from barsmith.schemas import METRIC_COLUMNS, PRICE

__all__ = ["with_factors", "split_candidates", "adjusted_closes", "split_adjusted_metrics"]

FACTORS = (2, 3, 4)
#: Holds a price divided by a product of factors with all digits of a double.
ADJUSTED = "decimal(32,24)"


def with_factors(bars: DataFrame) -> DataFrame:
    """The bars with their previous bar's values and ``factor``, null where no split shows.

    Bounds are inclusive and compared in decimals, so they are exact.
    """
    w = series_window()
    pairs = bars.select(
        "symbol", "date", F.lag("close").over(w).alias("previous_close"), "close", F.lag("volume").over(w).alias("previous_volume"), "volume"
    )
    close, volume, before = F.col("close"), F.col("volume").cast("decimal(20,0)"), F.col("previous_volume").cast("decimal(20,0)")
    traded = (close > 0) & (F.col("previous_close") > 0) & (volume > 0) & (before > 0)
    factor = F.coalesce(*[
        F.when(
            traded
            & (close * (10 * k)).between(F.col("previous_close") * 9, F.col("previous_close") * 11)
            & (volume * 10).between(before * (6 * k), before * (14 * k)),
            k,
        )
        for k in FACTORS
    ])
    return pairs.withColumn("factor", factor)


def split_candidates(bars: DataFrame) -> DataFrame:
    """Bars whose close times 2, 3 or 4 is within 10% of the previous close, and whose
    volume is within 40% of that multiple of the previous volume."""
    return with_factors(bars).where(F.col("factor").isNotNull()).select(
        "symbol", "date", "factor", "previous_close", "close", "previous_volume", "volume"
    )


def adjusted_closes(bars: DataFrame) -> DataFrame:
    """``symbol, date, close`` with closes divided by the factors of all later splits, not rounded."""
    later = Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    divisor = F.coalesce(F.product("factor").over(later), F.lit(1.0))
    return with_factors(bars).select("symbol", "date", (F.col("close").cast("double") / divisor).cast(ADJUSTED).alias("close"))


def split_adjusted_metrics(bars: DataFrame) -> DataFrame:
    """The stored metrics over :func:`adjusted_closes`.

    A symbol without splits keeps its ordinary metrics. All windows share the shuffle on ``symbol``.
    """
    return compute_metrics(adjusted_closes(bars)).withColumn("close", F.round("close", 12).cast(PRICE)).select(*METRIC_COLUMNS)


#: DuckDB statement over a relation ``bars``.
SPLIT_CANDIDATES_SQL = """
WITH pairs AS (
  SELECT symbol, date, lag(close) OVER w AS previous_close, close, lag(volume) OVER w AS previous_volume, volume
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, k AS factor, previous_close, close, previous_volume, volume
FROM pairs, (VALUES (2), (3), (4)) f(k)
WHERE close > 0 AND previous_close > 0 AND volume > 0 AND previous_volume > 0
  AND 10 * k * close BETWEEN 9 * previous_close AND 11 * previous_close
  AND 10 * volume::HUGEINT BETWEEN 6 * k * previous_volume::HUGEINT AND 14 * k * previous_volume::HUGEINT
"""
