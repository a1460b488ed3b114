"""Risk of whole series: largest falls, and how symbols move with the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.metrics import metric_frame, series_window
from barsmith.operators.reports import numbered_trading_days
from barsmith.operators.splits import SPLIT_CANDIDATES_SQL, adjusted_closes, with_factors

__all__ = ["max_drawdown", "market_beta"]


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Each symbol's largest fall from an earlier peak: ``symbol, drawdown, peak_date, trough_date, recovered_date``.

    Closes are compared after splits are taken out. Multiplying each close by the factors of all splits
    so far does that in exact decimals, where dividing would round. All steps share the
    shuffle on ``symbol``.
    """
    so_far = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factor = F.coalesce(F.product("factor").over(so_far), F.lit(1.0)).cast("decimal(20,0)")
    values = with_factors(bars).select("symbol", "date", (F.col("close") * factor).alias("value"))
    counted = values.withColumn("peak", F.max("value").over(so_far)).where("peak > 0")
    drawdown = (F.col("value").cast("double") / F.col("peak").cast("double") - 1).cast("decimal(20,6)").alias("drawdown")
    trough = F.min(F.struct(drawdown, "date", "peak")).over(Window.partitionBy("symbol"))
    before, after = F.col("date") < F.col("trough.date"), F.col("date") > F.col("trough.date")
    found = counted.withColumn("trough", trough).groupBy("symbol").agg(
        F.first("trough").alias("trough"),
        F.max(F.when(before & (F.col("value") == F.col("trough.peak")), F.col("date"))).alias("peak_date"),
        F.min(F.when(after & (F.col("value") >= F.col("trough.peak")), F.col("date"))).alias("recovered_date"),
    )
    fell = F.col("trough.drawdown") < 0
    dates = {"peak_date": F.col("peak_date"), "trough_date": F.col("trough.date"), "recovered_date": F.col("recovered_date")}
    return found.select("symbol", "trough.drawdown", *[F.when(fell, date).alias(name) for name, date in dates.items()])


def market_beta(bars: DataFrame) -> DataFrame:
    """The slope and correlation of each symbol's daily returns with the day's average return.

    Returns are split-adjusted. A return across a missing trading day spans several days and is left out.
    The market's return is one row per trading day, so it joins without moving the bars.
    """
    closes = adjusted_closes(bars)
    days = numbered_trading_days(bars)
    returns = metric_frame(closes).select("symbol", "date", F.col("raw_return").alias("own")).join(days, "date")
    previous = F.lag("day").over(series_window())
    daily = returns.withColumn("previous", previous).where((F.col("day") == F.col("previous") + 1) & F.col("own").isNotNull())
    market = daily.groupBy("date").agg(F.avg("own").alias("market"))
    together = F.covar_pop("own", "market")  # Spark's own corr() fails on equal values
    varies = {c: F.min(c) < F.max(c) for c in ("own", "market")}
    return (
        daily.join(market, "date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("returns"),
            F.when(varies["market"], F.regr_slope("own", "market")).alias("beta"),
            F.when(varies["market"] & varies["own"], F.try_divide(together, F.stddev_pop("own") * F.stddev_pop("market"))).alias("correlation"),
        )
        .where("returns >= 2")
    )


#: DuckDB statements over a relation ``bars``.
_FACTORS_SQL = f"factors AS (SELECT symbol, date, factor FROM ({SPLIT_CANDIDATES_SQL}) s)"
MAX_DRAWDOWN_SQL = f"""
WITH {_FACTORS_SQL}, v AS (
  SELECT b.symbol, b.date, b.close::DECIMAL(24, 4) * coalesce(
    (SELECT product(factor) FROM factors f WHERE f.symbol = b.symbol AND f.date <= b.date), 1)::DECIMAL(12, 0) AS value
  FROM bars b
), p AS (
  SELECT *, max(value) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM v
), d AS (
  SELECT *, (value::DOUBLE / peak::DOUBLE - 1)::DECIMAL(20, 6) AS drawdown FROM p WHERE peak > 0
), t AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown, date) = 1
)
SELECT symbol, drawdown,
  CASE WHEN drawdown < 0 THEN (SELECT max(d.date) FROM d WHERE d.symbol = t.symbol AND d.date < t.date AND d.value = t.peak) END,
  CASE WHEN drawdown < 0 THEN date END,
  CASE WHEN drawdown < 0 THEN (SELECT min(d.date) FROM d WHERE d.symbol = t.symbol AND d.date > t.date AND d.value >= t.peak) END
FROM t
"""
