"""Catalogue, consistency and ranking reports over the stored layers."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.metrics import COMPUTE_METRICS_SQL, compute_metrics, metric_frame
from barsmith.schemas import KEY, METRIC_COLUMNS, METRIC_VALUES

__all__ = [
    "symbol_coverage",
    "stale_metric_rows",
    "metric_drift",
    "metrics_lag",
    "metrics_for_range",
    "latest_metrics",
    "top_daily_movers",
    "top_volatility_latest",
    "return_quantiles_approx",
    "landed_keys_approx",
    "metric_records",
]


def symbol_coverage(bars: DataFrame) -> DataFrame:
    """Per stored symbol: first and last stored dates and the number of bars."""
    return bars.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
    )


def stale_metric_rows(bars: DataFrame, metrics: DataFrame) -> DataFrame:
    """Stored metric rows that differ from a recomputation over the stored bars.

    ``differing`` counts the value columns that differ; a null equals a null
    and differs from any value. Keys present in only one table are ignored.
    """
    fresh = compute_metrics(bars)
    old = metrics.select(*KEY, *[F.col(c).alias(f"old_{c}") for c in METRIC_VALUES])
    joined = fresh.join(old, on=KEY, how="inner")
    differing = reduce(
        add, [(~F.col(c).eqNullSafe(F.col(f"old_{c}"))).cast("int") for c in METRIC_VALUES]
    )
    return joined.select(*KEY, differing.alias("differing")).where(F.col("differing") > 0)


def metric_drift(bars: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per symbol, the largest absolute difference between stored and recomputed values of each column.

    Only keys in both count. A null on either side is left out; a column without
    any pair of values has a null drift.
    """
    old = metrics.select(*KEY, *[F.col(c).alias(f"old_{c}") for c in METRIC_VALUES])
    drifts = [F.max(F.abs(F.col(c) - F.col(f"old_{c}"))).alias(f"{c}_drift") for c in METRIC_VALUES]
    return compute_metrics(bars).join(old, KEY).groupBy("symbol").agg(*drifts)


def metrics_lag(bars: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per symbol of either layer: how the metrics layer trails the bar layer.

    One full outer join on the key marks each key as bar-only, metric-only or
    both; a per-symbol aggregate (combined map-side) then counts them.
    """
    b = bars.select(*KEY, F.lit(True).alias("has_bar"))
    m = metrics.select(*KEY, F.lit(True).alias("has_metric"))
    both = b.join(m, on=KEY, how="full_outer")
    has_bar, has_metric = F.col("has_bar").isNotNull(), F.col("has_metric").isNotNull()
    return both.groupBy("symbol").agg(
        F.max(F.when(has_bar, F.col("date"))).alias("last_bar_date"),
        F.max(F.when(has_metric, F.col("date"))).alias("last_metric_date"),
        F.count_if(has_bar & ~has_metric).alias("bars_without_metrics"),
        F.count_if(has_metric & ~has_bar).alias("metrics_without_bars"),
    )


def metrics_for_range(
    bars: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Metrics over each symbol's full history, then restricted to the dates.

    The date filter stays above the windows, so a value inside the range still
    reflects the bars before it.
    """
    out = compute_metrics(bars)
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end))
    return out


def _latest_rows(frame: DataFrame) -> DataFrame:
    """Each symbol's newest row; the window reuses the metrics' partitioning."""
    last = F.max("date").over(Window.partitionBy("symbol"))
    return frame.select("*", last.alias("_last")).where(F.col("date") == F.col("_last")).drop("_last")


def latest_metrics(bars: DataFrame) -> DataFrame:
    """The most recent metrics row of every kept symbol."""
    return _latest_rows(compute_metrics(bars)).select(*METRIC_COLUMNS)


def top_daily_movers(bars: DataFrame, top: int = 10) -> DataFrame:
    """Per trading date, the symbols with the highest rounded daily return.

    Ties go to the smaller symbol. The rank filter is applied per task before
    the shuffle on date, so a date with many symbols sends ``top`` rows a task.
    """
    ret = compute_metrics(bars).select("date", "symbol", "daily_return").where(
        F.col("daily_return").isNotNull()
    )
    w = Window.partitionBy("date").orderBy(F.col("daily_return").desc(), F.col("symbol").asc())
    ranked = ret.select("*", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= top).select("date", "rank", "symbol", "daily_return")


def top_volatility_latest(bars: DataFrame, top: int = 20) -> DataFrame:
    """The symbols whose latest annualised volatility is highest.

    A global top-k keeps ``top`` rows per task before the final merge; the rank
    is numbered only over those ``top`` rows.
    """
    latest = _latest_rows(compute_metrics(bars)).where(F.col("volatility_21").isNotNull())
    order = [F.col("volatility_21").desc(), F.col("symbol").asc()]
    best = latest.select("symbol", "date", "volatility_21").orderBy(*order).limit(top)
    ranked = best.select("*", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    return ranked.select("rank", "symbol", "date", "volatility_21")


def return_quantiles_approx(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each symbol's daily returns.

    ``percentile_approx`` keeps a mergeable summary per symbol, combined
    map-side, so a hot symbol never gathers its returns in one place. With the
    default accuracy the rank error is at most n/10000.
    """
    ret = metric_frame(bars).select("symbol", "raw_return").where(F.col("raw_return").isNotNull())
    q = F.percentile_approx("raw_return", [0.05, 0.5, 0.95], accuracy)
    return ret.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_returns"), q.alias("q")
    ).select(
        "symbol",
        "n_returns",
        F.col("q")[0].alias("p05"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p95"),
    )


def landed_keys_approx(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """How many distinct (symbol, date) bars have landed, and how many are new.

    Counting new keys needs membership in the stored layer, and a sketch
    difference cannot bound the error of a small set against a large one, so
    both counts come from one exact plan: landed keys deduplicated map-side,
    one shuffle on the key, one anti-join probe. The answer is exact, which is
    within any tolerance.
    """
    keys = landed.select(*KEY).distinct()
    known = stored.select(*KEY, F.lit(True).alias("stored"))
    flagged = keys.join(known, on=KEY, how="left")
    return flagged.agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("stored").isNull()).alias("new_keys"),
    )


def metric_records(metrics: DataFrame) -> DataFrame:
    """Each stored metrics row as one JSON object text: ``symbol, date, record``.

    Keys appear in stored order; the date is ``yyyy-MM-dd`` and an unknown
    metric is an explicit ``null``, never omitted.
    """
    fields = F.struct(
        F.col("symbol"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        *[F.col(c) for c in METRIC_VALUES],
    )
    return metrics.select(
        "symbol", "date", F.to_json(fields, {"ignoreNullFields": "false"}).alias("record")
    )


#: DuckDB statements of the same reports over ``daily_prices`` and ``price_metrics`` views.
SYMBOL_COVERAGE_SQL = """
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bars
FROM daily_prices GROUP BY symbol
"""
STALE_METRIC_ROWS_SQL = f"""
SELECT f.symbol, f.date,
       CAST((f.close IS DISTINCT FROM o.close)::INT + (f.ma_7 IS DISTINCT FROM o.ma_7)::INT
          + (f.ma_21 IS DISTINCT FROM o.ma_21)::INT + (f.ma_50 IS DISTINCT FROM o.ma_50)::INT
          + (f.volatility_21 IS DISTINCT FROM o.volatility_21)::INT
          + (f.daily_return IS DISTINCT FROM o.daily_return)::INT
          + (f.cumulative_return IS DISTINCT FROM o.cumulative_return)::INT AS INTEGER) AS differing
FROM ({COMPUTE_METRICS_SQL}) f JOIN price_metrics o USING (symbol, date)
WHERE differing > 0
"""
METRICS_LAG_SQL = """
WITH k AS (
  SELECT coalesce(b.symbol, m.symbol) AS symbol, coalesce(b.date, m.date) AS date,
         b.symbol IS NOT NULL AS has_bar, m.symbol IS NOT NULL AS has_metric
  FROM (SELECT symbol, date FROM daily_prices) b
  FULL OUTER JOIN (SELECT symbol, date FROM price_metrics) m USING (symbol, date)
)
SELECT symbol,
       max(date) FILTER (WHERE has_bar) AS last_bar_date,
       max(date) FILTER (WHERE has_metric) AS last_metric_date,
       count(*) FILTER (WHERE has_bar AND NOT has_metric) AS bars_without_metrics,
       count(*) FILTER (WHERE has_metric AND NOT has_bar) AS metrics_without_bars
FROM k GROUP BY symbol
"""
LATEST_METRICS_SQL = f"""
SELECT * FROM ({COMPUTE_METRICS_SQL}) m
QUALIFY date = max(date) OVER (PARTITION BY symbol)
"""
TOP_DAILY_MOVERS_SQL = f"""
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY daily_return DESC, symbol) AS INTEGER) AS rank,
       symbol, daily_return
FROM ({COMPUTE_METRICS_SQL}) m
WHERE daily_return IS NOT NULL
QUALIFY rank <= 10
"""
TOP_VOLATILITY_LATEST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY volatility_21 DESC, symbol) AS INTEGER) AS rank,
       symbol, date, volatility_21
FROM ({LATEST_METRICS_SQL}) l
WHERE volatility_21 IS NOT NULL
QUALIFY rank <= 20
"""


def bar_anomalies(bars: DataFrame) -> DataFrame:
    """Stored bars whose prices break the shape of a daily bar.

    The bar layer accepts any prices the vendor sent, so this report lists each
    stored bar with at least one problem: ``low_above_high``, ``open_outside``
    or ``close_outside`` the [low, high] range, or ``non_positive`` (a price of
    zero or less). ``problems`` holds every problem of the bar, in that order.
    It is a projection and a filter, evaluated in the scan stage.
    """
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    checks = [
        ("low_above_high", lo > h),
        ("open_outside", (o < lo) | (o > h)),
        ("close_outside", (c < lo) | (c > h)),
        ("non_positive", (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    flagged = bars.select("symbol", "date", "open", "high", "low", "close", problems.alias("problems"))
    return flagged.where(F.size("problems") > 0)


BAR_ANOMALIES_SQL = """
SELECT symbol, date, open, high, low, close,
       list_filter([CASE WHEN low > high THEN 'low_above_high' END,
                    CASE WHEN open < low OR open > high THEN 'open_outside' END,
                    CASE WHEN close < low OR close > high THEN 'close_outside' END,
                    CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive' END],
                   lambda x: x IS NOT NULL) AS problems
FROM daily_prices
WHERE low > high OR open < low OR open > high OR close < low OR close > high
   OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
"""


def numbered_trading_days(bars: DataFrame) -> DataFrame:
    """``date, day``: every date with a bar of some symbol, numbered from 1. Its size is bounded by the calendar."""
    return bars.select("date").distinct().withColumn("day", F.row_number().over(Window.orderBy("date")))


def history_gaps(bars: DataFrame) -> DataFrame:
    """Pairs of consecutive bars of a symbol with trading days missing between them.

    A trading day is any date with a stored bar of some symbol. The days are
    numbered once, so a gap is a jump in the numbers. There is one row per day in
    that calendar, whatever the number of symbols.
    """
    days = numbered_trading_days(bars)
    series = Window.partitionBy("symbol").orderBy("date")
    steps = bars.select("symbol", "date").join(days, "date").select(
        "symbol",
        F.lag("date").over(series).alias("last_before"),
        F.col("date").alias("first_after"),
        (F.col("day") - F.lag("day").over(series) - 1).cast("bigint").alias("missing_days"),
    )
    return steps.where("missing_days > 0")


HISTORY_GAPS_SQL = """
WITH days AS (SELECT DISTINCT date FROM daily_prices),
steps AS (SELECT symbol, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS last_before, date AS first_after FROM daily_prices)
SELECT symbol, last_before, first_after, count(*) AS missing_days
FROM steps JOIN days ON days.date > last_before AND days.date < first_after GROUP BY ALL
"""


def monthly_bars(bars: DataFrame) -> DataFrame:
    """One open, high, low, close and volume bar per symbol and calendar month."""
    month = F.trunc("date", "month").alias("month")
    return bars.groupBy("symbol", month).agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum(F.col("volume").cast("decimal(28,0)")).cast("decimal(38,0)").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


MONTHLY_BARS_SQL = """
SELECT symbol, date_trunc('month', date)::DATE AS month, arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
  arg_max(close, date) AS close, sum(volume)::DECIMAL(38,0) AS volume, count(*) AS bars
FROM daily_prices GROUP BY ALL
"""
METRIC_DRIFT_SQL = f"""
SELECT symbol, {", ".join(f"max(abs(f.{c} - o.{c})) AS {c}_drift" for c in METRIC_VALUES)}
FROM ({COMPUTE_METRICS_SQL}) f JOIN price_metrics o USING (symbol, date) GROUP BY symbol
"""
