"""Per-symbol price metrics: returns, moving averages and volatility.

A series is one exact symbol string in date order; windows count bars, not
calendar days. All metrics come from one shuffle on ``symbol`` and one sort on
``(symbol, date)``; every window below shares that ordering, so the plan has a
single exchange however many metrics are asked for.

Exactness:

* Moving averages are taken over the stored decimals, so the mean is exact
  before it is rounded half away from zero to 4 places.
* Returns and volatility are computed in double precision from the unrounded
  returns and rounded once, half away from zero, to 6 places.
* A value outside its column's range (for example a return of a million after
  a sub-cent close) cannot be stored, so the whole symbol is dropped rather
  than stored with a hole.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.schemas import METRIC_COLUMNS, PRICE, RATIO

__all__ = [
    "MOVING_AVERAGE_WINDOWS",
    "VOLATILITY_WINDOW",
    "PERIODS_PER_YEAR",
    "metric_rows",
    "with_reach",
    "matters",
    "metric_frame",
    "compute_metrics",
    "daily_return",
    "cumulative_return",
    "moving_averages",
    "volatility_21",
    "COMPUTE_METRICS_SQL",
    "metrics_sql",
]

#: Trailing moving-average lengths, in bars.
MOVING_AVERAGE_WINDOWS = (7, 21, 50)
#: Bars of daily returns in one volatility window.
VOLATILITY_WINDOW = 21
#: Trading days per year, used to annualise daily volatility.
PERIODS_PER_YEAR = 252
#: Bars up to and including its own that a bar's metrics look at, besides the first of the series.
BARS_IN_VIEW = max(*MOVING_AVERAGE_WINDOWS, VOLATILITY_WINDOW + 1)


def series_window() -> Window:
    """Bars of one exact symbol, oldest first."""
    return Window.partitionBy("symbol").orderBy("date")


def metric_rows(
    bars: DataFrame,
    ma_windows: tuple[int, ...] = MOVING_AVERAGE_WINDOWS,
    vol_window: int = VOLATILITY_WINDOW,
    periods_per_year: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Rounded metrics of every bar, with the unrounded daily return and whether a value doesn't fit its column.

    Columns: ``symbol, date, close, ma_<k>..., volatility_21, daily_return,
    cumulative_return, raw_return, unstorable``. ``raw_return`` is the double-precision
    return before rounding; the volatility column is named ``volatility_21``
    whatever ``vol_window`` is, as the stored layer names it. ``symbol`` can be of any type that
    tells series apart.
    """
    w = series_window()
    close = F.col("close").cast("double")
    prev = F.lag(close).over(w)
    first = F.first(close).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    n = F.row_number().over(w)
    ma_names = [f"ma_{k}" for k in ma_windows]
    step1 = bars.select(
        "symbol",
        "date",
        "close",
        F.when(prev != 0, close / prev - 1).alias("raw_return"),
        F.when((n > 1) & (first != 0), close / first - 1).alias("raw_cumulative"),
        *[
            F.avg("close").over(w.rowsBetween(-(k - 1), Window.currentRow)).alias(f"raw_{name}")
            for k, name in zip(ma_windows, ma_names)
        ],
    )
    vw = w.rowsBetween(-(vol_window - 1), Window.currentRow)
    ret = F.col("raw_return")
    step2 = step1.select(
        "*",
        F.when(
            F.count(ret).over(vw) >= 2,
            F.stddev_samp(ret).over(vw) * F.sqrt(F.lit(float(periods_per_year))),
        ).alias("raw_volatility"),
    )
    rounded = step2.select(
        "symbol",
        "date",
        "close",
        # Adjusted closes are quotients; 12 places drop their error, so that ties round as exact values do.
        *[F.round(f"raw_{name}", 12).cast(PRICE).alias(name) for name in ma_names],
        F.col("raw_volatility").try_cast(RATIO).alias("volatility_21"),
        F.col("raw_return").try_cast(RATIO).alias("daily_return"),
        F.col("raw_cumulative").try_cast(RATIO).alias("cumulative_return"),
        "raw_return",
        "raw_volatility",
        "raw_cumulative",
    )
    unstorable = reduce(
        or_,
        [
            F.col(raw).isNotNull() & F.col(out).isNull()
            for raw, out in (
                ("raw_volatility", "volatility_21"),
                ("raw_return", "daily_return"),
                ("raw_cumulative", "cumulative_return"),
            )
        ],
    )
    return rounded.withColumn("unstorable", unstorable).drop("raw_volatility", "raw_cumulative")


def with_reach(bars: DataFrame) -> DataFrame:
    """Adds how long each bar matters to the metrics of later bars, in series that grow over time.

    ``bars`` has one row per (symbol, date) and the day it became known, ``since``. A bar's metrics look at the
    ``BARS_IN_VIEW`` latest bars up to it and at the first bar known. So a bar no longer matters to those after
    ``reach``, the date of as many bars later, once these are all known, from the day ``covered`` on, unless it
    is the first one known, which it can only be before the day ``preceded``. All three are null if that never happens.
    """
    w = series_window()
    following = w.rowsBetween(1, BARS_IN_VIEW)
    return bars.select(
        "*",
        F.lead("date", BARS_IN_VIEW).over(w).alias("reach"),
        F.when(F.count("since").over(following) == BARS_IN_VIEW, F.max("since").over(following)).alias("covered"),
        F.min("since").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("preceded"),
    )


def matters(day: Column, start: Column | None = None) -> Column:
    """Whether a bar of :func:`with_reach` matters on ``day`` to the bars from the date ``start`` on, or to the latest one."""
    needed = F.col("covered").isNull() | (day < F.col("covered")) | F.col("preceded").isNull() | (day < F.col("preceded"))
    return needed if start is None else needed | (F.col("reach") >= start)


def metric_frame(bars: DataFrame, **settings) -> DataFrame:
    """:func:`metric_rows` of the symbols whose values all fit their columns."""
    dropped = F.max(F.col("unstorable").cast("int")).over(Window.partitionBy("symbol"))
    return metric_rows(bars, **settings).withColumn("dropped", dropped).where("dropped = 0").drop("dropped", "unstorable")


def compute_metrics(bars: DataFrame) -> DataFrame:
    """The stored metrics of every bar of every kept symbol.

    One row per input bar, in the stored layer's nine columns. Input order does
    not change values, and symbols do not affect each other.
    """
    return metric_frame(bars).select(*METRIC_COLUMNS)


def daily_return(bars: DataFrame) -> DataFrame:
    """Close-to-close return of every bar: ``symbol, date, daily_return``."""
    return metric_frame(bars).select("symbol", "date", "daily_return")


def cumulative_return(bars: DataFrame) -> DataFrame:
    """Return since the symbol's first bar: ``symbol, date, cumulative_return``."""
    return metric_frame(bars).select("symbol", "date", "cumulative_return")


def moving_averages(bars: DataFrame, windows: tuple[int, ...] = MOVING_AVERAGE_WINDOWS) -> DataFrame:
    """Trailing means of close over ``windows`` bars: ``symbol, date, ma_<k>...``."""
    return metric_frame(bars, ma_windows=windows).select(
        "symbol", "date", *[f"ma_{k}" for k in windows]
    )


def volatility_21(
    bars: DataFrame, window: int = VOLATILITY_WINDOW, periods_per_year: int = PERIODS_PER_YEAR
) -> DataFrame:
    """Annualised sample volatility of daily returns: ``symbol, date, volatility_21``."""
    return metric_frame(bars, vol_window=window, periods_per_year=periods_per_year).select(
        "symbol", "date", "volatility_21"
    )


#: The metrics in DuckDB SQL over a relation of bars named by ``{source}``,
#: an independent statement of the same rules, up to the last relation ``c``. Averages use integer
#: arithmetic, rounding half away from zero exactly.
METRICS_SQL_TEMPLATE = """
WITH r AS (
  SELECT symbol, date, close, CAST(close * 10000 AS HUGEINT) AS u,
         CASE WHEN LAG(close::DOUBLE) OVER w <> 0
              THEN close::DOUBLE / LAG(close::DOUBLE) OVER w - 1 END AS ret,
         CASE WHEN ROW_NUMBER() OVER w > 1 AND FIRST_VALUE(close::DOUBLE) OVER w <> 0
              THEN close::DOUBLE / FIRST_VALUE(close::DOUBLE) OVER w - 1 END AS cum
  FROM {source}
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
), s AS (
  SELECT symbol, date, close, ret, cum,
         SUM(u) OVER w7 AS s7, COUNT(*) OVER w7 AS n7,
         SUM(u) OVER w21 AS s21, COUNT(*) OVER w21 AS n21,
         SUM(u) OVER w50 AS s50, COUNT(*) OVER w50 AS n50,
         CASE WHEN COUNT(ret) OVER w21 >= 2 THEN STDDEV_SAMP(ret) OVER w21 * SQRT(252) END AS vol
  FROM r
  WINDOW w7  AS (PARTITION BY symbol ORDER BY date ROWS 6 PRECEDING),
         w21 AS (PARTITION BY symbol ORDER BY date ROWS 20 PRECEDING),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING)
), c AS (
  SELECT symbol, date, close, ret, cum, vol,
         CAST(CAST(SIGN(s7) * ((2 * ABS(s7) + n7) // (2 * n7)) AS DECIMAL(18, 0)) * 0.0001
              AS DECIMAL(12, 4)) AS ma_7,
         CAST(CAST(SIGN(s21) * ((2 * ABS(s21) + n21) // (2 * n21)) AS DECIMAL(18, 0)) * 0.0001
              AS DECIMAL(12, 4)) AS ma_21,
         CAST(CAST(SIGN(s50) * ((2 * ABS(s50) + n50) // (2 * n50)) AS DECIMAL(18, 0)) * 0.0001
              AS DECIMAL(12, 4)) AS ma_50,
         TRY_CAST(vol AS DECIMAL(12, 6)) AS volatility_21,
         TRY_CAST(ret AS DECIMAL(12, 6)) AS daily_return,
         TRY_CAST(cum AS DECIMAL(12, 6)) AS cumulative_return
  FROM s
)
"""
#: Whether a row of the last relation holds a value that doesn't fit its column.
UNSTORABLE_SQL = """(vol IS NOT NULL AND volatility_21 IS NULL) OR (ret IS NOT NULL AND daily_return IS NULL)
  OR (cum IS NOT NULL AND cumulative_return IS NULL)"""
METRIC_NAMES_SQL = "close, ma_7, ma_21, ma_50, volatility_21, daily_return, cumulative_return"


def metrics_sql(source: str) -> str:
    """The metrics SQL over the bars relation ``source``."""
    rows = METRICS_SQL_TEMPLATE.replace("{source}", source)
    return f"{rows}SELECT symbol, date, {METRIC_NAMES_SQL} FROM c WHERE symbol NOT IN (SELECT symbol FROM c WHERE {UNSTORABLE_SQL})"


def latest_metrics_sql(source: str) -> str:
    """The latest row of every series of ``source``, unless one of its own values doesn't fit."""
    rows = METRICS_SQL_TEMPLATE.replace("{source}", source)
    latest = "SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1"
    return f"{rows}SELECT symbol, date, {METRIC_NAMES_SQL} FROM ({latest}) l WHERE NOT ({UNSTORABLE_SQL})"


#: Metrics of every stored bar.
COMPUTE_METRICS_SQL = metrics_sql("daily_prices")
DAILY_RETURN_SQL = f"SELECT symbol, date, daily_return FROM ({COMPUTE_METRICS_SQL}) m"
CUMULATIVE_RETURN_SQL = f"SELECT symbol, date, cumulative_return FROM ({COMPUTE_METRICS_SQL}) m"
MOVING_AVERAGES_SQL = f"SELECT symbol, date, ma_7, ma_21, ma_50 FROM ({COMPUTE_METRICS_SQL}) m"
VOLATILITY_21_SQL = f"SELECT symbol, date, volatility_21 FROM ({COMPUTE_METRICS_SQL}) m"
