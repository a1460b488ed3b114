"""Read queries over the stored layers: pages, histories and the symbol list.

Each returns a lazy DataFrame. A single-symbol page plans as a pushed-down
scan filter followed by a top-k sort (``TakeOrderedAndProject``); the
per-symbol variants use a ranked window whose limit Spark applies before the
shuffle (``WindowGroupLimit``), so no symbol sends more than a page per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.symbols import symbol_argument
from barsmith.schemas import BAR_COLUMNS, METRIC_COLUMNS, METRIC_VALUES

__all__ = [
    "DEFAULT_LIMIT",
    "MAX_LIMIT",
    "COMPACT_BARS",
    "check_page",
    "filter_symbol",
    "filter_dates",
    "paginate",
    "project_bars",
    "project_metrics",
    "raw_prices",
    "price_metrics",
    "read_history",
    "list_symbols",
    "trailing_history",
    "metrics_page_per_symbol",
]

#: Rows per page unless asked otherwise, and the most a page may hold.
DEFAULT_LIMIT = 100
MAX_LIMIT = 500
#: Bars a ``compact`` vendor response carries.
COMPACT_BARS = 100


def check_page(limit: int, offset: int) -> None:
    """Refuses a page size outside 0..500 or a negative offset."""
    if not isinstance(limit, int) or not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be an integer from 0 to {MAX_LIMIT}, got {limit!r}")
    if not isinstance(offset, int) or offset < 0:
        raise ValueError(f"offset must be a non-negative integer, got {offset!r}")


def filter_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Rows of the upper-cased, untrimmed symbol, matched exactly."""
    return df.where(F.col("symbol") == F.lit(symbol_argument(symbol)))


def filter_dates(df: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows dated within optional bounds, both inclusive."""
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end))
    return df


def paginate(df: DataFrame, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Newest first: skips ``offset`` rows, then keeps ``limit`` rows."""
    check_page(limit, offset)
    return df.orderBy(F.col("date").desc()).offset(offset).limit(limit)


def project_bars(df: DataFrame) -> DataFrame:
    """Bar result records: prices as doubles of the stored decimals."""
    return df.select(
        "symbol",
        "date",
        *[F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").cast("bigint").alias("volume"),
    )


def project_metrics(df: DataFrame) -> DataFrame:
    """Metric result records, as doubles; an undefined metric reads as null.

    Stored decimals cannot hold NaN, but doubles imported from elsewhere can,
    so NaN is masked as null on the way out.
    """
    return df.select(
        "symbol",
        "date",
        *[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in METRIC_VALUES],
    )


def _require(df: DataFrame, require_rows: bool, what: str) -> DataFrame:
    if require_rows and df.isEmpty():
        raise LookupError(f"no {what} found")
    return df


def raw_prices(
    bars: DataFrame,
    symbol: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
    require_rows: bool = False,
) -> DataFrame:
    """One page of stored bars of one symbol within optional dates, newest first."""
    page = paginate(filter_dates(filter_symbol(bars, symbol), start, end), limit, offset)
    return _require(project_bars(page), require_rows, f"bars for symbol {symbol!r}")


def price_metrics(
    metrics: DataFrame,
    symbol: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
    require_rows: bool = False,
) -> DataFrame:
    """One page of stored metrics of one symbol, newest first, as stored.

    The bounds apply to stored rows; nothing is recomputed, so each value still
    reflects the bars before ``start``.
    """
    page = paginate(filter_dates(filter_symbol(metrics, symbol), start, end), limit, offset)
    return _require(project_metrics(page), require_rows, f"metrics for symbol {symbol!r}")


def read_history(bars: DataFrame, symbol: str) -> DataFrame:
    """Every stored bar of one symbol, oldest first, with stored types."""
    return filter_symbol(bars, symbol).select(*BAR_COLUMNS).orderBy("date")


def list_symbols(bars: DataFrame) -> DataFrame:
    """Distinct stored symbols, compared exactly, in code-point order."""
    return bars.select("symbol").distinct().orderBy("symbol")


def _newest_first_rank(df: DataFrame) -> DataFrame:
    return df.select("*", F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("date").desc())).alias("_pos"))


def trailing_history(bars: DataFrame, outputsize: str | int = "compact") -> DataFrame:
    """The latest bars of every symbol, as a vendor response of that size holds.

    ``"compact"`` keeps the latest 100 bars, ``"full"`` keeps all, and an integer
    keeps that many.
    """
    if outputsize == "full":
        return bars.select(*BAR_COLUMNS)
    n = COMPACT_BARS if outputsize == "compact" else outputsize
    if not isinstance(n, int) or n < 0:
        raise ValueError(f"outputsize must be 'compact', 'full' or a bar count, got {outputsize!r}")
    ranked = _newest_first_rank(bars.select(*BAR_COLUMNS))
    return ranked.where(F.col("_pos") <= n).select(*BAR_COLUMNS)


def metrics_page_per_symbol(metrics: DataFrame, limit: int = 20, offset: int = 5) -> DataFrame:
    """The same stored-metrics page for every symbol: positions offset+1..offset+limit, newest first."""
    check_page(limit, offset)
    ranked = _newest_first_rank(metrics.select(*METRIC_COLUMNS))
    pos = F.col("_pos")
    return ranked.where((pos <= offset + limit) & (pos > offset)).select(*METRIC_COLUMNS)


#: DuckDB statements of the parameter-free read queries with their defaults.
LIST_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM daily_prices ORDER BY symbol"
TRAILING_HISTORY_SQL = """
SELECT symbol, date, open, high, low, close, volume FROM daily_prices
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 100
"""
METRICS_PAGE_PER_SYMBOL_SQL = """
SELECT symbol, date, close, ma_7, ma_21, ma_50, volatility_21, daily_return, cumulative_return
FROM price_metrics
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) BETWEEN 6 AND 25
"""
