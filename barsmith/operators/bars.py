"""Landed bars against the stored bar layer (first write wins)."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.schemas import BAR_COLUMNS, BAR_VALUES, KEY, MAX_SYMBOL_LENGTH, PRICE
from barsmith.functions.payloads import DECIMAL_NUMERAL, FIRST_DATE, INTEGER_NUMERAL
from barsmith.functions.symbols import clean_symbol, duckdb_clean_symbol
from barsmith.operators.payloads import PAYLOAD_CTES

__all__ = [
    "conform_bars",
    "first_landed_bars",
    "dedupe_landed_bars",
    "insert_new_bars",
    "partial_bars",
    "ignored_corrections",
    "backfilled_symbols",
    "new_bulk_bars",
    "settled_bars",
    "unify_symbols",
]

#: Trading closes at 21:00 UTC at the latest; a bar fetched on its own day
#: before then may be incomplete.
CLOSE_HOUR_UTC = 21


def conform_bars(rows: DataFrame) -> DataFrame:
    """Fits bars given as text to the stored types: ``row_id``, the bar columns and ``reason``.

    Symbols are upper-cased and prices rounded half away from zero to 4 places.
    A row that can't be stored has only its ``row_id`` and the first ``reason`` that
    applies: ``missing`` (a null field), ``symbol_too_long``, ``bad_date`` (not a real
    day as yyyy-MM-dd), ``bad_price`` (not a plain decimal numeral), ``price_overflow``
    or ``bad_volume`` (not a whole number of 64 bits). ``reason`` is null for accepted rows.
    """
    prices = ["open", "high", "low", "close"]
    symbol = F.upper("symbol")
    day = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("date").try_cast("date"))
    date = F.when(day >= F.lit(FIRST_DATE).cast("date"), day)
    typed = {c: F.col(c).try_cast(PRICE) for c in prices}
    volume = F.when(F.col("volume").rlike(INTEGER_NUMERAL), F.col("volume").try_cast("bigint"))

    def any_of(checks) -> Column:
        return reduce(or_, checks)

    reason = (
        F.when(any_of(F.col(c).isNull() for c in BAR_COLUMNS), "missing")
        .when(F.length(symbol) > MAX_SYMBOL_LENGTH, "symbol_too_long")
        .when(date.isNull(), "bad_date")
        .when(any_of(~F.col(c).rlike(DECIMAL_NUMERAL) for c in prices), "bad_price")
        .when(any_of(typed[c].isNull() for c in prices), "price_overflow")
        .when(volume.isNull(), "bad_volume")
    )
    fitted = {"symbol": symbol, "date": date, **typed, "volume": volume}
    return rows.select("row_id", *[F.when(reason.isNull(), v).alias(c) for c, v in fitted.items()], reason.alias("reason"))


CONFORM_BARS_SQL = r"""
WITH judged AS (
  SELECT *, CASE
    WHEN symbol IS NULL OR date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
      OR volume IS NULL THEN 'missing'
    WHEN length(upper(symbol)) > 10 THEN 'symbol_too_long'
    WHEN NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR coalesce(try_cast(date AS DATE) < DATE '0001-01-01', true) THEN 'bad_date'
    WHEN NOT list_bool_and([regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') FOR x IN [open, high, low, close]])
      THEN 'bad_price'
    WHEN NOT list_bool_and([try_cast(x AS DECIMAL(12,4)) IS NOT NULL FOR x IN [open, high, low, close]]) THEN 'price_overflow'
    WHEN NOT regexp_full_match(volume, '[+-]?[0-9]+') OR try_cast(volume AS BIGINT) IS NULL THEN 'bad_volume'
  END AS reason FROM bulk_bars)
SELECT row_id, CASE WHEN reason IS NULL THEN upper(symbol) END AS symbol,
  CASE WHEN reason IS NULL THEN try_cast(date AS DATE) END AS date,
  CASE WHEN reason IS NULL THEN try_cast(open AS DECIMAL(12,4)) END AS open,
  CASE WHEN reason IS NULL THEN try_cast(high AS DECIMAL(12,4)) END AS high,
  CASE WHEN reason IS NULL THEN try_cast(low AS DECIMAL(12,4)) END AS low,
  CASE WHEN reason IS NULL THEN try_cast(close AS DECIMAL(12,4)) END AS close,
  CASE WHEN reason IS NULL THEN try_cast(volume AS BIGINT) END AS volume, reason
FROM judged
"""


def first_landed_bars(landed: DataFrame) -> DataFrame:
    """One bar per (symbol, date), from the response that landed first: the bar columns, ``fetch_id`` and ``landed_at``.

    Landing order is (landed_at, fetched_at, fetch_id). The lexicographic
    minimum of that struct, carrying the bar values, is taken per key, so values
    are never mixed across responses. The aggregate combines map-side before
    the shuffle, so a symbol polled all day sends one row per date and task.
    """
    first = F.min(
        F.struct("landed_at", "fetched_at", "fetch_id", *BAR_VALUES)
    ).alias("first")
    return landed.groupBy(*KEY).agg(first).select(*KEY, *[F.col(f"first.{c}").alias(c) for c in (*BAR_VALUES, "fetch_id", "landed_at")])


def dedupe_landed_bars(landed: DataFrame) -> DataFrame:
    """One bar per (symbol, date), from the response that landed first, with its ``fetch_id``."""
    return first_landed_bars(landed).drop("landed_at")


def insert_new_bars(deduped: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicated landed bars whose (symbol, date) is not stored yet.

    A landed bar for a stored key is dropped even when its values differ: the
    stored layer is immutable.
    """
    return deduped.join(stored.select(*KEY), on=KEY, how="left_anti").select(*BAR_COLUMNS)


def new_bulk_bars(conformed: DataFrame, stored: DataFrame) -> DataFrame:
    """Accepted rows of :func:`conform_bars` whose key is not stored; the smallest ``row_id`` of a key counts."""
    first = F.min(F.struct("row_id", *BAR_VALUES)).alias("first")
    accepted = conformed.where(F.col("reason").isNull()).groupBy(*KEY).agg(first)
    return insert_new_bars(accepted.select(*KEY, *[F.col(f"first.{c}").alias(c) for c in BAR_VALUES]), stored)


def settled_bars(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """The bar layer with the vendor's latest word: the bar columns and ``source``.

    A key takes its latest complete landed bar, else its stored bar, else its latest
    partial one. One aggregate picks it, combined map-side, so repeated polls of a
    symbol collapse before the shuffle.
    """
    names = F.array(F.lit("partial"), F.lit("stored"), F.lit("complete"))
    fetched = landed.select(*BAR_COLUMNS, F.when(_is_partial(), 0).otherwise(2).alias("rank"), "fetched_at", "fetch_id")
    kept = stored.select(*BAR_COLUMNS, F.lit(1).alias("rank"))
    best = fetched.unionByName(kept, allowMissingColumns=True).groupBy(*KEY).agg(
        F.max(F.struct("rank", "fetched_at", "fetch_id", *BAR_VALUES)).alias("best")
    )
    return best.select(*KEY, *[F.col(f"best.{c}").alias(c) for c in BAR_VALUES], names[F.col("best.rank")].alias("source"))


def unify_symbols(stored: DataFrame) -> DataFrame:
    """Stored bars under their clean symbols; of bars that then share a key, the first ingested stays."""
    first = F.min(F.struct("ingested_at", "id", *BAR_VALUES)).alias("first")
    merged = stored.groupBy(clean_symbol("symbol").alias("symbol"), "date").agg(first)
    return merged.select(*KEY, *[F.col(f"first.{c}").alias(c) for c in BAR_VALUES])


def _is_partial() -> Column:
    """Whether a landed bar was fetched on its own trading day before the close."""
    fetched = F.col("fetched_at")
    return (F.col("date") == F.to_date(fetched)) & (F.hour(fetched) < CLOSE_HOUR_UTC)


def partial_bars(landed: DataFrame) -> DataFrame:
    """Bars fetched on their own trading day before the close.

    ``fetched_at`` is UTC wall-clock time, so its calendar date and hour are
    read as they are, with no zone conversion.
    """
    return (
        landed.where(_is_partial())
        .select("fetch_id", "symbol", "date", "close", "fetched_at")
        .distinct()
    )


def ignored_corrections(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored bars that later landed responses contradict.

    Landed bars are first reduced to one row per distinct version of a key,
    carrying the latest (fetched_at, fetch_id) that delivered it; repeated
    polls of a hot symbol collapse map-side before anything is shuffled.
    """
    versions = landed.groupBy(*KEY, *BAR_VALUES).agg(
        F.max(F.struct("fetched_at", "fetch_id")).alias("latest")
    )
    s = stored.select(*KEY, *[F.col(c).alias(f"stored_{c}") for c in BAR_VALUES])
    differing = versions.join(s, on=KEY, how="inner").where(
        reduce(or_, [~F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in BAR_VALUES])
    )
    return differing.groupBy(*KEY).agg(
        F.first("stored_close").alias("stored_close"),
        F.count(F.lit(1)).alias("landed_versions"),
        F.max(F.struct("latest", "close")).alias("_last"),
    ).select(*KEY, "stored_close", "landed_versions", F.col("_last.close").alias("latest_close"))


def backfilled_symbols(new_bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored symbols whose history a load extends backwards.

    Such a load rebases every cumulative return of the symbol, because the
    series is anchored at its first stored bar.
    """
    first = stored.groupBy("symbol").agg(F.min("date").alias("old_first_date"))
    earlier = new_bars.select("symbol", "date").join(first, on="symbol", how="inner").where(
        F.col("date") < F.col("old_first_date")
    )
    return earlier.groupBy("symbol", "old_first_date").agg(
        F.min("date").alias("new_first_date"), F.count(F.lit(1)).alias("bars_before")
    )


#: DuckDB statements over ``price_payloads`` and ``daily_prices`` views.
#: ``BAR_CTES`` extends the payload expressions with ``first_landed`` (the
#: deduplicated bars, with the landing time of the chosen response) and
#: ``new_bars`` (those whose key is not stored).
BAR_CTES = PAYLOAD_CTES + """, first_landed AS (
  SELECT symbol, date, open, high, low, close, volume, fetch_id, landed_at FROM landed
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at, fetched_at, fetch_id) = 1
), new_bars AS (
  SELECT f.* FROM first_landed f
  WHERE NOT EXISTS (SELECT 1 FROM daily_prices b WHERE b.symbol = f.symbol AND b.date = f.date)
)"""

DEDUPE_LANDED_BARS_SQL = (
    f"WITH {BAR_CTES} SELECT symbol, date, open, high, low, close, volume, fetch_id FROM first_landed"
)
INSERT_NEW_BARS_SQL = f"WITH {BAR_CTES} SELECT symbol, date, open, high, low, close, volume FROM new_bars"
PARTIAL_BARS_SQL = f"""WITH {PAYLOAD_CTES}
SELECT fetch_id, symbol, date, close, fetched_at FROM landed
WHERE date = CAST(fetched_at AS DATE) AND hour(fetched_at) < 21"""
IGNORED_CORRECTIONS_SQL = f"""WITH {PAYLOAD_CTES}, differing AS (
  SELECT l.*, b.close AS stored_close FROM landed l JOIN daily_prices b USING (symbol, date)
  WHERE l.open <> b.open OR l.high <> b.high OR l.low <> b.low OR l.close <> b.close OR l.volume <> b.volume
)
SELECT symbol, date, any_value(stored_close) AS stored_close,
       count(DISTINCT (open, high, low, close, volume)) AS landed_versions,
       first(close ORDER BY fetched_at DESC, fetch_id DESC) AS latest_close
FROM differing GROUP BY symbol, date"""
BACKFILLED_SYMBOLS_SQL = f"""WITH {BAR_CTES}, firsts AS (
  SELECT symbol, min(date) AS old_first_date FROM daily_prices GROUP BY symbol
)
SELECT n.symbol, f.old_first_date, min(n.date) AS new_first_date, count(*) AS bars_before
FROM new_bars n JOIN firsts f USING (symbol)
WHERE n.date < f.old_first_date
GROUP BY n.symbol, f.old_first_date"""
SETTLED_BARS_SQL = f"""WITH {PAYLOAD_CTES}, offered AS (
  SELECT symbol, date, open, high, low, close, volume, fetched_at, fetch_id,
         CASE WHEN date = CAST(fetched_at AS DATE) AND hour(fetched_at) < 21 THEN 3 ELSE 1 END AS place FROM landed
  UNION ALL SELECT symbol, date, open, high, low, close, volume, NULL, NULL, 2 FROM daily_prices
)
SELECT symbol, date, open, high, low, close, volume, ['complete', 'stored', 'partial'][place] AS source FROM offered
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY place, fetched_at DESC, fetch_id DESC) = 1"""
UNIFIED_BARS_SQL = f"""SELECT * REPLACE ({duckdb_clean_symbol('symbol')} AS symbol) FROM daily_prices
QUALIFY row_number() OVER (PARTITION BY {duckdb_clean_symbol('symbol')}, date ORDER BY ingested_at, id) = 1"""
#: The bar columns of the stored layer after a bulk import.
WITH_BULK_BARS_SQL = f"""SELECT symbol, date, open, high, low, close, volume FROM daily_prices
UNION ALL
SELECT symbol, date, open, high, low, close, volume FROM ({CONFORM_BARS_SQL}) c
WHERE reason IS NULL AND NOT EXISTS (SELECT 1 FROM daily_prices b WHERE b.symbol = c.symbol AND b.date = c.date)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY row_id) = 1"""
