"""Every version of a bar with the time it was the latest known, and metrics as they stood on past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.metrics import latest_metrics_sql, matters, metric_rows, with_reach
from barsmith.operators.payloads import PAYLOAD_CTES
from barsmith.schemas import BAR_VALUES, KEY, METRIC_COLUMNS

__all__ = ["bar_versions", "metrics_as_known"]


def bar_versions(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """``symbol, date, valid_from, valid_to``, the bar's values and ``sightings``, one row per version.

    A bar is sighted when a response with it was fetched and when it was stored. Sightings in a row with
    equal values are one version; the current one has no ``valid_to``. Of sightings at the same moment,
    the last counts: the stored bar comes first, then responses by their id.
    Sightings are first reduced to one per moment, which drops repeated files map-side, and then shuffled once,
    on the bar's key, so a symbol that is polled all day spreads over its dates.
    """
    sighted = landed.select(*KEY, F.col("fetched_at").alias("at"), "fetch_id", *BAR_VALUES).unionByName(
        stored.select(*KEY, F.col("ingested_at").alias("at"), *BAR_VALUES), allowMissingColumns=True
    )
    last = F.max(F.struct("fetch_id", F.struct(*BAR_VALUES).alias("bar"))).alias("last")  # a null id sorts first
    moments = sighted.groupBy(*KEY, "at").agg(last).select(*KEY, "at", "last.bar")
    in_order = Window.partitionBy(*KEY).orderBy("at")
    changed = F.coalesce(F.lag("bar").over(in_order) != F.col("bar"), F.lit(True)).cast("int")
    versions = (
        moments.withColumn("changed", changed)
        .withColumn("version", F.sum("changed").over(in_order))
        .groupBy(*KEY, "version")
        .agg(F.min("at").alias("valid_from"), F.first("bar").alias("bar"), F.count("*").alias("sightings"))
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("version")).alias("valid_to")
    return versions.select(*KEY, "valid_from", valid_to, "bar.*", "sightings")


def metrics_as_known(landed: DataFrame, versions: DataFrame) -> DataFrame:
    """Each symbol's latest metrics as they stood at the end of every day it was fetched on: ``symbol, known_on`` and the metrics.

    The bars known on a day are the versions valid at its end. Each (day, symbol) is a series of its own, so
    one set of windows computes all days. A series holds only the bars that its latest row looks at, so its length
    doesn't grow with the history. A row is left out only if one of its own values
    doesn't fit its column.
    """
    days = landed.select("symbol", F.to_date("fetched_at").alias("known_on")).distinct()
    days = days.groupBy("symbol").agg(F.collect_set("known_on").alias("days"))  # bounded by the calendar
    version = F.struct(F.to_date("valid_from").alias("from"), F.to_date("valid_to").alias("until"), "close")
    bars = versions.groupBy(*KEY).agg(F.min(F.to_date("valid_from")).alias("since"), F.collect_list(version).alias("versions"))
    closes = with_reach(bars).select(*KEY, "covered", "preceded", F.inline("versions"))
    known_on = F.explode(F.filter("days", lambda day: (day >= F.col("from")) & (F.col("until").isNull() | (day < F.col("until"))) & matters(day)))
    known = closes.join(days, "symbol").select("symbol", known_on.alias("known_on"), "date", "close")
    rows = metric_rows(known.select(F.struct("symbol", "known_on").alias("symbol"), "date", "close"))
    latest = rows.withColumn("latest", F.max("date").over(Window.partitionBy("symbol"))).where("date = latest AND NOT unstorable")
    return latest.select("symbol.*", *[c for c in METRIC_COLUMNS if c != "symbol"])


BAR_VERSIONS_SQL = f"""
WITH {PAYLOAD_CTES}, sighted AS (
  SELECT symbol, date, fetched_at AS seen_at, fetch_id, open, high, low, close, volume FROM landed
  UNION ALL SELECT symbol, date, ingested_at, NULL, open, high, low, close, volume FROM daily_prices
), moments AS (
  SELECT *, (open, high, low, close, volume) AS bar FROM sighted
  QUALIFY row_number() OVER (PARTITION BY symbol, date, seen_at ORDER BY fetch_id DESC NULLS LAST) = 1
), marked AS (
  SELECT *, coalesce(bar <> lag(bar) OVER (PARTITION BY symbol, date ORDER BY seen_at), true)::INT AS changed FROM moments
), numbered AS (
  SELECT *, sum(changed) OVER (PARTITION BY symbol, date ORDER BY seen_at) AS version FROM marked
), versions AS (
  SELECT symbol, date, min(seen_at) AS valid_from, any_value(open) AS open, any_value(high) AS high, any_value(low) AS low,
         any_value(close) AS close, any_value(volume) AS volume, count(*) AS sightings
  FROM numbered GROUP BY symbol, date, version
)
SELECT symbol, date, valid_from, lead(valid_from) OVER (PARTITION BY symbol, date ORDER BY valid_from) AS valid_to,
       open, high, low, close, volume, sightings
FROM versions
"""
METRICS_AS_KNOWN_SQL = f"""
WITH versions AS ({BAR_VERSIONS_SQL}), days AS (
  SELECT DISTINCT symbol, CAST(fetched_at AS DATE) AS known_on FROM (WITH {PAYLOAD_CTES} SELECT * FROM landed) l
), known AS (
  SELECT (v.symbol, known_on) AS symbol, date, close FROM versions v JOIN days d ON v.symbol = d.symbol
    AND valid_from < known_on + INTERVAL 1 DAY AND (valid_to IS NULL OR valid_to >= known_on + INTERVAL 1 DAY)
)
SELECT symbol[1] AS symbol, symbol[2] AS known_on, date, close, ma_7, ma_21, ma_50, volatility_21, daily_return, cumulative_return
FROM ({latest_metrics_sql("known")}) m
"""
