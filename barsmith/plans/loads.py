"""The loads: landing responses into the store and refreshing metrics.

Every plan handles all symbols at once. A load reads the landing area once,
classifies and parses it in the scan stage, and then:

1. sets rejected responses aside in the quarantine table,
2. appends the bars of unseen (symbol, date) keys (first write wins),
3. recomputes metrics over the full stored history of the run's symbols and
   upserts them (last write wins), and
4. writes a per-symbol report.

Late bars need no special handling: one old bar can change a symbol's whole
history, so its metrics are always recomputed from the stored bars, which is
also what makes a rerun change nothing but ``calculated_at``.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.payloads import FIRST_DATE
from barsmith.functions.time import timestamp_literal, utc_now
from barsmith.operators.bars import (
    BAR_CTES,
    CONFORM_BARS_SQL,
    WITH_BULK_BARS_SQL,
    conform_bars,
    dedupe_landed_bars,
    first_landed_bars,
    insert_new_bars,
    new_bulk_bars,
)
from barsmith.operators.metrics import compute_metrics, matters, metric_rows, metrics_sql, with_reach
from barsmith.operators.payloads import PAYLOAD_CTES, landed_bars, payload_verdicts, rejected_rows
from barsmith.operators.universe import NAMED_SYMBOLS_SQL, named_symbols
from barsmith.plans.scratch import new_folder, remove_own_folder, written
from barsmith.plans.store import Appended, Store
from barsmith.schemas import BAR_COLUMNS, KEY, METRIC_COLUMNS

__all__ = [
    "LoadResult",
    "load_report",
    "ingest_bars",
    "daily_refresh",
    "refresh_metrics",
    "rebuild_all_metrics",
    "bootstrap_store",
    "seed_from_batch",
    "replay_landing_days",
    "import_history",
]

#: Responses in one file of verdicts. Each holds a hundred bars or more, which take a multiple of their size in the
#: file once they are expanded and sorted. Small files keep what one task reads, and so has to sort, small.
RESPONSES_PER_FILE = 1_000
#: A day before all others, as that of bars stored before a replay.
BEFORE_ALL = f"DATE '{FIRST_DATE}'"


@dataclass
class LoadResult:
    """What one load did. DataFrames are materialised, so reading them is cheap."""

    new_bars: DataFrame
    metrics_written: int
    report: DataFrame
    run_symbols: DataFrame


def landed_verdicts(payloads: DataFrame) -> DataFrame:
    """Parsed verdicts of a landing batch, written once for all the steps that use them."""
    return written(payload_verdicts(payloads), "verdicts", rows_per_file=RESPONSES_PER_FILE)


def _accepted_symbols(verdicts: DataFrame) -> DataFrame:
    """Distinct symbols with at least one accepted bar."""
    return verdicts.where(F.size("entries") > 0).select("symbol").distinct()


def _in_universe(df: DataFrame, universe: DataFrame | None) -> DataFrame:
    return df if universe is None else df.join(universe, on="symbol", how="left_semi")


def payload_stats(verdicts: DataFrame) -> DataFrame:
    """Per requested symbol: distinct responses, accepted ones and bars fetched."""
    per_fetch = verdicts.select(
        "fetch_id",
        "symbol",
        F.coalesce(F.size("entries"), F.lit(0)).alias("n_bars"),
    ).distinct()
    return per_fetch.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(F.col("n_bars") > 0).alias("accepted"),
        F.sum("n_bars").cast("bigint").alias("bars_fetched"),
    )


def load_report(payloads: DataFrame, stored: DataFrame) -> DataFrame:
    """Per requested symbol: responses landed and accepted, bars fetched, stored and metric rows.

    ``bars_inserted`` counts the load's new bars; ``metric_rows`` is the size of
    the symbol's history after the load, or 0 when its metrics cannot be
    stored. Counts are true totals.
    """
    verdicts = landed_verdicts(payloads)
    new = insert_new_bars(dedupe_landed_bars(landed_bars(verdicts)), stored)
    return _report(payload_stats(verdicts), new, stored)


def _report(stats: DataFrame, new: DataFrame, stored: DataFrame) -> DataFrame:
    inserted = new.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars_inserted"))
    requested = stats.select("symbol")
    history = stored.select("symbol", "date", "close").join(requested, "symbol", "left_semi").unionByName(
        new.select("symbol", "date", "close")
    )
    metric_rows = compute_metrics(history).groupBy("symbol").agg(F.count(F.lit(1)).alias("metric_rows"))
    return (
        stats.join(inserted, "symbol", "left")
        .join(metric_rows, "symbol", "left")
        .select(
            "symbol",
            "payloads",
            "accepted",
            "bars_fetched",
            F.coalesce("bars_inserted", F.lit(0)).cast("bigint").alias("bars_inserted"),
            F.coalesce("metric_rows", F.lit(0)).cast("bigint").alias("metric_rows"),
        )
    )


def _quarantine(store: Store, verdicts: DataFrame, run_ts: dt.datetime) -> None:
    store.append_quarantine(rejected_rows(verdicts, "fetch_id", "symbol", "landed_at").distinct(), run_ts)


def _ingest(store: Store, verdicts: DataFrame, universe: DataFrame | None, run_ts: dt.datetime) -> tuple[Appended, DataFrame, list[int]]:
    """Quarantines rejects and appends unseen bars; returns what was appended, the run's symbols and their buckets.

    The batch's own symbols tell which buckets to look in, so a load costs what its batch
    costs, however long the stored history is.
    """
    _quarantine(store, verdicts, run_ts)
    listed = _in_universe(verdicts, universe)
    run_symbols = written(_accepted_symbols(listed), "run-symbols")
    buckets = store.buckets_of(run_symbols)
    new = insert_new_bars(dedupe_landed_bars(landed_bars(listed)), store.bars(buckets))
    return store.append_bars(new, run_ts), run_symbols, buckets


def _refreshed(store: Store, symbols: DataFrame, buckets: list[int]) -> DataFrame:
    """Metrics over the full stored history of the given symbols."""
    return compute_metrics(store.bars(buckets).join(symbols, on="symbol", how="left_semi"))


def ingest_bars(
    store: Store, payloads: DataFrame, watchlist: DataFrame | None, run_ts: dt.datetime | None = None
) -> LoadResult:
    """Validates landed responses and appends unseen bars of the listed symbols."""
    run_ts = run_ts or utc_now()
    verdicts = landed_verdicts(payloads)
    universe = None if watchlist is None else named_symbols(watchlist)
    appended, run_symbols, buckets = _ingest(store, verdicts, universe, run_ts)
    stats = payload_stats(_in_universe(verdicts, universe))
    new = appended.rows(buckets)
    inserted = new.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars_inserted"))
    report = stats.join(inserted, "symbol", "left").select(
        "symbol",
        "payloads",
        "accepted",
        "bars_fetched",
        F.coalesce("bars_inserted", F.lit(0)).cast("bigint").alias("bars_inserted"),
    )
    return LoadResult(new, 0, store.write_report("ingest_reports", report, run_ts), run_symbols)


def daily_refresh(
    store: Store, payloads: DataFrame, watchlist: DataFrame | None, run_ts: dt.datetime | None = None
) -> LoadResult:
    """The scheduled load: append new bars, then refresh the run's symbols' metrics.

    The run's symbols are the listed symbols with at least one accepted bar in
    this landing batch; each gets its metrics recomputed over its full stored
    history, new bars included, whether or not it gained a bar.
    """
    run_ts = run_ts or utc_now()
    verdicts = landed_verdicts(payloads)
    universe = None if watchlist is None else named_symbols(watchlist)
    appended, run_symbols, buckets = _ingest(store, verdicts, universe, run_ts)
    upsert = store.upsert_metrics(_refreshed(store, run_symbols, buckets), buckets, run_ts)
    stats = payload_stats(_in_universe(verdicts, universe))
    new = appended.rows(buckets)
    inserted = new.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars_inserted"))
    report = (
        stats.join(inserted, "symbol", "left")
        .join(upsert.per_symbol, "symbol", "left")
        .select(
            "symbol",
            "payloads",
            "accepted",
            "bars_fetched",
            F.coalesce("bars_inserted", F.lit(0)).cast("bigint").alias("bars_inserted"),
            F.coalesce("metric_rows", F.lit(0)).cast("bigint").alias("metric_rows"),
        )
    )
    return LoadResult(new, upsert.rows_written, store.write_report("load_reports", report, run_ts), run_symbols)


def refresh_metrics(
    store: Store, watchlist: DataFrame | None, run_ts: dt.datetime | None = None
) -> tuple[int, DataFrame]:
    """Recomputes and upserts metrics of every listed symbol with stored bars.

    Returns the rows written and the listed symbols skipped for having no
    stored bars (written to the ``skipped_symbols`` side table too).
    """
    run_ts = run_ts or utc_now()
    if watchlist is None:
        run_symbols = store.bars().select("symbol").distinct()
        buckets, skipped = store.buckets_of(run_symbols), run_symbols.limit(0)
    else:
        universe = named_symbols(watchlist)
        buckets = store.buckets_of(universe)
        stored = store.bars(buckets).select("symbol").distinct()
        run_symbols, skipped = (universe.join(stored, "symbol", how) for how in ("left_semi", "left_anti"))
    upsert = store.upsert_metrics(_refreshed(store, run_symbols, buckets), buckets, run_ts, count=False)
    return upsert.rows_written, store.write_report("skipped_symbols", skipped, run_ts).select("symbol")


def rebuild_all_metrics(store: Store, run_ts: dt.datetime | None = None) -> int:
    """Rebuilds the metrics layer from the bar layer and replaces it whole."""
    return store.replace_metrics(compute_metrics(store.bars()), run_ts or utc_now())


def bootstrap_store(
    store: Store, payloads: DataFrame, watchlist: DataFrame | None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Creates the stores, loads every listed symbol and reports counts.

    On empty stores the bars stored are the first-landed bars of each listed
    symbol and its metrics are computed over them; on stores it already
    created, a second run adds nothing. Returns ``symbol, bars_stored,
    metric_rows`` for every listed symbol, zeros when nothing was accepted.
    """
    store.create()
    run_ts = run_ts or utc_now()
    verdicts = landed_verdicts(payloads)
    universe = None if watchlist is None else named_symbols(watchlist)
    _, run_symbols, buckets = _ingest(store, verdicts, universe, run_ts)
    store.upsert_metrics(_refreshed(store, run_symbols, buckets), buckets, run_ts, count=False)
    listed = universe if universe is not None else store.bars().select("symbol").distinct()
    bars_stored = store.bars().groupBy("symbol").agg(F.count(F.lit(1)).alias("bars_stored"))
    metric_rows = store.metrics().groupBy("symbol").agg(F.count(F.lit(1)).alias("metric_rows"))
    return listed.join(bars_stored, "symbol", "left").join(metric_rows, "symbol", "left").select(
        "symbol",
        F.coalesce("bars_stored", F.lit(0)).cast("bigint").alias("bars_stored"),
        F.coalesce("metric_rows", F.lit(0)).cast("bigint").alias("metric_rows"),
    )


def seed_from_batch(
    store: Store, payloads: DataFrame, watchlist: DataFrame | None, run_ts: dt.datetime | None = None
) -> LoadResult:
    """One-off seed: store landed bars, but compute metrics from the batch alone.

    Windows restart at the batch's first bar and cumulative returns are anchored
    there, even when older bars are stored.
    """
    run_ts = run_ts or utc_now()
    verdicts = landed_verdicts(payloads)
    universe = None if watchlist is None else named_symbols(watchlist)
    listed = _in_universe(verdicts, universe)
    buckets = store.buckets_of(_accepted_symbols(listed))
    batch = written(dedupe_landed_bars(landed_bars(listed)), "seed-batch")
    new = store.append_bars(insert_new_bars(batch, store.bars(buckets)), run_ts).rows(buckets)
    upsert = store.upsert_metrics(compute_metrics(batch), buckets, run_ts)
    inserted = new.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars_inserted"))
    report = batch.select("symbol").distinct().join(inserted, "symbol", "left").join(
        upsert.per_symbol, "symbol", "left"
    ).select(
        "symbol",
        F.coalesce("bars_inserted", F.lit(0)).cast("bigint").alias("bars_inserted"),
        F.coalesce("metric_rows", F.lit(0)).cast("bigint").alias("metric_rows"),
    )
    report = store.write_report("seed_reports", report, run_ts)
    return LoadResult(new, upsert.rows_written, report, batch.select("symbol").distinct())


def import_history(store: Store, rows: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Loads bulk histories given as text; returns ``bars_inserted, metric_rows, run_ts``.

    Rows that can't be stored go to the ``bulk_quarantine`` table with their reason. Unseen
    bars are appended, and every symbol with an accepted row gets its metrics recomputed
    over its full history. The counts are also kept in the ``import_reports`` table.
    """
    run_ts = run_ts or utc_now()
    conformed = written(conform_bars(rows), "conformed-bars")
    refused = rows.join(conformed.where(F.col("reason").isNotNull()).select("row_id", "reason"), "row_id")
    store.write_report("bulk_quarantine", refused, run_ts)
    symbols = conformed.where(F.col("reason").isNull()).select("symbol").distinct()
    buckets = store.buckets_of(symbols)
    appended = store.append_bars(new_bulk_bars(conformed, store.bars(buckets)), run_ts)
    upsert = store.upsert_metrics(_refreshed(store, symbols, buckets), buckets, run_ts, count=False)
    report = rows.sparkSession.createDataFrame([(appended.count, upsert.rows_written)], "bars_inserted long, metric_rows long")
    return store.write_report("import_reports", report, run_ts)


def _refreshed_by_day(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """The metrics that change when every day of ``runs`` refreshes its symbols: the metric columns and the ``day``.

    ``bars`` holds all bars with the day they arrived as ``since``. A symbol's first run computes its whole history.
    After that, a day's new bars change the metrics from the earliest of them on, so only these rows are
    computed, from the bars that matter to them. All days take one set of windows over (day, symbol).

    A day on which some value doesn't fit its column leaves all rows of the symbol as they are. Which rows a later day
    then changes depends on all of them, so the few symbols with such a value have every run computed whole.
    """
    first_run = F.col("day") == F.min("day").over(Window.partitionBy("symbol"))
    earliest = bars.groupBy("symbol", F.col("since").alias("day")).agg(F.min("date").alias("start"))
    starts = runs.join(earliest, ["symbol", "day"], "left").withColumn("start", F.when(first_run, F.expr(BEFORE_ALL)).otherwise(F.col("start")))
    needed = (F.col("since") <= F.col("day")) & matters(F.col("day"), F.col("start"))
    known = with_reach(bars).join(starts.where("start IS NOT NULL"), "symbol").where(needed)
    rows = metric_rows(known.select(F.struct("symbol", "day", "start").alias("symbol"), "date", "close"))
    rows = rows.where(F.col("date") >= F.col("symbol.start"))
    rows = written(rows.select("symbol.symbol", "symbol.day", *[c for c in METRIC_COLUMNS if c != "symbol"], "unstorable"), "replay-refreshed")
    misfits = rows.where("unstorable").select("symbol").distinct()
    whole = bars.join(misfits, "symbol", "left_semi").join(runs, "symbol").where("since <= day")
    whole = compute_metrics(whole.select(F.struct("symbol", "day").alias("symbol"), "date", "close"))
    whole = whole.select("symbol.*", *[c for c in METRIC_COLUMNS if c != "symbol"])
    return rows.drop("unstorable").join(misfits, "symbol", "left_anti").unionByName(whole)


def _metrics_over_days(store: Store, buckets: list[int], fresh: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every row that ``buckets`` of the metrics layer hold at some time of a replay, from its ``day`` until before ``until``.

    ``fresh`` has the metrics that change on each day. Stored rows have no ``day``, and a row stays until a later day changes its key.
    """
    stamped = fresh.select(store.free_ids("metrics", F.monotonically_increasing_id()), *METRIC_COLUMNS, timestamp_literal(run_ts).alias("calculated_at"), "day")
    kept = store.metrics(buckets).unionByName(stamped, allowMissingColumns=True).withColumn("bucket", store.bucket("symbol"))
    return kept.withColumn("until", F.lead("day").over(Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("day"))))


def replay_landing_days(
    store: Store, payloads: DataFrame, watchlist: DataFrame | None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Runs the scheduled load once per landing day, in order.

    Each day's run sees the stores the earlier days left: its unseen bars are
    appended, then its run's symbols get their metrics recomputed over their
    full stored history and upserted. What every day does is computed up front, by one plan for all days:

    * Under first write wins, a key is stored by the day its first-landed bar arrived.
    * A day's history of a symbol is what was stored before plus what arrived up to that day,
      so the metrics of all days come from one set of windows over (day, symbol).
    * A metrics row stays until a later day changes it. As all days have one run time, a row that a
      day would only compute again stays as it is.

    Each bar and each metrics row is staged once, with its days, so what is staged grows with the data and not with
    the number of days. The loop only copies a day's bars and rewritten buckets into the
    store. Both are written at the same time, and the next day waits for both. The
    number of days is bounded by the calendar.
    Returns ``day, payloads, bars_inserted, symbols_refreshed``, also kept in
    the ``replay_days`` side table.
    """
    run_ts = run_ts or utc_now()
    spark = payloads.sparkSession
    verdicts = landed_verdicts(payloads).withColumn("day", F.to_date("landed_at"))
    _quarantine(store, verdicts, run_ts)
    listed = _in_universe(verdicts, None if watchlist is None else named_symbols(watchlist))
    runs = written(listed.where(F.size("entries") > 0).select("day", "symbol").distinct(), "replay-runs")
    buckets = store.buckets_of(runs)
    first = first_landed_bars(landed_bars(listed)).join(store.bars(buckets).select(*KEY), KEY, "left_anti")
    arrived = first.select(store.free_ids("bars", F.monotonically_increasing_id()), *BAR_COLUMNS, timestamp_literal(run_ts).alias("ingested_at"), store.bucket("symbol").alias("bucket"), F.to_date("landed_at").alias("day"))
    work = [new_folder(spark, name) for name in ("replay-bars", "replay-metrics")]
    arrived = written(arrived.repartition("day", "bucket"), "replay-bars", "day", path=work[0])
    bars = store.bars(buckets).select("symbol", "date", "close", F.expr(BEFORE_ALL).alias("since")).join(runs, "symbol", "left_semi")
    bars = bars.unionByName(arrived.select("symbol", "date", "close", F.col("day").alias("since")))
    versions = _metrics_over_days(store, buckets, _refreshed_by_day(bars, runs), run_ts)
    versions = written(versions.hint("rebalance", "bucket"), "replay-metrics", "bucket", path=work[1])
    touched = runs.groupBy("day").agg(F.collect_set(store.bucket("symbol")).alias("buckets"))
    touched = {row.day: row.buckets for row in touched.collect()}  # bounded by the calendar and the folders
    per_day = (
        verdicts.groupBy("day")
        .agg(F.count_distinct("fetch_id").alias("payloads"))
        .join(arrived.groupBy("day").agg(F.count("*").alias("bars_inserted")), "day", "left")
        .join(runs.groupBy("day").agg(F.count("*").alias("symbols_refreshed")), "day", "left")
        .na.fill(0)
        .orderBy("day")
    )
    report = store.write_report("replay_days", per_day, run_ts).drop("run_ts")
    with ThreadPoolExecutor(2) as both:
        for row in report.orderBy("day").collect():
            day, running = F.lit(row.day), []
            if row.bars_inserted:
                running.append(both.submit(store.add_bars, arrived.where(F.col("day") == day)))
            if row.symbols_refreshed:
                live = (F.col("day").isNull() | (F.col("day") <= day)) & (F.col("until").isNull() | (F.col("until") > day))
                running.append(both.submit(store.put_metrics, versions.where(F.col("bucket").isin(touched[row.day]) & live)))
            for step in running:
                step.result()
    for path in work:
        remove_own_folder(spark, path)
    return report


# DuckDB statements of the loads' results, over views named after the tables.
# They state each load declaratively, as what the tables hold afterwards.
_UNIVERSE = f"({NAMED_SYMBOLS_SQL})"
_MERGE = """
SELECT symbol, date, close, ma_7, ma_21, ma_50, volatility_21, daily_return, cumulative_return
FROM price_metrics o
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.symbol = o.symbol AND f.date = o.date)
UNION ALL
SELECT symbol, date, close, ma_7, ma_21, ma_50, volatility_21, daily_return, cumulative_return FROM fresh
"""

LOAD_REPORT_SQL = f"""WITH {BAR_CTES}, requested AS (
  SELECT symbol, count(*) AS payloads FROM verdicts GROUP BY symbol
), parsed AS (
  SELECT symbol, count(DISTINCT fetch_id) AS accepted, count(*) AS bars_fetched FROM landed GROUP BY symbol
), inserted AS (
  SELECT symbol, count(*) AS bars_inserted FROM new_bars GROUP BY symbol
), history AS (
  SELECT symbol, date, close FROM daily_prices WHERE symbol IN (SELECT symbol FROM requested)
  UNION ALL SELECT symbol, date, close FROM new_bars
), fresh AS ({metrics_sql("history")}), metric_rows AS (
  SELECT symbol, count(*) AS metric_rows FROM fresh GROUP BY symbol
)
SELECT r.symbol, r.payloads, coalesce(p.accepted, 0) AS accepted, coalesce(p.bars_fetched, 0) AS bars_fetched,
       coalesce(i.bars_inserted, 0) AS bars_inserted, coalesce(m.metric_rows, 0) AS metric_rows
FROM requested r LEFT JOIN parsed p USING (symbol) LEFT JOIN inserted i USING (symbol)
LEFT JOIN metric_rows m USING (symbol)"""

LANDED_KEYS_SQL = f"""WITH {PAYLOAD_CTES}, k AS (SELECT DISTINCT symbol, date FROM landed)
SELECT count(*) AS distinct_keys,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM daily_prices b WHERE b.symbol = k.symbol AND b.date = k.date)) AS new_keys
FROM k"""

STAMP_AUDIT_SQL = f"""WITH {BAR_CTES}
SELECT symbol, date, ingested_at FROM daily_prices
UNION ALL SELECT symbol, date, TIMESTAMP '2027-01-04 18:00:00' FROM new_bars"""

INGEST_BARS_SQL = f"""WITH {BAR_CTES}
SELECT symbol, date, open, high, low, close, volume FROM daily_prices
UNION ALL
SELECT symbol, date, open, high, low, close, volume FROM new_bars WHERE symbol IN {_UNIVERSE}"""

DAILY_REFRESH_SQL = f"""WITH {BAR_CTES}, run AS (
  SELECT DISTINCT symbol FROM landed WHERE symbol IN {_UNIVERSE}
), history AS (
  SELECT symbol, date, close FROM daily_prices WHERE symbol IN (SELECT symbol FROM run)
  UNION ALL SELECT symbol, date, close FROM new_bars WHERE symbol IN (SELECT symbol FROM run)
), fresh AS ({metrics_sql("history")})
{_MERGE}"""

REFRESH_METRICS_SQL = f"""WITH history AS (
  SELECT symbol, date, close FROM daily_prices WHERE symbol IN {_UNIVERSE}
), fresh AS ({metrics_sql("history")})
{_MERGE}"""

SEED_FROM_BATCH_SQL = f"""WITH {BAR_CTES}, batch AS (
  SELECT symbol, date, close FROM first_landed WHERE symbol IN {_UNIVERSE}
), fresh AS ({metrics_sql("batch")})
{_MERGE}"""

BOOTSTRAP_STORE_SQL = f"""WITH {BAR_CTES}, batch AS (
  SELECT symbol, date, close FROM first_landed WHERE symbol IN {_UNIVERSE}
), fresh AS ({metrics_sql("batch")}),
stored AS (SELECT symbol, count(*) AS bars_stored FROM batch GROUP BY symbol),
computed AS (SELECT symbol, count(*) AS metric_rows FROM fresh GROUP BY symbol)
SELECT u.symbol, coalesce(s.bars_stored, 0) AS bars_stored, coalesce(c.metric_rows, 0) AS metric_rows
FROM {_UNIVERSE} u LEFT JOIN stored s USING (symbol) LEFT JOIN computed c USING (symbol)"""

REPLAY_LANDING_DAYS_SQL = f"""WITH {BAR_CTES}, days AS (
  SELECT CAST(landed_at AS DATE) AS day, count(DISTINCT fetch_id) AS payloads FROM payload_rows GROUP BY 1
), inserted AS (
  SELECT CAST(landed_at AS DATE) AS day, count(*) AS bars_inserted
  FROM new_bars WHERE symbol IN {_UNIVERSE} GROUP BY 1
), refreshed AS (
  SELECT CAST(landed_at AS DATE) AS day, count(DISTINCT symbol) AS symbols_refreshed
  FROM landed WHERE symbol IN {_UNIVERSE} GROUP BY 1
)
SELECT d.day, d.payloads, coalesce(i.bars_inserted, 0) AS bars_inserted,
       coalesce(r.symbols_refreshed, 0) AS symbols_refreshed
FROM days d LEFT JOIN inserted i USING (day) LEFT JOIN refreshed r USING (day)"""
IMPORT_HISTORY_SQL = f"""
WITH history AS ({WITH_BULK_BARS_SQL}), accepted AS (SELECT DISTINCT symbol FROM ({CONFORM_BARS_SQL}) c WHERE reason IS NULL),
touched AS (SELECT * FROM history WHERE symbol IN (SELECT symbol FROM accepted)), fresh AS ({metrics_sql("touched")})
SELECT symbol, date, close, ma_7, ma_21, ma_50, volatility_21, daily_return, cumulative_return FROM price_metrics o
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.symbol = o.symbol AND f.date = o.date)
UNION ALL SELECT * FROM fresh
"""
