"""Ready-made jobs over a folder of tables, one per query the library answers.

Each job takes a Spark session and the folder holding ``price_payloads``,
``daily_prices``, ``price_metrics`` and ``watchlist`` (see
:mod:`barsmith.sources.tables`), runs one operator or load with its standard
parameters and returns a DataFrame. Loads never write into that folder: they
copy the stored layers into a new store under the session's checkpoint
folder, run there and return the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.time import utc_now
from barsmith.operators import bars as B
from barsmith.operators import history as H
from barsmith.operators import metrics as X
from barsmith.operators import outages as O
from barsmith.operators import pages as G
from barsmith.operators import payloads as P
from barsmith.operators import reports as R
from barsmith.operators import risk as K
from barsmith.operators import splits as Q
from barsmith.operators import universe as U
from barsmith.operators import versions as V
from barsmith.plans import loads as L
from barsmith.plans.scratch import new_folder, written
from barsmith.plans.store import Store, suggested_buckets
from barsmith.schemas import BAR_COLUMNS, METRIC_COLUMNS
from barsmith.sources import tables as T
from barsmith.streaming import incremental as S

#: The standard page request: a hot symbol typed in lower case, a half-year range.
PAGE_SYMBOL = "zqvx"
PAGE_START = dt.date(2026, 3, 2)
PAGE_END = dt.date(2026, 8, 31)
PAGE_LIMIT = 50
PAGE_OFFSET = 10
#: The standard date range of a metrics extract.
RANGE_START = dt.date(2026, 6, 1)
RANGE_END = dt.date(2026, 8, 31)
#: The run time stamped by the audit job.
AUDIT_RUN_TS = dt.datetime(2027, 1, 4, 18, 0, 0)

#: DuckDB statements of the standard requests, over views named after the tables.
RAW_PRICES_PAGE_SQL = """
SELECT symbol, date, open::DOUBLE AS open, high::DOUBLE AS high, low::DOUBLE AS low,
       close::DOUBLE AS close, volume
FROM daily_prices
WHERE symbol = 'ZQVX' AND date BETWEEN DATE '2026-03-02' AND DATE '2026-08-31'
ORDER BY date DESC LIMIT 50 OFFSET 10
"""
PRICE_METRICS_PAGE_SQL = """
SELECT symbol, date, close::DOUBLE AS close, ma_7::DOUBLE AS ma_7, ma_21::DOUBLE AS ma_21,
       ma_50::DOUBLE AS ma_50, volatility_21::DOUBLE AS volatility_21,
       daily_return::DOUBLE AS daily_return, cumulative_return::DOUBLE AS cumulative_return
FROM price_metrics
WHERE symbol = 'ZQVX' AND date BETWEEN DATE '2026-03-02' AND DATE '2026-08-31'
ORDER BY date DESC LIMIT 50 OFFSET 10
"""
READ_HISTORY_SQL = """
SELECT symbol, date, open, high, low, close, volume FROM daily_prices
WHERE symbol = 'ZQVX' ORDER BY date
"""
SPLIT_CANDIDATES_SQL = f"WITH bars AS ({B.WITH_BULK_BARS_SQL}) SELECT * FROM ({Q.SPLIT_CANDIDATES_SQL}) s"
MAX_DRAWDOWN_SQL = f"WITH bars AS ({B.WITH_BULK_BARS_SQL}) SELECT * FROM ({K.MAX_DRAWDOWN_SQL}) s"
UNIFY_SYMBOLS_SQL = f"WITH unified AS ({B.UNIFIED_BARS_SQL}) SELECT * FROM ({X.metrics_sql('unified')}) m"
METRICS_FOR_RANGE_SQL = f"""
SELECT * FROM ({X.COMPUTE_METRICS_SQL}) m WHERE date BETWEEN DATE '2026-06-01' AND DATE '2026-08-31'
"""


def _store_copy(spark: SparkSession, folder: str, name: str, with_metrics: bool = True) -> Store:
    """A new store under the checkpoint folder, holding copies of the stored layers."""
    bars = T.read_bars(spark, folder)
    store = Store(spark, new_folder(spark, name), buckets=suggested_buckets(bars.count()))
    return store.load(bars, T.read_metrics(spark, folder) if with_metrics else None)


def _bars_with_bulk(spark: SparkSession, folder: str) -> DataFrame:
    stored = T.read_bars(spark, folder).select(*BAR_COLUMNS)
    return stored.unionByName(B.new_bulk_bars(B.conform_bars(T.read_bulk_bars(spark, folder)), stored))


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return P.landed_bars(P.payload_verdicts(T.read_payloads(spark, folder)))


def _new_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.insert_new_bars(B.dedupe_landed_bars(_landed(spark, folder)), T.read_bars(spark, folder))


# -- read queries -------------------------------------------------------------
def raw_prices(
    spark: SparkSession,
    folder: str,
    symbol: str = PAGE_SYMBOL,
    start: dt.date | None = PAGE_START,
    end: dt.date | None = PAGE_END,
    limit: int = PAGE_LIMIT,
    offset: int = PAGE_OFFSET,
) -> DataFrame:
    """A page of stored bars of one symbol, newest first."""
    return G.raw_prices(T.read_bars(spark, folder), symbol, start, end, limit, offset)


def price_metrics(
    spark: SparkSession,
    folder: str,
    symbol: str = PAGE_SYMBOL,
    start: dt.date | None = PAGE_START,
    end: dt.date | None = PAGE_END,
    limit: int = PAGE_LIMIT,
    offset: int = PAGE_OFFSET,
) -> DataFrame:
    """A page of stored metrics of one symbol, newest first."""
    return G.price_metrics(T.read_metrics(spark, folder), symbol, start, end, limit, offset)


def list_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored symbols, ascending."""
    return G.list_symbols(T.read_bars(spark, folder))


def read_history(spark: SparkSession, folder: str, symbol: str = "ZQVX") -> DataFrame:
    """Full stored history of one symbol, oldest first."""
    return G.read_history(T.read_bars(spark, folder), symbol)


def trailing_history(spark: SparkSession, folder: str, outputsize: str | int = "compact") -> DataFrame:
    """The latest 100 stored bars of every symbol."""
    return G.trailing_history(T.read_bars(spark, folder), outputsize)


def metrics_page_per_symbol(spark: SparkSession, folder: str, limit: int = 20, offset: int = 5) -> DataFrame:
    """The same stored-metrics page for every symbol."""
    return G.metrics_page_per_symbol(T.read_metrics(spark, folder), limit, offset)


def select_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Listed symbols with stored bars."""
    return U.select_universe(T.read_watchlist(spark, folder), T.read_bars(spark, folder))


def skipped_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Listed symbols without stored bars."""
    return U.skipped_symbols(T.read_watchlist(spark, folder), T.read_bars(spark, folder))


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last stored dates and bar counts per symbol."""
    return R.symbol_coverage(T.read_bars(spark, folder))


def untrimmed_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Stored symbols with stray white space or lower case."""
    return U.untrimmed_symbols(T.read_bars(spark, folder))


def stale_metric_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored metric rows a refresh would change."""
    return R.stale_metric_rows(T.read_bars(spark, folder), T.read_metrics(spark, folder))


def metric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far stored metrics are from recomputed ones, per symbol and column."""
    return R.metric_drift(T.read_bars(spark, folder), T.read_metrics(spark, folder))


def split_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored and bulk bars that look like unadjusted splits."""
    return Q.split_candidates(_bars_with_bulk(spark, folder))


def split_adjusted_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of stored and bulk bars on split-adjusted closes."""
    return Q.split_adjusted_metrics(_bars_with_bulk(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's largest fall from an earlier peak, with splits taken out."""
    return K.max_drawdown(_bars_with_bulk(spark, folder))


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each symbol moves with the market."""
    return K.market_beta(written(_bars_with_bulk(spark, folder), "bars-with-bulk"))


def plan_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """The requests that would complete the listed symbols' histories."""
    return U.plan_fetches(T.read_watchlist(spark, folder), T.read_bars(spark, folder))


def settled_bars(spark: SparkSession, folder: str) -> DataFrame:
    """A corrected copy of the bar layer, written as its own table."""
    return written(B.settled_bars(_landed(spark, folder), T.read_bars(spark, folder)), "settled-bars")


def unify_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """One series per ticker: writes the unified bars and their metrics, and returns the metrics."""
    return written(X.compute_metrics(written(B.unify_symbols(T.read_bars(spark, folder)), "unified-bars")), "unified-metrics")


def metrics_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far the metrics layer trails the bar layer, per symbol."""
    return R.metrics_lag(T.read_bars(spark, folder), T.read_metrics(spark, folder))


def bar_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars whose prices break the shape of a daily bar."""
    return R.bar_anomalies(T.read_bars(spark, folder))


def export_metrics_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stored metrics as JSON records, also written as a folder of JSON-lines files."""
    records = R.metric_records(T.read_metrics(spark, folder))
    records.select("record").write.mode("errorifexists").text(out or new_folder(spark, "metrics-json"))
    return records


# -- metrics ------------------------------------------------------------------
def compute_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of every stored bar of every symbol."""
    return X.compute_metrics(T.read_bars(spark, folder))


def daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """Daily returns of every stored bar."""
    return X.daily_return(T.read_bars(spark, folder))


def cumulative_return(spark: SparkSession, folder: str) -> DataFrame:
    """Returns since each symbol's first stored bar."""
    return X.cumulative_return(T.read_bars(spark, folder))


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 7, 21 and 50-bar moving averages."""
    return X.moving_averages(T.read_bars(spark, folder))


def volatility_21(spark: SparkSession, folder: str) -> DataFrame:
    """Annualised 21-bar volatility."""
    return X.volatility_21(T.read_bars(spark, folder))


def metrics_for_range(
    spark: SparkSession, folder: str, start: dt.date | None = RANGE_START, end: dt.date | None = RANGE_END
) -> DataFrame:
    """Metrics over full history, restricted to a date range."""
    return R.metrics_for_range(T.read_bars(spark, folder), start, end)


def latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's most recent metrics row."""
    return R.latest_metrics(T.read_bars(spark, folder))


def top_daily_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten daily returns of every trading date."""
    return R.top_daily_movers(T.read_bars(spark, folder))


def top_volatility_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty symbols with the highest latest volatility."""
    return R.top_volatility_latest(T.read_bars(spark, folder))


def return_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate return percentiles per symbol."""
    return R.return_quantiles_approx(T.read_bars(spark, folder))


def upsert_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Writes metrics recomputed from the stored bars into a copy of the metrics layer; returns it."""
    run_ts = utc_now()
    metrics = T.read_metrics(spark, folder)
    store = Store(spark, new_folder(spark, "upsert-metrics"), buckets=suggested_buckets(metrics.count())).load(metrics=metrics)
    bars = T.read_bars(spark, folder)
    upsert = store.upsert_metrics(X.compute_metrics(bars), store.buckets_of(bars), run_ts, count=False)
    store.write_report("upsert_reports", spark.createDataFrame([(upsert.rows_written,)], "metric_rows long"), run_ts)
    return store.metrics().select(*METRIC_COLUMNS)


# -- landing ------------------------------------------------------------------
def scan_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses, one row per distinct fetch."""
    return P.scan_payloads(T.read_payloads(spark, folder))


def classify_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Status and message of every landed response."""
    return P.classify_payloads(T.read_payloads(spark, folder))


def parse_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bars of every accepted response."""
    return P.parse_daily_bars(T.read_payloads(spark, folder))


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Writes rejected responses to a quarantine table; returns them with their reason."""
    verdicts = P.payload_verdicts(T.read_payloads(spark, folder))
    store = Store(spark, new_folder(spark, "quarantine")).create(("quarantine",))
    store.append_quarantine(P.rejected_rows(verdicts, "fetch_id", "symbol", "landed_at").distinct())
    return store.quarantine().select("fetch_id", "symbol", "reason")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Responses set aside per landing day and reason."""
    return P.quarantine_summary(T.read_payloads(spark, folder))


def conform_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk price histories fitted to the stored types, with a reason for each refused row."""
    return B.conform_bars(T.read_bulk_bars(spark, folder))


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Trading days missing inside stored histories."""
    return R.history_gaps(T.read_bars(spark, folder))


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars rolled up to months."""
    return R.monthly_bars(T.read_bars(spark, folder))


def dedupe_landed_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One landed bar per key: the first landed."""
    return B.dedupe_landed_bars(_landed(spark, folder))


def insert_new_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Appends landed bars whose key is not stored yet to a copy of the bar layer; returns them."""
    run_ts = utc_now()
    store = _store_copy(spark, folder, "insert-new-bars", with_metrics=False)
    appended = store.append_bars(_new_bars(spark, folder), run_ts)
    store.write_report("insert_reports", spark.createDataFrame([(appended.count,)], "bars_inserted long"), run_ts)
    return appended.rows().select(*BAR_COLUMNS)


def partial_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars fetched on their own day before the close."""
    return B.partial_bars(_landed(spark, folder))


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars that later responses contradict."""
    return B.ignored_corrections(_landed(spark, folder), T.read_bars(spark, folder))


def backfilled_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Stored symbols a load would extend backwards."""
    return B.backfilled_symbols(_new_bars(spark, folder), T.read_bars(spark, folder))


def landed_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed keys and how many are new."""
    return R.landed_keys_approx(_landed(spark, folder), T.read_bars(spark, folder))


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol counts of a load of every landed response."""
    return L.load_report(T.read_payloads(spark, folder), T.read_bars(spark, folder))


def vendor_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which the vendor kept failing or refusing requests."""
    return O.vendor_outages(L.landed_verdicts(T.read_payloads(spark, folder)))


def bar_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every bar with its period, written as its own table."""
    return written(V.bar_versions(_landed(spark, folder), T.read_bars(spark, folder)), "bar-versions")


def metrics_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's metrics as they stood on every day it was fetched, written as their own table."""
    landed = P.landed_bars(L.landed_verdicts(T.read_payloads(spark, folder)))
    return written(V.metrics_as_known(landed, V.bar_versions(landed, T.read_bars(spark, folder))), "metrics-as-known")


def clean_history(spark: SparkSession, folder: str) -> DataFrame:
    """One clean history per ticker, written as its own table; what can't be used is set aside with its reason."""
    verdicts = L.landed_verdicts(T.read_payloads(spark, folder))
    rows = T.read_bulk_bars(spark, folder)
    conformed = written(B.conform_bars(rows), "conformed-bars")
    written(P.quarantine_verdicts(verdicts), "refused-responses")
    written(rows.join(conformed.where("reason IS NOT NULL").select("row_id", "reason"), "row_id"), "refused-bulk-rows")
    return written(H.clean_history(P.landed_bars(verdicts), T.read_bars(spark, folder), conformed), "clean-history")


# -- loads --------------------------------------------------------------------
def stamp_audit(spark: SparkSession, folder: str, run_ts: dt.datetime = AUDIT_RUN_TS) -> DataFrame:
    """Loads every landed response and refreshes all metrics at ``run_ts``; returns each bar's ingestion time."""
    store = _store_copy(spark, folder, "stamp-audit")
    L.ingest_bars(store, T.read_payloads(spark, folder), None, run_ts)
    L.refresh_metrics(store, None, run_ts)
    return store.bars().select("symbol", "date", "ingested_at")


def ingest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest task for the listed symbols; returns the bar layer after it."""
    store = _store_copy(spark, folder, "ingest", with_metrics=False)
    L.ingest_bars(store, T.read_payloads(spark, folder), T.read_watchlist(spark, folder))
    return store.bars().select(*BAR_COLUMNS)


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled load; returns the metrics layer after it."""
    store = _store_copy(spark, folder, "daily-refresh")
    L.daily_refresh(store, T.read_payloads(spark, folder), T.read_watchlist(spark, folder))
    return store.metrics().select(*METRIC_COLUMNS)


def import_history(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the bulk histories; returns the metrics layer after it."""
    store = _store_copy(spark, folder, "import-history")
    L.import_history(store, T.read_bulk_bars(spark, folder))
    return store.metrics().select(*METRIC_COLUMNS)


def refresh_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics task for the listed symbols; returns the metrics layer after it."""
    store = _store_copy(spark, folder, "refresh-metrics")
    L.refresh_metrics(store, T.read_watchlist(spark, folder))
    return store.metrics().select(*METRIC_COLUMNS)


def rebuild_all_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the metrics layer from the bar layer; returns it."""
    store = _store_copy(spark, folder, "rebuild", with_metrics=False)
    L.rebuild_all_metrics(store)
    return store.metrics().select(*METRIC_COLUMNS)


def bootstrap_store(spark: SparkSession, folder: str) -> DataFrame:
    """Creates empty stores and loads every listed symbol; returns per-symbol counts."""
    payloads = T.read_payloads(spark, folder)
    # A compact response carries 100 bars; that bounds the bars a load can store.
    store = Store(spark, new_folder(spark, "bootstrap"), buckets=suggested_buckets(payloads.count() * G.COMPACT_BARS))
    return L.bootstrap_store(store, payloads, T.read_watchlist(spark, folder))


def seed_from_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Seeds metrics from the landed batch alone; returns the metrics layer after it."""
    store = _store_copy(spark, folder, "seed")
    L.seed_from_batch(store, T.read_payloads(spark, folder), T.read_watchlist(spark, folder))
    return store.metrics().select(*METRIC_COLUMNS)


def replay_landing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Replays the scheduled load once per landing day; returns per-day counts."""
    store = _store_copy(spark, folder, "replay")
    return L.replay_landing_days(store, T.read_payloads(spark, folder), T.read_watchlist(spark, folder))


def create_store_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Creates a store (twice, to show it is safe to repeat), fills it, and lists it.

    Returns ``table, rows, symbols`` for both layers.
    """
    store = _store_copy(spark, folder, "create")
    store.create()
    return store.bars().select(F.lit("daily_prices").alias("table"), "symbol").unionByName(
        store.metrics().select(F.lit("price_metrics").alias("table"), "symbol")
    ).groupBy("table").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("symbols")
    )


# -- streams ------------------------------------------------------------------
def _landing_path(folder: str) -> str:
    """The landed responses as a pattern, which a stream reads alike for one file and a folder of files."""
    return f"{folder.rstrip('/')}/price_payloads.parque[t]"


def incremental_refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the folder's landed responses through the scheduled load; returns the metrics layer."""
    store = _store_copy(spark, folder, "stream-refresh")
    S.incremental_refresh_stream(
        spark, store, _landing_path(folder), T.read_watchlist(spark, folder), new_folder(spark, "stream-refresh-ckpt")
    )
    return store.metrics().select(*METRIC_COLUMNS)


def stream_new_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the folder's landed responses into the bar layer; returns the appended bars."""
    store = _store_copy(spark, folder, "stream-bars", with_metrics=False)
    S.stream_new_bars(spark, store, _landing_path(folder), new_folder(spark, "stream-bars-ckpt"))
    return store.bars().join(T.read_bars(spark, folder).select("symbol", "date"), ["symbol", "date"], "left_anti").select(*BAR_COLUMNS)


def stream_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the folder's landed responses into running status counts; returns them."""
    out = new_folder(spark, "status-counts")
    S.stream_status_counts(spark, _landing_path(folder), out, new_folder(spark, "status-counts-ckpt"))
    return spark.read.parquet(out)
