"""Loads driven by Structured Streaming over a landing folder.

Files landed in the folder are read oldest first. Progress lives in a
streaming checkpoint, so a stopped stream resumes without losing or repeating
a file. ``foreachBatch`` is at-least-once: a batch replayed after a failure
runs the same load again, and every load here is idempotent in its values
(new bars are an anti-join against the store; metrics are recomputed from the
stored bars).

Landing order matters for first-write-wins: bars of a batch never override
bars stored by an earlier batch, so files must arrive in landing order, as a
landing area fills.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.time import utc_now
from barsmith.operators.payloads import PAYLOAD_CTES, payload_verdicts
from barsmith.plans import loads as L
from barsmith.plans.store import Store
from barsmith.sources.landing import stream_landing

__all__ = ["incremental_refresh_stream", "stream_new_bars", "stream_status_counts"]

SEEN = "fetch_id bigint, symbol string, status string"


def _run(stream: DataFrame, checkpoint: str, handler, once: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _batch_ts(batch_id: int, base: dt.datetime | None) -> dt.datetime:
    """Each batch gets its own run time; a replayed batch reuses a fixed base."""
    return (base + dt.timedelta(microseconds=batch_id)) if base is not None else utc_now()


def incremental_refresh_stream(
    spark: SparkSession,
    store: Store,
    landing: str,
    watchlist: DataFrame | None,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    run_ts: dt.datetime | None = None,
):
    """The recurring load as a stream: each micro-batch runs the scheduled load.

    Every run's symbol of a batch gets its metrics recomputed, not only those
    that gained bars, so a crash between the bar append and the metrics upsert
    heals on the replay. With ``once`` the stream processes everything landed
    and stops; otherwise it keeps running and the query is returned.
    """
    store.create()
    stream = stream_landing(spark, landing, glob, max_files_per_trigger)
    universe = watchlist.cache() if watchlist is not None else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        L.daily_refresh(store, batch, universe, _batch_ts(batch_id, run_ts))

    return _run(stream, checkpoint, handle, once)


def stream_new_bars(
    spark: SparkSession,
    store: Store,
    landing: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    run_ts: dt.datetime | None = None,
):
    """Streaming ingest: appends each newly landed bar to the store, first write wins."""
    store.create()
    stream = stream_landing(spark, landing, glob, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        L.ingest_bars(store, batch, None, _batch_ts(batch_id, run_ts))

    return _run(stream, checkpoint, handle, once)


def stream_status_counts(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
):
    """Keeps ``output`` (a Parquet folder) equal to the running status counts.

    Each response counts once, however late it or a copy of it lands. The ids
    counted so far are kept beside the output in ``<output>-seen``, and a batch
    adds only unseen ones, so a replayed batch changes nothing. The small
    result table is rewritten after each batch.
    """
    seen_path = f"{output.rstrip('/')}-seen"
    spark.createDataFrame([], SEEN).write.mode("ignore").parquet(seen_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = spark.read.schema(SEEN).parquet(seen_path)
        landed = payload_verdicts(batch).select("fetch_id", "symbol", "status").dropDuplicates(["fetch_id"])
        landed.join(seen.select("fetch_id"), "fetch_id", "left_anti").write.mode("append").parquet(seen_path)
        counts = spark.read.schema(SEEN).parquet(seen_path).groupBy("symbol", "status")
        counts.agg(F.count(F.lit(1)).alias("payloads")).write.mode("overwrite").parquet(output)

    return _run(stream_landing(spark, landing, glob, max_files_per_trigger), checkpoint, handle, once)


#: DuckDB statement of the final status counts over a ``price_payloads`` view.
STATUS_COUNTS_SQL = (
    f"WITH {PAYLOAD_CTES} SELECT symbol, status, count(*) AS payloads FROM verdicts GROUP BY symbol, status"
)
