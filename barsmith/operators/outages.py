"""Periods in which the vendor kept failing or refusing requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.payloads import API_LIMIT, EMPTY, MALFORMED, OK, RATE_LIMIT
from barsmith.operators.payloads import PAYLOAD_CTES

__all__ = ["vendor_outages"]

#: A failure more than this long after the last one starts a new outage.
LONGEST_PAUSE = "5 minutes"


def vendor_outages(verdicts: DataFrame) -> DataFrame:
    """One row per outage: ``started_at, ended_at, failed, symbols, answered``.

    Time is cut into slots as long as the longest pause, so all failures in one slot belong to
    one outage. Only the slots' first and last failures are put in order, and their number is
    bounded by the calendar, however many responses landed. The responses then find their
    outage by their slot.
    """
    responses = verdicts.select("fetch_id", "symbol", "fetched_at", "status").dropDuplicates(["fetch_id"])
    responses = responses.select("symbol", "fetched_at", "status", F.window("fetched_at", LONGEST_PAUSE)["start"].alias("slot"))
    failing = F.col("status").isin(MALFORMED, RATE_LIMIT, API_LIMIT)
    slots = responses.where(failing).groupBy("slot").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    in_order = Window.orderBy("first")
    starts = F.coalesce(F.col("first") > F.lag("last").over(in_order) + F.expr(f"INTERVAL {LONGEST_PAUSE}"), F.lit(True))
    outages = (
        slots.withColumn("starts", starts.cast("int"))
        .withColumn("outage", F.sum("starts").over(in_order))
        .groupBy("outage")
        .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.min("slot").alias("low"), F.max("slot").alias("high"))
    )
    covered = outages.select("started_at", "ended_at", F.explode(F.sequence("low", "high", F.expr(f"INTERVAL {LONGEST_PAUSE}"))).alias("slot"))
    during = responses.join(covered, "slot").where(F.col("fetched_at").between(F.col("started_at"), F.col("ended_at")))
    return during.groupBy("started_at", "ended_at").agg(
        F.count_if(failing).alias("failed"),
        F.count_distinct(F.when(failing, F.col("symbol"))).alias("symbols"),
        F.count_if(F.col("status").isin(OK, EMPTY)).alias("answered"),
    )


VENDOR_OUTAGES_SQL = f"""
WITH {PAYLOAD_CTES}, failures AS (
  SELECT symbol, fetched_at FROM verdicts WHERE status IN ('malformed', 'rate_limit', 'api_limit')
), marked AS (
  SELECT *, coalesce(fetched_at > lag(fetched_at) OVER (ORDER BY fetched_at) + INTERVAL 5 MINUTES, true)::INT AS starts FROM failures
), numbered AS (
  SELECT *, sum(starts) OVER (ORDER BY fetched_at) AS outage FROM marked
), outages AS (
  SELECT min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failed, count(DISTINCT symbol) AS symbols
  FROM numbered GROUP BY outage
)
SELECT *, (SELECT count(*) FROM verdicts WHERE status IN ('ok', 'empty') AND fetched_at BETWEEN started_at AND ended_at) AS answered
FROM outages
"""
