"""Classifying landed responses and turning accepted ones into bars.

Everything here is a projection of the landed rows, computed where the rows
are read: no operator shuffles response bodies except :func:`scan_payloads`,
whose output is one row per file. Copies of a landed file are identical, so
deduplication happens on the small verdict or bar rows, after parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import payloads as P
from barsmith.functions.symbols import requested_symbol
from barsmith.sources.landing import scan_payloads

__all__ = [
    "payload_verdicts",
    "scan_payloads",
    "classify_payloads",
    "payload_quarantine",
    "landed_bars",
    "parse_daily_bars",
]

LANDED_BAR_COLUMNS = [
    "fetch_id",
    "fetched_at",
    "landed_at",
    "symbol",
    "date",
    "open",
    "high",
    "low",
    "close",
    "volume",
]


def spread(payloads: DataFrame) -> DataFrame:
    """Spreads a small landing batch over every core before parsing.

    Parsing costs far more per row than reading, and a batch of a few files
    (or one file with one row group) would otherwise parse in a single task.
    Inputs that already span the cluster's parallelism, as large landings do,
    are left alone, so no shuffle is added at scale.
    """
    if payloads.isStreaming:
        return payloads
    target = payloads.sparkSession.sparkContext.defaultParallelism
    if payloads.rdd.getNumPartitions() >= target:
        return payloads
    return payloads.repartition(target)


def payload_verdicts(payloads: DataFrame) -> DataFrame:
    """One verdict per landed row (copies included), without the body.

    Columns: ``fetch_id, symbol, fetched_at, landed_at, status, message, reason,
    entries``. ``symbol`` is the requested symbol upper-cased, not trimmed.
    ``entries`` holds the typed entries (last entry per date) of an accepted
    response and is null otherwise. Each stage is its own projection so the
    optimizer evaluates every parse once per row.
    """
    body = F.col("body")
    p = spread(payloads).select(
        "fetch_id",
        requested_symbol("symbol").alias("symbol"),
        "fetched_at",
        "landed_at",
        "body",
        P.top_level_keys(body).alias("keys"),
    )
    p = p.select(
        "fetch_id",
        "symbol",
        "fetched_at",
        "landed_at",
        "body",
        P.status(P.is_single_object(body, F.col("keys")), F.col("keys")).alias("status"),
    )
    status = F.col("status")
    p = p.select(
        "fetch_id",
        "symbol",
        "fetched_at",
        "landed_at",
        "status",
        P.message(body, status).alias("message"),
        F.when(status == P.OK, P.series_entries(body)).alias("raw_entries"),
    )
    p = p.select(
        "fetch_id",
        "symbol",
        "fetched_at",
        "landed_at",
        "status",
        "message",
        P.typed_entries(P.unique_entries(F.col("raw_entries"))).alias("typed"),
    )
    reason = P.rejection_reason(status, F.col("symbol"), F.col("typed"))
    p = p.select(
        "fetch_id",
        "symbol",
        "fetched_at",
        "landed_at",
        "status",
        "message",
        reason.alias("reason"),
        "typed",
    )
    return p.select(
        "fetch_id",
        "symbol",
        "fetched_at",
        "landed_at",
        "status",
        "message",
        "reason",
        F.when((F.col("status") == P.OK) & F.col("reason").isNull(), F.col("typed")).alias("entries"),
    )


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Status and vendor message of every distinct landed response."""
    return classify_verdicts(payload_verdicts(payloads))


def classify_verdicts(verdicts: DataFrame) -> DataFrame:
    """``fetch_id, symbol, status, message``, one row per ``fetch_id``."""
    return verdicts.select("fetch_id", "symbol", "status", "message").distinct()


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Every distinct response that fails, with the reason it yields no bars."""
    return quarantine_verdicts(payload_verdicts(payloads))


def rejected_rows(verdicts: DataFrame, *columns: str) -> DataFrame:
    """Verdict rows that carry a rejection reason.

    The reason is an expensive column. A ``where`` on it would be pushed below
    the projections and re-run the whole parse inside the filter, so the row
    goes through an outer generator first and is filtered on the generated
    column, which the optimizer cannot move below the generator.
    """
    keep = F.array(F.struct(*columns, "reason"))
    return verdicts.select(F.inline_outer(keep)).where(F.col("reason").isNotNull())


def quarantine_verdicts(verdicts: DataFrame) -> DataFrame:
    """``fetch_id, symbol, reason`` of rejected responses, one row per ``fetch_id``."""
    return rejected_rows(verdicts, "fetch_id", "symbol").distinct()


def quarantine_summary(payloads: DataFrame) -> DataFrame:
    """Per landing day and reason, the responses set aside and the symbols they were for."""
    rejected = rejected_rows(payload_verdicts(payloads), "fetch_id", "symbol", "landed_at").dropDuplicates(["fetch_id"])
    return rejected.groupBy(F.to_date("landed_at").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct(F.upper("symbol")).alias("symbols")
    )


def landed_bars(verdicts: DataFrame) -> DataFrame:
    """Bars of accepted responses, one row per landed row and date (copies included).

    The entries are expanded with an *outer* generator and rows without a date
    are dropped afterwards. A plain ``inline`` makes the optimizer infer an
    ``entries IS NOT NULL`` filter and push it below the projections, which
    would evaluate the whole parse again inside that filter.
    """
    return (
        verdicts.select("fetch_id", "fetched_at", "landed_at", "symbol", F.inline_outer("entries"))
        .where(F.col("date").isNotNull())
        .select(*LANDED_BAR_COLUMNS)
    )


def parse_daily_bars(payloads: DataFrame) -> DataFrame:
    """Typed daily bars of every accepted response, one row per (fetch_id, date).

    A response is rejected whole when any entry is bad, so its bars never mix
    with those of valid responses. ``distinct`` removes repeated landed files.
    """
    return landed_bars(payload_verdicts(payloads)).distinct()


#: The same rules stated in DuckDB SQL over a ``price_payloads`` view, as
#: common table expressions: ``verdicts`` (one row per distinct response, with
#: status, message and reason) and ``landed`` (the bars of accepted responses).
#: Entries come from ``json_each``, which keeps a repeated date; the last one wins.
PAYLOAD_CTES = r"""
payload_rows AS (
  SELECT DISTINCT fetch_id, symbol, fetched_at, landed_at, body FROM price_payloads
), classified AS (
  SELECT fetch_id, upper(symbol) AS symbol, fetched_at, landed_at, body,
         CASE WHEN NOT json_valid(body) THEN 'malformed'
              WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
              WHEN list_contains(json_keys(body), 'Error Message') THEN 'error'
              WHEN list_contains(json_keys(body), 'Note') THEN 'rate_limit'
              WHEN list_contains(json_keys(body), 'Information') THEN 'api_limit'
              WHEN NOT list_contains(json_keys(body), 'Time Series (Daily)') THEN 'empty'
              ELSE 'ok' END AS status
  FROM payload_rows
), typed_series AS (
  SELECT *, CASE WHEN status = 'ok' THEN json_type(body, '$."Time Series (Daily)"') END AS series_type,
         CASE status WHEN 'error' THEN body ->> '$."Error Message"'
                     WHEN 'rate_limit' THEN body ->> '$."Note"'
                     WHEN 'api_limit' THEN body ->> '$."Information"' END AS message
  FROM classified
), raw_entries AS (
  SELECT o.fetch_id, j.key, j.value, j.type AS value_type, j.id AS pos
  FROM (SELECT fetch_id, body FROM typed_series WHERE series_type = 'OBJECT') o,
       json_each(o.body, '$."Time Series (Daily)"') j
), entries AS (
  SELECT fetch_id, key, value_type,
         value ->> '$."1. open"' AS o, value ->> '$."2. high"' AS h, value ->> '$."3. low"' AS l,
         value ->> '$."4. close"' AS c, value ->> '$."5. volume"' AS v
  FROM raw_entries
  QUALIFY row_number() OVER (PARTITION BY fetch_id, key ORDER BY pos DESC) = 1
), checked AS (
  SELECT *, coalesce(
           value_type = 'OBJECT'
           AND regexp_full_match(key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND coalesce(try_cast(key AS DATE) >= DATE '0001-01-01', false)
           AND regexp_full_match(o, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND try_cast(o AS DECIMAL(12, 4)) IS NOT NULL
           AND regexp_full_match(h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND try_cast(h AS DECIMAL(12, 4)) IS NOT NULL
           AND regexp_full_match(l, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND try_cast(l AS DECIMAL(12, 4)) IS NOT NULL
           AND regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND try_cast(c AS DECIMAL(12, 4)) IS NOT NULL
           AND regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL, false) AS valid
  FROM entries
), entry_counts AS (
  SELECT fetch_id, count(*) AS n, bool_and(valid) AS all_valid FROM checked GROUP BY fetch_id
), verdicts AS (
  SELECT t.fetch_id, t.symbol, t.fetched_at, t.landed_at, t.status, t.message,
         CASE WHEN t.status IN ('malformed', 'error', 'rate_limit', 'api_limit') THEN t.status
              WHEN t.status <> 'ok' THEN NULL
              WHEN t.series_type = 'OBJECT' AND coalesce(n.n, 0) = 0 THEN NULL
              WHEN length(t.symbol) > 10 THEN 'symbol_too_long'
              WHEN t.series_type IS DISTINCT FROM 'OBJECT' OR NOT n.all_valid THEN 'bad_entry'
         END AS reason
  FROM typed_series t LEFT JOIN entry_counts n USING (fetch_id)
), landed AS (
  SELECT v.fetch_id, v.fetched_at, v.landed_at, v.symbol, CAST(c.key AS DATE) AS date,
         CAST(c.o AS DECIMAL(12, 4)) AS open, CAST(c.h AS DECIMAL(12, 4)) AS high,
         CAST(c.l AS DECIMAL(12, 4)) AS low, CAST(c.c AS DECIMAL(12, 4)) AS close,
         CAST(c.v AS BIGINT) AS volume
  FROM verdicts v JOIN checked c USING (fetch_id)
  WHERE v.status = 'ok' AND v.reason IS NULL
)"""

SCAN_PAYLOADS_SQL = (
    "SELECT DISTINCT fetch_id, symbol, outputsize, fetched_at, landed_at, body FROM price_payloads"
)
CLASSIFY_PAYLOADS_SQL = f"WITH {PAYLOAD_CTES} SELECT fetch_id, symbol, status, message FROM verdicts"
PAYLOAD_QUARANTINE_SQL = (
    f"WITH {PAYLOAD_CTES} SELECT fetch_id, symbol, reason FROM verdicts WHERE reason IS NOT NULL"
)
PARSE_DAILY_BARS_SQL = f"WITH {PAYLOAD_CTES} SELECT * FROM landed"
QUARANTINE_SUMMARY_SQL = f"""
WITH {PAYLOAD_CTES}, landed_days AS (SELECT DISTINCT fetch_id, landed_at::DATE AS day FROM price_payloads)
SELECT day, reason, count(*) AS responses, count(DISTINCT upper(symbol)) AS symbols
FROM verdicts JOIN landed_days USING (fetch_id) WHERE reason IS NOT NULL GROUP BY ALL
"""
