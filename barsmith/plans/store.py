"""The store: the stored bar layer, the metrics layer and their side tables.

Both layers are Parquet folders partitioned by ``bucket = pmod(xxhash64(symbol), B)``.
Bucketing keeps every row of a symbol in one partition folder, which makes
two things cheap:

* a single-symbol read prunes to one folder (the bucket of a literal symbol
  is constant-folded by the optimizer), and
* an upsert rewrites only the buckets it touches, through dynamic partition
  overwrite, leaving the others untouched.

Parquet has no MERGE, and Spark refuses to overwrite files a plan is still
reading, so an upsert first materialises the merged buckets with a reliable
``checkpoint()`` (in the shared checkpoint folder) and then overwrites those
buckets from the checkpoint. The store assumes one writer at a time, and a
failed upsert can leave some buckets rewritten and others not; the metrics
layer can always be rebuilt from the bar layer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.time import timestamp_literal, utc_now
from barsmith.plans.scratch import new_folder, remove_own_folder
from barsmith.schemas import BAR_COLUMNS, BARS, KEY, METRIC_COLUMNS, METRIC_VALUES, METRICS, QUARANTINE

#: Partition folders per layer unless the store is created with another count.
DEFAULT_BUCKETS = 32
#: Rows per bucket aimed at when sizing a store from existing data (about
#: 100 MB of Parquet), so one bucket is one reasonably sized write task.
ROWS_PER_BUCKET = 2_000_000
LAYOUT = "buckets int"


def suggested_buckets(rows: int) -> int:
    """A bucket count for a layer of ``rows`` rows: one per ~2M rows, at least 1."""
    return max(1, -(-rows // ROWS_PER_BUCKET))


BUCKET = "bucket"


def with_bucket(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])


def bucket_of(symbol: Column, buckets: int) -> Column:
    """The partition folder of a symbol."""
    return F.pmod(F.xxhash64(symbol), F.lit(buckets)).cast("int")


class Appended:
    """Bars one append wrote: their count and, lazily, the rows themselves."""

    def __init__(self, store: "Store", count: int, first_id: int, last_id: int | None):
        self.store, self.count, self.first_id, self.last_id = store, count, first_id, last_id

    def rows(self, buckets: list[int] | None = None) -> DataFrame:
        """The appended rows, read back from the bar layer (or only these ``buckets`` of it) by their id range."""
        bars = self.store.bars(buckets)
        if self.last_id is None:
            return bars.limit(0)
        return bars.where(F.col("id").between(self.first_id, self.last_id))


@dataclass(frozen=True)
class UpsertResult:
    """What an upsert wrote: row counts and the upserted rows per symbol."""

    rows_written: int
    per_symbol: DataFrame


class Store:
    """A folder holding the two stored layers and the load's side tables.

    The bucket count is recorded when the store is created. A store opened again
    uses the recorded count, and asking for another one is an error, since rows
    would be looked for in the wrong folders.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        recorded = self._recorded_buckets()
        if buckets and recorded and buckets != recorded:
            raise ValueError(f"the store at {self.root} has {recorded} buckets, not {buckets}")
        self.buckets = recorded or buckets or DEFAULT_BUCKETS
        # Next free ids, learned from one scan and then advanced by this writer.
        self._next_ids: dict[str, int] = {}

    # -- locations ---------------------------------------------------------
    @property
    def bars_path(self) -> str:
        return f"{self.root}/daily_prices"

    @property
    def metrics_path(self) -> str:
        return f"{self.root}/price_metrics"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/payload_quarantine"

    def side_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _recorded_buckets(self) -> int | None:
        """The bucket count the store was created with; None before that."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.side_path("layout"))
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return None
        row = self.spark.read.schema(LAYOUT).parquet(self.side_path("layout")).first()
        return row and row.buckets

    # -- creation ----------------------------------------------------------
    def create(self, layers: tuple[str, ...] = ("bars", "metrics", "quarantine")) -> "Store":
        """Creates the layers (and the quarantine table) if absent; safe to repeat."""
        specs = {
            "bars": (self.bars_path, with_bucket(BARS), True),
            "metrics": (self.metrics_path, with_bucket(METRICS), True),
            "quarantine": (self.quarantine_path, QUARANTINE, False),
        }
        for layer in layers:
            path, schema, bucketed = specs[layer]
            writer = self.spark.createDataFrame([], schema).write.mode("ignore")
            if bucketed:
                writer = writer.partitionBy(BUCKET)
            writer.parquet(path)
        layout = self.spark.createDataFrame([(self.buckets,)], LAYOUT)
        layout.write.mode("ignore").parquet(self.side_path("layout"))
        return self

    def load(self, bars: DataFrame | None = None, metrics: DataFrame | None = None) -> "Store":
        """Replaces the layers with existing tables (ids and audit times kept).

        Layers not given are created empty if absent. The largest id of each
        written layer is observed during its write, so later appends need no scan.
        """
        missing = tuple(
            layer for layer, df in (("bars", bars), ("metrics", metrics)) if df is None
        ) + ("quarantine",)
        self.create(missing)
        for layer, df, schema, path in (
            ("bars", bars, BARS, self.bars_path),
            ("metrics", metrics, METRICS, self.metrics_path),
        ):
            if df is None:
                continue
            seen = Observation()
            rows = self._partitioned(df.select(*schema.fieldNames())).observe(
                seen, F.max("id").alias("last")
            )
            rows.write.mode("overwrite").partitionBy(BUCKET).parquet(path)
            last = seen.get["last"]
            self._next_ids[layer] = 0 if last is None else int(last) + 1
        return self

    # -- reads -------------------------------------------------------------
    def _layer(self, path: str, schema: T.StructType, buckets: list[int] | None) -> DataFrame:
        rows = self.spark.read.schema(with_bucket(schema)).parquet(path)
        return (rows if buckets is None else rows.where(F.col(BUCKET).isin(buckets))).drop(BUCKET)

    def bars(self, buckets: list[int] | None = None) -> DataFrame:
        """The stored bar layer with its stored columns; only the folders of ``buckets``, if given."""
        return self._layer(self.bars_path, BARS, buckets)

    def metrics(self, buckets: list[int] | None = None) -> DataFrame:
        """The stored metrics layer with its stored columns; only the folders of ``buckets``, if given."""
        return self._layer(self.metrics_path, METRICS, buckets)

    def bucket(self, symbol: str) -> Column:
        """The bucket of the symbols in a column."""
        return bucket_of(F.col(symbol), self.buckets)

    def buckets_of(self, symbols: DataFrame) -> list[int]:
        """The buckets that hold the given symbols: at most one number per folder, whatever the number of symbols."""
        found = symbols.select(self.bucket("symbol").alias(BUCKET)).distinct()
        return sorted(r[0] for r in found.collect())

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(QUARANTINE).parquet(self.quarantine_path)

    def bars_of(self, symbol: str) -> DataFrame:
        """Stored bars of one exact symbol, reading only its partition folder."""
        df = self.spark.read.schema(with_bucket(BARS)).parquet(self.bars_path)
        return df.where(
            (F.col(BUCKET) == bucket_of(F.lit(symbol), self.buckets)) & (F.col("symbol") == symbol)
        ).drop(BUCKET)

    def metrics_of(self, symbol: str) -> DataFrame:
        """Stored metrics of one exact symbol, reading only its partition folder."""
        df = self.spark.read.schema(with_bucket(METRICS)).parquet(self.metrics_path)
        return df.where(
            (F.col(BUCKET) == bucket_of(F.lit(symbol), self.buckets)) & (F.col("symbol") == symbol)
        ).drop(BUCKET)

    # -- writes ------------------------------------------------------------
    def _partitioned(self, df: DataFrame) -> DataFrame:
        """Adds the bucket and clusters rows by it, so each folder gets few files."""
        return self._cluster(df.withColumn(BUCKET, bucket_of(F.col("symbol"), self.buckets)))

    def _cluster(self, df: DataFrame) -> DataFrame:
        """Rows of a bucket together and sorted by key, so each folder gets few files.

        The bucket leads the order, as a write into bucket folders needs it. Otherwise the write
        would sort again, and hold a task's rows twice.

        A load can bring a bucket far more rows than the store was sized for. Rebalancing then
        splits it over several write tasks, so none has to sort more than one advisory partition size.
        """
        return df.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET, *KEY)

    def _first_free_id(self, layer: str, reader: DataFrame) -> int:
        """The next unused id of ``layer``: one scan, then this writer's own counter."""
        if layer not in self._next_ids:
            top = reader.agg(F.max("id")).first()[0]
            self._next_ids[layer] = 0 if top is None else int(top) + 1
        return self._next_ids[layer]

    def free_ids(self, layer: str, numbers: Column) -> Column:
        """Distinct ``numbers`` from 0 on, moved past the ids that ``layer`` already uses, as ``id``."""
        rows = self.bars() if layer == "bars" else self.metrics()
        return (numbers + F.lit(self._first_free_id(layer, rows.select("id")))).alias("id")

    def add_bars(self, rows: DataFrame) -> None:
        """Appends complete bar rows, with their ids, times and buckets."""
        self._next_ids.pop("bars", None)
        rows.select(*with_bucket(BARS).names).write.mode("append").partitionBy(BUCKET).parquet(self.bars_path)

    def put_metrics(self, rows: DataFrame) -> None:
        """Replaces the buckets that complete metrics rows belong to by these rows."""
        self._next_ids.pop("metrics", None)
        self._replace_buckets(rows)

    def _replace_buckets(self, rows: DataFrame) -> None:
        overwrite = rows.select(*with_bucket(METRICS).names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        overwrite.partitionBy(BUCKET).parquet(self.metrics_path)

    def append_bars(self, new_bars: DataFrame, run_ts: dt.datetime | None = None) -> "Appended":
        """Appends bars of unseen keys with fresh ids and ``ingested_at = run_ts``.

        One job: rows are clustered by bucket and each writing task numbers its
        own rows, so a retried task rewrites its whole file with the same ids
        and no id is used twice. Row count and id range are observed during
        the write itself.
        """
        run_ts = run_ts or utc_now()
        start = self._first_free_id("bars", self.bars().select("id"))
        clustered = new_bars.select(*BAR_COLUMNS).withColumn(BUCKET, bucket_of(F.col("symbol"), self.buckets))
        clustered = self._cluster(clustered)
        rows = clustered.select(
            (F.monotonically_increasing_id() + F.lit(start)).alias("id"),
            *BAR_COLUMNS,
            timestamp_literal(run_ts).alias("ingested_at"),
            BUCKET,
        )
        seen = Observation()
        rows = rows.observe(seen, F.count(F.lit(1)).alias("n"), F.max("id").alias("last"))
        rows.write.mode("append").partitionBy(BUCKET).parquet(self.bars_path)
        n, last = seen.get["n"], seen.get["last"]
        if last is not None:
            self._next_ids["bars"] = int(last) + 1
        return Appended(self, int(n), start, None if last is None else int(last))

    def upsert_metrics(
        self, new_metrics: DataFrame, buckets: list[int], run_ts: dt.datetime | None = None, count: bool = True
    ) -> UpsertResult:
        """Last write wins on (symbol, date); only touched buckets are rewritten.

        Every upserted row gets ``calculated_at = run_ts``, even when no value
        changed; all other rows keep theirs. ``buckets`` must hold every bucket of the new
        rows' symbols (see :meth:`buckets_of`); no other folder is read or rewritten. Steps:

        1. old rows of those buckets and the new rows meet in one full outer
           join on the key; a presence flag takes every new value, nulls
           included, and keeps old rows without a new one unchanged;
        2. the result goes to a staging table under the checkpoint folder, which
           cuts the lineage to the files about to be replaced;
        3. the staged buckets overwrite their folders (dynamic partition overwrite).

        The new rows are read once and never cached, so they are computed once and
        adaptive execution keeps sizing every shuffle.
        """
        run_ts = run_ts or utc_now()
        new = new_metrics.select(*METRIC_COLUMNS)
        if not buckets:
            return UpsertResult(0, self.spark.createDataFrame([], "symbol string, metric_rows bigint"))
        start = self._first_free_id("metrics", self.metrics().select("id"))
        incoming = new.select(
            *KEY, *[F.col(c).alias(f"new_{c}") for c in METRIC_VALUES], F.lit(True).alias("is_new")
        )
        is_new = F.coalesce(F.col("is_new"), F.lit(False))
        merged = self.metrics(buckets).join(incoming, on=KEY, how="full_outer").select(
            F.when(~is_new, F.col("id")).alias("id"),
            *KEY,
            *[F.when(is_new, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in METRIC_VALUES],
            F.when(is_new, timestamp_literal(run_ts)).otherwise(F.col("calculated_at")).alias("calculated_at"),
            bucket_of(F.col("symbol"), self.buckets).alias(BUCKET),
            is_new.alias("upserted"),
        )
        staged_path = new_folder(self.spark, "metrics-upsert")
        numbered = self._cluster(merged).select(
            F.coalesce(F.col("id"), F.monotonically_increasing_id() + F.lit(start)).alias("id"),
            *[c for c in METRICS.fieldNames() if c != "id"],
            BUCKET,
            "upserted",
        )
        seen = Observation()
        numbered.observe(
            seen, F.count_if("upserted").alias("n"), F.max(F.when(F.col("upserted"), F.col("id"))).alias("last")
        ).write.partitionBy(BUCKET).parquet(staged_path)
        n, last = seen.get["n"], seen.get["last"]
        if last is not None:
            self._next_ids["metrics"] = int(last) + 1
        staged = self.spark.read.schema(
            T.StructType([*with_bucket(METRICS).fields, T.StructField("upserted", T.BooleanType())])
        ).parquet(staged_path)
        per_symbol = (
            staged.where("upserted").groupBy("symbol").agg(F.count(F.lit(1)).alias("metric_rows")).checkpoint()
            if count
            else None
        )
        self._replace_buckets(staged)
        remove_own_folder(self.spark, staged_path)
        if per_symbol is None:
            per_symbol = self.spark.createDataFrame([], "symbol string, metric_rows bigint")
        return UpsertResult(int(n or 0), per_symbol)

    def replace_metrics(self, metrics: DataFrame, run_ts: dt.datetime | None = None) -> int:
        """Replaces the whole metrics layer; every row gets ``calculated_at = run_ts``."""
        run_ts = run_ts or utc_now()
        clustered = self._partitioned(metrics.select(*METRIC_COLUMNS))
        rows = clustered.select(
            F.monotonically_increasing_id().alias("id"),
            *METRIC_COLUMNS,
            timestamp_literal(run_ts).alias("calculated_at"),
            BUCKET,
        )
        seen = Observation()
        rows = rows.observe(seen, F.count(F.lit(1)).alias("n"), F.max("id").alias("last"))
        rows.write.mode("overwrite").partitionBy(BUCKET).parquet(self.metrics_path)
        last = seen.get["last"]
        self._next_ids["metrics"] = 0 if last is None else int(last) + 1
        return int(seen.get["n"])

    def append_quarantine(self, rejected: DataFrame, run_ts: dt.datetime | None = None) -> None:
        """Sets rejected responses aside with their reason; those already set aside keep their row."""
        run_ts = run_ts or utc_now()
        rejected.join(self.quarantine().select("fetch_id"), "fetch_id", "left_anti").select(
            "fetch_id", "symbol", "reason", "landed_at", timestamp_literal(run_ts).alias("quarantined_at")
        ).write.mode("append").parquet(self.quarantine_path)

    def write_report(self, name: str, report: DataFrame, run_ts: dt.datetime) -> DataFrame:
        """Keeps a run's report in the side table ``name`` and returns it, with the run time as ``run_ts``.

        Each run time has its own folder, so a repeated run replaces its report.
        """
        stamp = run_ts.isoformat(sep=" ")
        rows = report.withColumn("run_ts", F.lit(stamp))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_ts").parquet(self.side_path(name))
        return self.read_report(name, rows.schema).where(F.col("run_ts") == stamp)

    def read_report(self, name: str, schema: T.StructType) -> DataFrame:
        """All runs' reports in the side table ``name``."""
        return self.spark.read.schema(schema).parquet(self.side_path(name))
