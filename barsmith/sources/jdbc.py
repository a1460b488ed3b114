"""A bridge to a relational database holding the two stored layers.

Writes go through Spark's JDBC writer in batches, one connection per task.
Reads push a masking subquery down to the database, so metrics stored as
``NaN`` (as a pandas-based writer leaves undefined values) come back as null.
Reads can be split into parallel range queries on ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.schemas import BARS, METRIC_VALUES, METRICS

#: Rows per INSERT batch.
DEFAULT_BATCH_SIZE = 1000


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    mode: str = "append",
    connections: int | None = None,
) -> None:
    """Writes ``df`` to ``table`` in batches; ``connections`` caps parallel writers."""
    out = df.coalesce(connections) if connections else df
    out.write.mode(mode).option("batchsize", str(batch_size)).jdbc(url, table, properties=properties or {})


def export_to_database(
    bars: DataFrame,
    metrics: DataFrame,
    url: str,
    properties: dict[str, str] | None = None,
    bars_table: str = "raw.daily_prices",
    metrics_table: str = "analytics.price_metrics",
    batch_size: int = DEFAULT_BATCH_SIZE,
    mode: str = "append",
) -> None:
    """Writes the stored bars and metrics to their database tables."""
    write_table(bars.select(*BARS.fieldNames()), url, bars_table, properties, batch_size, mode)
    write_table(metrics.select(*METRICS.fieldNames()), url, metrics_table, properties, batch_size, mode)


def masked_metrics_query(table: str) -> str:
    """A subquery over ``table`` that reads stored NaN metrics as null."""
    masked = ", ".join(f"NULLIF({c}, 'NaN') AS {c}" for c in METRIC_VALUES)
    return f"(SELECT id, symbol, date, {masked}, calculated_at FROM {table}) masked"


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partitions: int | None = None,
    lower_id: int | None = None,
    upper_id: int | None = None,
) -> DataFrame:
    """Reads ``table`` (or a subquery), split into ``partitions`` id ranges when given."""
    props = properties or {}
    if partitions and lower_id is not None and upper_id is not None:
        return spark.read.jdbc(url, table, "id", lower_id, upper_id, partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def import_from_database(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    bars_table: str = "raw.daily_prices",
    metrics_table: str = "analytics.price_metrics",
    nan_literal_supported: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Reads both layers back with their stored types; undefined metrics are null.

    When the database has no NaN literal, the metrics are read as they are and
    NaN doubles are masked on the Spark side instead.
    """
    bars = read_table(spark, url, bars_table, properties).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in BARS.fields]
    )
    source = masked_metrics_query(metrics_table) if nan_literal_supported else metrics_table
    return bars, mask_nan_metrics(read_table(spark, url, source, properties))


def mask_nan_metrics(raw: DataFrame) -> DataFrame:
    """Metrics read as doubles, back in their stored types with NaN as null."""
    return raw.select(
        *[
            (
                F.nanvl(F.col(f.name).cast("double"), F.lit(None).cast("double")).cast(f.dataType)
                if f.name in METRIC_VALUES
                else F.col(f.name).cast(f.dataType)
            ).alias(f.name)
            for f in METRICS.fields
        ]
    )
