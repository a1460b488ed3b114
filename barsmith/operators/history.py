"""One clean history per ticker from every source of bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.symbols import clean_symbol
from barsmith.operators.bars import settled_bars
from barsmith.operators.splits import split_adjusted_metrics
from barsmith.schemas import BAR_COLUMNS, BAR_VALUES, KEY, METRIC_VALUES

__all__ = ["clean_history"]

#: Sources of a bar, best first.
SOURCES = ("complete", "stored", "bulk", "partial")


def clean_history(landed: DataFrame, stored: DataFrame, conformed: DataFrame) -> DataFrame:
    """Bars of vendor responses, the store and bulk histories as one split-adjusted series per ticker.

    Symbols that differ in case or surrounding white space are one ticker. Each day takes one bar whole,
    from the best of ``SOURCES``; then the first row of a bulk file or the smallest original symbol decides.
    Returns the bar as it was sent, its ``source``, ``adjusted_close`` and the metrics of adjusted closes.
    """
    offered = settled_bars(landed, stored).unionByName(
        conformed.where("reason IS NULL").select("row_id", *BAR_COLUMNS, F.lit("bulk").alias("source")), allowMissingColumns=True
    )
    place = F.array_position(F.array(*map(F.lit, SOURCES)), F.col("source"))
    best = F.min(F.struct(place.alias("place"), "row_id", "symbol", "source", *BAR_VALUES)).alias("best")
    kept = offered.groupBy(clean_symbol("symbol").alias("clean"), "date").agg(best)
    kept = kept.select(F.col("clean").alias("symbol"), "date", *[f"best.{c}" for c in (*BAR_VALUES, "source")])
    metrics = split_adjusted_metrics(kept).withColumnRenamed("close", "adjusted_close")
    return kept.join(metrics, KEY).select(*BAR_COLUMNS, "source", "adjusted_close", *[c for c in METRIC_VALUES if c != "close"])
