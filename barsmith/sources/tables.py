"""Reading the four tables of a folder with their declared schemas.

A folder holds one Parquet table per name (``price_payloads``, ``daily_prices``,
``price_metrics``, ``watchlist``), each either one file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.schemas import BARS, BULK_BARS, LANDING, METRICS, TABLES, WATCHLIST


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one table of ``folder`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed vendor responses, as landed (copies of a file included)."""
    return spark.read.schema(LANDING).parquet(table_path(folder, "price_payloads"))


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bar layer."""
    return spark.read.schema(BARS).parquet(table_path(folder, "daily_prices"))


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The stored metrics layer."""
    return spark.read.schema(METRICS).parquet(table_path(folder, "price_metrics"))


def read_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """The symbol universe as typed."""
    return spark.read.schema(WATCHLIST).parquet(table_path(folder, "watchlist"))


def read_bulk_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Price histories of a second source, as text."""
    return spark.read.schema(BULK_BARS).parquet(table_path(folder, "bulk_bars"))
