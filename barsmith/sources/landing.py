"""The landing area: one row per landed vendor response.

Responses land as Parquet files of the ``LANDING`` schema. A file that lands
twice repeats its rows exactly, so every consumer counts a ``fetch_id`` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.schemas import LANDING


def scan_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct ``fetch_id``, all six columns byte for byte.

    Copies of a landed file are identical rows, so any row of a ``fetch_id``
    stands for it; ``dropDuplicates`` keeps one with a single shuffle on the id.
    """
    return payloads.select(*LANDING.fieldNames()).dropDuplicates(["fetch_id"])


def read_landing(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Batch read of a landing folder (or file) with the declared schema."""
    reader = spark.read.schema(LANDING)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def stream_landing(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a landing folder; files are taken oldest first.

    ``glob`` restricts the files read (for example ``"*.parquet"``), and
    ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(LANDING).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
