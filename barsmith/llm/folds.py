"""The fold of documents kept aside to measure trained models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out() -> Column:
    """Whether a document's labels are kept from training: a fixed quarter, by checksum of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
