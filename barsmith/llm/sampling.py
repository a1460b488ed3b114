"""Bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_of_each(rows: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` rows of every label: those whose ``doc_id`` has the smallest hash.

    Labels are counted first, which tells below which hash about twice the sample lies. Only the rows below
    it are ranked, so a frequent label sends no more rows to a task than a rare one. Rows that repeat a
    ``doc_id`` share its hash, so with many of them a sample can be smaller.
    """
    draw = F.xxhash64("doc_id")
    shares = {r[0]: min(1.0, (2 * size + 100) / r[1]) for r in rows.groupBy(label).agg(F.count("*")).collect() if r[0] is not None}
    if not shares:
        return rows.limit(0)
    cuts = F.create_map(*[F.lit(x) for name, share in shares.items() for x in (name, min(2**63 - 1, int(share * 2.0**64) - 2**63))])
    place = F.row_number().over(Window.partitionBy(label).orderBy(draw, "doc_id"))
    names = rows.columns
    return rows.where(draw <= cuts[F.col(label)]).select(*names, place.alias("sample_place")).where(F.col("sample_place") <= size).select(*names)
