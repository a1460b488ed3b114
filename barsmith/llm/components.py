"""Connected components of a link table, by repeated label exchange over Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.storage import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from each node that has a link.

    ``links`` has ``a`` and ``b``, in either order. Each round points every node and its
    larger neighbours at its smallest neighbour, then every node's smaller
    neighbours likewise, so paths halve and the rounds grow with the logarithm of
    a component's size. The table keeps at most one row per link. Each round is
    written to shared storage, so a lost executor repeats one round at most.
    """

    def pointed(edges: DataFrame, inward: bool) -> DataFrame:
        """Links each node's larger (outward) or smaller (inward) neighbours to its smallest neighbour."""
        around = edges if inward else edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        kept = around if inward else around.where("b > a")
        moved = kept.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.union(least.select("a", F.col("low").alias("b"))).where("a <> b").distinct()

    edges = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-links"
    )
    before = None
    while True:
        edges = staged(pointed(pointed(edges, inward=False), inward=True), "component-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = now
