"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint has 64 bits, each set when more than half of the hashes of a
document's word shingles have it set. Documents link when their fingerprints
differ in at most ``distance`` bits.

Links are found without comparing all pairs and without missing any. Every bit
gets a random vector of ``distance + 1`` bits, and every non-zero vector v of that
length gives a mask of the bits whose vectors have an odd product with v. For any
``distance`` differing bits some v has an even product with all their vectors, so
the mask of that v hides the differences and both fingerprints fall into the same
bucket of its table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.storage import staged

SHINGLE_WORDS = 4
DISTANCE = 4
BITS = 64
MASK_SEED = 20
#: No task compares more than twice as many fingerprints with each other.
LARGE_BUCKET = 2000
PRINTS_PER_TASK = 100_000


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; zero for a null text or one without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle + 1)
    starts = np.append(0, ends[: n - 1]).tolist()
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, n, 8192):  # bounds the unpacked bits of a very long text
        hashes = np.array([digest(line[i:j], 42) for i, j in zip(starts[at : at + 8192], stops[at : at + 8192], strict=True)], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint's 64 bits as a signed long."""

    def of(batches):
        for batch in batches:
            prints = [text_fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(of, "doc_id long, print long")


def covering_masks(distance: int, seed: int = MASK_SEED) -> list[int]:
    """``2**(distance + 1) - 1`` masks, as signed longs."""
    vectors = np.random.default_rng(seed).integers(1, 1 << (distance + 1), BITS)
    masks = []
    for v in range(1, 1 << (distance + 1)):
        odd = [bin(int(x) & v).count("1") & 1 for x in vectors]
        mask = sum(1 << i for i, bit in enumerate(odd) if bit)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def links_within(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what ``distance`` connects among distinct fingerprints: fewer links than fingerprints."""
    rest, found, frontier = prints.view(np.uint64), [], []
    while len(rest):
        if not frontier:
            frontier, rest = [rest[0]], rest[1:]
        now = frontier.pop()
        near = np.bitwise_count(rest ^ now) <= distance
        if near.any():
            reached = rest[near]
            found += [(int(now.view(np.int64)), x) for x in reached.view(np.int64).tolist()]
            frontier += list(reached)
            rest = rest[~near]
    return found


def close_links(prints: DataFrame, distance: int = DISTANCE, bucket: int = LARGE_BUCKET) -> DataFrame:
    """``a, b``: links between distinct fingerprints that join all within ``distance`` bits of each other.

    A bucket yields a spanning set of its links, never all its pairs. One of more than ``bucket``
    fingerprints is dealt into blocks, and each two blocks are compared in a group of their own. Where
    that would take more copies of a fingerprint than there are masks, a second set of masks, which again
    covers every close pair, splits the bucket first.
    """
    masks = {seed: covering_masks(distance, seed) for seed in (MASK_SEED, MASK_SEED + 1)}

    def keys(rows: DataFrame) -> list[str]:
        return [c for c in rows.columns if c not in ("print", "count")]

    def bucketed(rows: DataFrame, seed: int) -> DataFrame:
        table, key = f"t{seed}", f"k{seed}"
        copies = rows.select(*keys(rows), "print", F.posexplode(F.array(*[F.lit(m) for m in masks[seed]])).alias(table, "mask"))
        return copies.select(*keys(rows), "print", table, F.col("print").bitwiseAND(F.col("mask")).alias(key))

    def large(rows: DataFrame) -> DataFrame:
        return staged(rows.groupBy(*keys(rows)).count().where(F.col("count") > bucket), "large-buckets")

    def dealt(rows: DataFrame) -> DataFrame:
        """Rows with their bucket's ``count``, once for each pair of blocks that their own block is in."""
        blocks = F.ceil(F.col("count") / bucket).cast("int")
        own = F.pmod(F.xxhash64("print"), blocks).cast("int")
        other = F.explode(F.array_remove(F.sequence(F.lit(0), blocks - 1), own))
        paired = rows.select(*keys(rows), "print", own.alias("own"), other.alias("other"))
        return paired.select(*keys(rows), "print", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def linked(batches):
        for batch in batches:
            pairs = [p for found in batch.column(0) for p in links_within(found.values.to_numpy(), distance)]
            if pairs:
                a, b = zip(*pairs, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def within(rows: DataFrame) -> DataFrame:
        groups = rows.groupBy(*keys(rows)).agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
        return groups.select("prints").mapInArrow(linked, "a long, b long")

    tasks = max(prints.sparkSession.sparkContext.defaultParallelism, prints.count() // PRINTS_PER_TASK)
    first = bucketed(prints.repartition(tasks, "print"), MASK_SEED)
    sizes = large(first)
    huge = F.col("count") > bucket * len(masks[MASK_SEED])
    found = within(first.join(sizes, keys(first), "left_anti")).union(within(dealt(first.join(sizes.where(~huge), keys(first)))))
    if sizes.where(huge).isEmpty():
        return found
    second = bucketed(first.join(sizes.where(huge), keys(first), "left_semi"), MASK_SEED + 1)
    sizes = large(second)
    return found.union(within(second.join(sizes, keys(second), "left_anti"))).union(within(dealt(second.join(sizes, keys(second)))))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id, print, component_id``: the smallest document reachable over close fingerprints.

    Words are split at ASCII white space after lower-casing A-Z. A text shorter than
    a shingle is one shingle. Texts without words, null ones included, have
    fingerprint zero and link like any other.
    """
    rows = staged(fingerprints(docs, shingle), "fingerprints")
    firsts = staged(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = staged(close_links(firsts.select("print"), distance), "fingerprint-links")
    named = links.join(firsts.toDF("a", "doc_a"), "a").join(firsts.toDF("b", "doc_b"), "b")
    groups = connected_components(named.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")))
    labels = firsts.join(groups, F.col("first") == F.col("node"), "left").select("print", F.coalesce("component", "first").alias("component_id"))
    return rows.join(labels, "print").select("doc_id", "print", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the group of near duplicates it belongs to."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """The documents without near duplicates: the smallest ``doc_id`` of each group stays, with all its columns.

    Rows without a ``doc_id`` go, and rows that repeat one stay together.
    """
    first = near_duplicate_groups(docs, shingle, distance).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")
