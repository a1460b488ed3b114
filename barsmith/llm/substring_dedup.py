"""Removes passages that an earlier document already holds, word for word.

A window is ``window`` consecutive words of one document. A word goes if some
window covering it also starts in a document with a smaller ``doc_id``.

Counting every window of a corpus exactly would shuffle one row per word. Three
steps avoid that and lose nothing:

1. Every window picks an anchor, its run of ``ANCHOR_WORDS`` words with the
   smallest hash. Equal windows pick equal anchors, so a window occurs at most as
   often as its anchor. Each task adds its anchors to a count-min sketch, the
   sketches are merged block by block, and the cells counted twice or more are
   broadcast as single bits. The sketch grows with the text, from 16 MB of bits to
   256 MB for 32 GB of text and more.
2. Only windows whose anchor is estimated to repeat are grouped exactly. The
   consecutive windows of one anchor form a run, and equal runs are settled as one
   row each.
3. Windows at the edges of shared passages, whose runs differ but share an anchor,
   are grouped one by one.

A corpus that outgrows the largest sketch sends more anchors to the exact steps. The
result stays the same.

A passage that most documents share makes one key of these groups hot. Each group's
rows are counted, and the few keys that hold a large share of all rows are joined by
broadcast, so that no task gathers them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.storage import staged
from barsmith.llm.wordhash import Runs, Words, mix, text_slices

WINDOW_WORDS = 50
ANCHOR_WORDS = 8
SKETCH_ROWS = 2
#: The least and the largest number of cells in a sketch row, as powers of two.
SKETCH_BITS = (26, 30)
#: Texts have about one anchor in 130 bytes, so that a row has about four cells for each.
BYTES_PER_CELL = 32
BLOCK_BITS = 19
#: A key is hot if it holds more than one in so many rows. There are fewer hot keys than this.
HOT_SHARE = 1000

RUNS_SCHEMA = "doc_id long, first int, anchor long, span long, windows array<long>"


def anchor_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...] | None:
    """The runs of windows that share an anchor: text, first word in it, anchor hash, first window, end window.

    Window positions count words of the slice. ``Runs`` of the slice comes last.
    """
    words = Words(data, offsets)
    size = min(ANCHOR_WORDS, window)
    if len(words) < window:
        return None
    runs = Runs(words.hashes())
    least = runs.grams(size)
    # The smallest gram within each window, leftmost on ties: its hash, then its position.
    width, span = window - size + 1, 1
    at = np.arange(len(least))
    while span < width:
        step = min(span, width - span)
        right, left = least[step:], least[: len(least) - step]
        take = right < left
        at = np.where(take, at[step:], at[: len(at) - step])
        least = np.where(take, right, left)
        span += step
    text = words.text_of_word()
    starts = np.flatnonzero(text[: len(text) - window + 1] == text[window - 1 :])
    if not len(starts):
        return None
    at, least, text = at[starts], least[starts], text[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    head = np.flatnonzero(new)
    last = np.append(head[1:], len(starts)) - 1
    return text[head], starts[head] - words.first[text[head]], least[head], starts[head], starts[last] + 1, runs


def sketch_bits(text_bytes: int) -> int:
    """The size of a sketch row for a corpus, as a power of two."""
    least, most = SKETCH_BITS
    return min(most, max(least, (text_bytes // BYTES_PER_CELL).bit_length()))


def sketch_cells(anchors: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The cell of every anchor in each sketch row of ``2**bits`` cells, numbered through all rows."""
    for row in range(SKETCH_ROWS):
        cells = mix(anchors + np.uint64(row * 0x632BE59BD9B4E019 + 1)) >> np.uint64(64 - bits)
        yield cells.astype(np.int64) + (row << bits)


def repeated_cells(docs: DataFrame, window: int, bits: int) -> np.ndarray:
    """The merged count-min sketch as one bit a cell: set where it was counted twice or more."""

    def partition_sketch(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch):
                found = anchor_runs(data, offsets, window)
                if found is None:
                    continue
                cells = np.sort(np.concatenate(list(sketch_cells(found[2], bits))))
                blocks, first = np.unique(cells >> BLOCK_BITS, return_index=True)
                parts = np.split((cells & ((1 << BLOCK_BITS) - 1)).astype(np.uint32), first[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks.astype(np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "cells"]
                )

    def merged(batches):
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held = counts.setdefault(block, np.zeros(1 << BLOCK_BITS, np.uint8))
                once, times = np.unique(np.frombuffer(cells, np.uint32), return_counts=True)
                held[once] = np.minimum(held[once] + np.minimum(times, 2), 2)
        for block, held in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([np.packbits(held > 1).tobytes()], pa.binary())], ["block", "bits"]
            )

    blocks = SKETCH_ROWS << (bits - BLOCK_BITS)
    rows = (
        docs.select("text")
        .mapInArrow(partition_sketch, "block int, cells binary")
        .repartition(blocks // 4, "block")
        .mapInArrow(merged, "block int, bits binary")
        .collect()
    )
    out = np.zeros((blocks, (1 << BLOCK_BITS) // 8), np.uint8)
    for row in rows:
        out[row.block] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """One row per run of windows whose anchor is estimated to repeat, with the hash of each window."""
    spark = docs.sparkSession
    size = sketch_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    repeated = spark.sparkContext.broadcast(repeated_cells(docs, window, size))

    def runs_of(batches):
        for batch in batches:
            ids = batch.column(0)
            for row, _, data, offsets in text_slices(batch):
                found = anchor_runs(data, offsets, window)
                if found is None:
                    continue
                text, first, anchor, start, end, runs = found
                keep = np.ones(len(anchor), dtype=bool)
                for cells in sketch_cells(anchor, size):
                    keep &= (repeated.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
                if not keep.any():
                    continue
                text, first, anchor, start, end = (x[keep] for x in (text, first, anchor, start, end))
                windows = end - start
                each = np.repeat(start - np.append(0, np.cumsum(windows)[:-1]), windows) + np.arange(windows.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(row + text)),
                        pa.array(first.astype(np.int32)),
                        pa.array(anchor.view(np.int64)),
                        pa.array(runs.hashes(start, end - 1 + window).view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(np.append(0, np.cumsum(windows)).astype(np.int32)),
                            pa.array(runs.hashes(each, each + window).view(np.int64)),
                        ),
                    ],
                    ["doc_id", "first", "anchor", "span", "windows"],
                )

    return docs.select("doc_id", "text").mapInArrow(runs_of, RUNS_SCHEMA)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], total: int) -> DataFrame:
    """``rows`` joined to ``groups``, which has one row a key and counts its rows in ``n``, of ``total`` in all.

    Keys with more than one in ``HOT_SHARE`` of all rows are fewer than ``HOT_SHARE``. They are broadcast,
    so their rows stay where they are; the others are shuffled.
    """
    hot = F.col("n") > total / HOT_SHARE
    often = F.broadcast(groups.where(hot))
    rest = rows.join(F.broadcast(groups.where(hot).select(keys)), keys, "left_anti")
    return rows.join(often, keys).unionByName(rest.join(groups.where(~hot), keys)).drop("n")


def repeated_ranges(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The word ranges to remove: ``doc_id, first, last`` (first to last word, both included)."""
    runs = staged(repeated_runs(docs, window), "window-runs")
    n_runs = runs.count()
    owners = staged(runs.groupBy("anchor", "span").agg(F.min("doc_id").alias("owner"), F.count("*").alias("n")), "run-owners")
    owned = join_groups(runs, owners, ["anchor", "span"], n_runs)
    whole = owned.where("owner < doc_id").select("doc_id", "first", (F.col("first") + F.size("windows") + window - 2).alias("last"))
    # An owner's run can still share single windows with other documents' runs of the same anchor.
    shared = owners.groupBy("anchor").agg(F.min("owner").alias("low"), F.max("owner").alias("high"), F.sum("n").alias("n"))
    edges = shared.where("low < high").select("anchor", "n")
    open_runs = join_groups(owned.where("owner = doc_id").drop("owner"), edges, ["anchor"], n_runs)
    single = staged(open_runs.select("doc_id", "first", "anchor", F.posexplode("windows").alias("at", "window")), "edge-windows")
    firsts = single.groupBy("anchor", "window").agg(F.min("doc_id").alias("owner"), F.count("*").alias("n"))
    edge = (
        join_groups(single, firsts, ["anchor", "window"], single.count())
        .where("owner < doc_id")
        .select("doc_id", (F.col("first") + F.col("at")).alias("first"), (F.col("first") + F.col("at") + window - 1).alias("last"))
    )
    return whole.unionByName(edge)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document with its words counted, and its text without repeated passages.

    Adds ``n_words``, ``n_removed`` and ``kept`` (the kept words joined by one
    space) to ``doc_id``. A null text has no words, and its kept text is empty.
    Windows are judged on the input, not on what earlier removals leave.
    Rows with a null ``doc_id`` keep all their words, and rows that repeat one share its
    removals. Other columns are ignored.
    """
    ranges = repeated_ranges(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def cut(batches):
        for batch in batches:
            ids, texts, found = (batch.column(i).to_pylist() for i in range(3))
            rows = []
            for doc_id, text, spans in zip(ids, texts, found, strict=True):
                words = (text or "").encode().split()
                kept = words
                if spans:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, [s["first"] for s in spans], 1)
                    np.add.at(change, [s["last"] + 1 for s in spans], -1)
                    kept = [w for w, covered in zip(words, np.cumsum(change), strict=False) if not covered]
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "n_words", "n_removed", "kept"])

    return (
        docs.select("doc_id", "text")
        .join(ranges, "doc_id", "left")
        .select("doc_id", "text", "ranges")
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, removed words, and the SHA-256 of what is kept."""
    cut = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
