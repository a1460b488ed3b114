"""Removes every byte string that occurs more than once, first occurrence included.

A byte goes if a string of ``length`` bytes covering it also starts anywhere else, in
the same document or another. A suffix array of a whole corpus would have one entry a
byte, so it is built sparsely, and in parts:

1. Every window of ``length`` bytes picks an anchor: the ``GRAM`` bytes with the smallest
   hash in it, leftmost on ties. Equal windows pick equal anchors at equal offsets. The consecutive
   windows of one anchor form a piece of text around it.
2. Only anchors that occur twice or more can belong to a repeat. Pieces that are equal as a
   whole are kept once, marked as copied.
3. All pieces of an anchor meet in one task. Their suffixes from the anchor on are sorted, and
   a stack scan of their common prefixes yields the tree of intervals that share a prefix. In each
   interval, pieces are ordered by what stands left of the anchor: where the left sides
   part, a repeat ends. Each piece so learns its longest repeats with any other piece,
   not only with its neighbours in the array.
4. An anchor with more than ``CROWD`` different pieces, such as a frequent line shorter than
   ``length``, would make one task long. Its windows are compared one by one across all tasks instead.

A text longer than ``CHUNK_BYTES`` is scanned in overlapping chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.storage import staged
from barsmith.llm.wordhash import BYTE_BASE, BYTE_VALUES, mix, powers, text_slices

LENGTH = 200
GRAM = 50
CROWD = 2000
CHUNK_BYTES = 1 << 22
SLICE_BYTES = 1 << 18
#: Pieces whose suffixes are sorted together, and members of intervals compared at once.
BATCH_PIECES = 20_000
BATCH_MEMBERS = 50_000

PIECES = "doc_id long, first long, size int, at int, anchor long, piece long"


class ByteHashes:
    """Hashes of any run of bytes, from prefix sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(BYTE_BASE, len(data) + 1)
        self.total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[:-1], out=self.total[1:])

    def grams(self, n: int) -> np.ndarray:
        return mix((self.total[n:] - self.total[:-n]) * self.down[: len(self.total) - n])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def anchored_windows(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...] | None:
    """Runs of windows that share an anchor: text, first and last window start, anchor start, anchor hash, hashes."""
    if len(data) < length:
        return None
    hashes = ByteHashes(data)
    grams, width = hashes.grams(gram), length - gram + 1
    least, span = grams, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[step:], least[: len(least) - step])
        span += step
    whole = np.diff(offsets) >= length
    change = np.zeros(len(least) + 1, np.int8)
    np.add.at(change, offsets[:-1][whole], 1)
    np.add.at(change, offsets[1:][whole] - length + 1, -1)
    valid = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    cut = np.ones(len(least), bool)
    cut[1:] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])
    cut[offsets[:-1][whole]] = True
    heads = np.flatnonzero(cut)
    lasts = np.append(heads[1:], len(least)) - 1
    heads, lasts = heads[valid[heads]], lasts[valid[heads]]
    if not len(heads):
        return None
    views = sliding_window_view(grams, width)
    anchors = np.concatenate([heads[i : i + 4096] + views[heads[i : i + 4096]].argmin(axis=1) for i in range(0, len(heads), 4096)])
    # Where the same bytes are the smallest twice, later windows of a run have a later anchor.
    again = np.flatnonzero(lasts > anchors)
    if len(again):
        more = [(heads, np.minimum(lasts, anchors), anchors)]
        for run in again:
            for start in range(anchors[run] + 1, lasts[run] + 1, 4096):
                starts = np.arange(start, min(start + 4096, lasts[run] + 1))
                found = starts + views[starts].argmin(axis=1)
                new = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
                more.append((starts[new], np.append(starts[new][1:] - 1, starts[-1]), found[new]))
        heads, lasts, anchors = map(np.concatenate, zip(*more, strict=True))
    text = np.searchsorted(offsets, heads, "right") - 1
    return text, heads, lasts, anchors, grams[anchors], hashes


def chunks(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of whole texts, and long texts in chunks: first row, place of the chunk in its text, bytes, offsets."""
    for row, _, data, offsets in text_slices(batch, limit=SLICE_BYTES):
        if len(data) <= CHUNK_BYTES:
            yield row, 0, data, offsets
            continue
        for start in range(0, len(data), CHUNK_BYTES):
            part = data[start : start + CHUNK_BYTES + length - 1]
            yield row, start, part, np.array([0, len(part)])


def anchored_pieces(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """One row per piece: where it starts, its size, the place of its anchor in it, and hashes of anchor and piece."""

    def pieces_of(batches):
        for batch in batches:
            ids = batch.column(0)
            for row, base, data, offsets in chunks(batch, length):
                found = anchored_windows(data, offsets, length, gram)
                if found is None:
                    continue
                text, first, last, anchor, key, hashes = found
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(row + text)),
                        pa.array(base + first - offsets[text]),
                        pa.array((last - first + length).astype(np.int32)),
                        pa.array((anchor - first).astype(np.int32)),
                        pa.array(key.view(np.int64)),
                        pa.array(hashes.of(first, last + length).view(np.int64)),
                    ],
                    ["doc_id", "first", "size", "at", "anchor", "piece"],
                )

    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(pieces_of, PIECES)


def prefix_intervals(common: np.ndarray, least: int) -> np.ndarray:
    """The tree of a suffix array's intervals, by one stack scan: first, last and length of the shared prefix.

    ``common[i]`` is what suffixes ``i`` and ``i + 1`` share. Intervals that share less than ``least`` are left out.
    """
    found, stack = [], []
    for i, shared in enumerate([*common.tolist(), -1]):
        start = i
        while stack and stack[-1][1] > shared:
            start, length = stack.pop()
            found.append((start, i, length))
        if shared >= least and (not stack or stack[-1][1] < shared):
            stack.append((start, shared))
    return np.array(found, np.int64).reshape(-1, 3)


def padded(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, step: int) -> np.ndarray:
    """Bytes from each start on, forwards (step 1) or backwards (-1), as rows that end in zeros."""
    along = np.arange(max(1, int(sizes.max(initial=0))))
    inside = along < sizes[:, None]
    return np.where(inside, data[np.where(inside, starts[:, None] + step * along, 0)], 0).astype(np.uint8)


def ordered(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The alphabetical order of the rows; of rows that differ only in closing zero bytes, the shorter comes first."""
    by_size = np.argsort(sizes, kind="stable")
    return by_size[np.argsort(np.ascontiguousarray(rows[by_size]).view(f"S{rows.shape[1]}").reshape(-1), kind="stable")]


def shared_prefix(rows: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    differ = rows[a] != rows[b]
    return np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1]), np.minimum(sizes[a], sizes[b]))


def longest_repeats(texts: list[bytes], at: np.ndarray, copied: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far repeats of at least ``length`` bytes reach left and right of each piece's anchor; zeros without any.

    A copied piece enters the suffix array twice, which stands for any number of copies.
    """
    own = np.concatenate([np.arange(len(texts)), np.flatnonzero(copied)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    anchors = (np.cumsum(sizes) - sizes + at)[own]
    left_sizes, right_sizes = at[own], (sizes - at)[own]
    right, left = padded(data, anchors, right_sizes, 1), padded(data, anchors - 1, left_sizes, -1)
    suffixes = ordered(right, right_sizes)
    left_place = np.empty(len(own), np.int64)
    left_place[ordered(left, left_sizes)] = np.arange(len(own))
    tree = prefix_intervals(shared_prefix(right, right_sizes, suffixes[:-1], suffixes[1:]), length - int(at.max(initial=0)))
    reach_left, reach_right = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    members = tree[:, 1] - tree[:, 0] + 1
    groups = np.cumsum(members) // BATCH_MEMBERS
    for part in np.split(np.arange(len(tree)), np.flatnonzero(np.diff(groups)) + 1):
        count = members[part]
        interval = np.repeat(part, count)
        piece = suffixes[tree[interval, 0] + np.arange(len(interval)) - np.repeat(np.cumsum(count) - count, count)]
        order = np.lexsort((left_place[piece], interval))
        piece, interval = piece[order], interval[order]
        shared = np.where(interval[1:] == interval[:-1], shared_prefix(left, left_sizes, piece[:-1], piece[1:]), -1)
        farthest = np.maximum(np.append(shared, -1), np.append(-1, shared))
        repeats = farthest + tree[interval, 2] >= length
        np.maximum.at(reach_left, own[piece[repeats]], farthest[repeats])
        np.maximum.at(reach_right, own[piece[repeats]], tree[interval[repeats], 2])
    return reach_left, reach_right


def piece_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """``anchor, piece, at, copied, crowded`` and the text of one occurrence of every piece."""
    columns = ["first", "size", "at", "anchor", "piece", "copied", "crowded"]
    lists = pieces.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("pieces"))

    def cut(batches):
        for batch in batches:
            for text, found in zip(batch.column(0), batch.column(1), strict=True):
                text = text.as_py()
                for start in range(0, len(found), BATCH_PIECES):
                    rows = pa.RecordBatch.from_struct_array(found.values.slice(start, BATCH_PIECES))
                    first, size = rows.column("first").to_numpy(), rows.column("size").to_numpy().astype(np.int64)
                    texts = [text[a:b] for a, b in zip(first.tolist(), (first + size).tolist(), strict=True)]
                    ends = np.cumsum([len(t) for t in texts])
                    begins = np.append(0, ends[:-1])
                    hashes = ByteHashes(np.frombuffer(b"".join(texts), np.uint8)).of(begins, ends)
                    # Another row may share the id; only the text that the piece was found in counts.
                    right = pa.array((ends - begins == size) & (hashes.view(np.int64) == rows.column("piece").to_numpy()))
                    kept = [rows.column(c).filter(right) for c in columns[2:]]
                    yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.binary()).filter(right)], [*columns[2:], "text"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.join(lists, "doc_id").select("text", "pieces").mapInArrow(
        cut, "at int, anchor long, piece long, copied boolean, crowded boolean, text binary"
    )


def repeats_by_suffixes(pieces: DataFrame, length: int) -> DataFrame:
    """``anchor, piece, low, high``: the bytes of each piece that repeats cover, from the suffix arrays of all anchors."""

    def batches_of_anchors(batches):
        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            if len(held) < BATCH_PIECES:
                continue
            anchors = held.column(0).to_numpy()
            end = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
            if end:
                yield held.slice(0, end)
                held = held.slice(end)
        if held is not None and len(held):
            yield held

    def compare(batches):
        for batch in batches_of_anchors(batches):
            at = batch.column(2).to_numpy().astype(np.int64)
            left, right = longest_repeats(batch.column(4).to_pylist(), at, batch.column(3).to_numpy(zero_copy_only=False), length)
            found = pa.array(right > 0)
            columns = [batch.column(0), batch.column(1), pa.array(at - left), pa.array(at + right)]
            yield pa.RecordBatch.from_arrays([c.filter(found) for c in columns], ["anchor", "piece", "low", "high"])

    return (
        pieces.where("NOT crowded")
        .select("anchor", "piece", "at", "copied", "text")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, "anchor long, piece long, low long, high long")
    )


def repeats_by_windows(pieces: DataFrame, length: int) -> DataFrame:
    """As :func:`repeats_by_suffixes`, for crowded anchors: each window is looked up among all windows by its hash."""

    def windows_of(batches):
        for batch in batches:
            for anchor, piece, copied, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                low = np.arange(len(text) - length + 1)
                window = ByteHashes(np.frombuffer(text, np.uint8)).of(low, low + length)
                columns = [np.full(len(low), anchor), np.full(len(low), piece), np.full(len(low), 1 + copied), low, window.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "piece", "times", "low", "window"])

    windows = pieces.where("crowded").select("anchor", "piece", "copied", "text").mapInArrow(
        windows_of, "anchor long, piece long, times long, low long, window long"
    )
    windows = staged(windows, "crowded-windows")
    repeated = staged(windows.groupBy("window").agg(F.sum("times").alias("n")).where("n > 1").select("window"), "repeated-windows")
    return windows.join(repeated, "window").groupBy("anchor", "piece").agg(F.min("low").alias("low"), (F.max("low") + length).alias("high"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The byte ranges that repeats of at least ``length`` bytes cover: ``doc_id, low, high`` (end exclusive)."""
    pieces = anchored_pieces(docs, length, min(GRAM, length))
    anchors = staged(pieces.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    shared = staged(pieces.join(anchors, "anchor"), "shared-pieces")
    first = F.min(F.struct("doc_id", "first", "size", "at")).alias("place")
    once = staged(shared.groupBy("anchor", "piece").agg(first, (F.count("*") > 1).alias("copied")), "distinct-pieces")
    crowds = once.groupBy("anchor").agg((F.count("*") > CROWD).alias("crowded"))
    chosen = once.join(staged(crowds.where("crowded"), "crowded-anchors"), "anchor", "left")
    texts = staged(piece_texts(docs, chosen.select("place.*", "anchor", "piece", "copied", F.coalesce("crowded", F.lit(False)).alias("crowded"))), "piece-texts")
    covered = staged(repeats_by_suffixes(texts, length).unionByName(repeats_by_windows(texts, length)), "covered-pieces")
    return shared.join(covered, ["anchor", "piece"]).select("doc_id", (F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high"))


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the bytes of repeated strings: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    ``kept`` holds the remaining UTF-8 bytes in order; a cut can split a character. ``n_spans`` counts the maximal
    removed runs. A null text counts as empty. Repeats are judged on the input, not on what earlier removals leave.
    Rows with a null ``doc_id`` keep all their bytes and repeat nothing. Rows that share a ``doc_id`` share their
    removals. Other columns are ignored.
    """
    ranges = repeated_ranges(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*batch.columns, strict=True):
                text = text.as_py() or b""
                kept, end, removed, spans = [], 0, 0, 0
                if found.is_valid:
                    low, high = (np.minimum(x.to_numpy(), len(text)) for x in found.values.flatten())
                    order = np.argsort(low)
                    low, reach = low[order], np.maximum.accumulate(high[order])
                    heads = np.flatnonzero(np.append(True, low[1:] > reach[:-1]))
                    for a, b in zip(low[heads].tolist(), reach[np.append(heads[1:], len(low)) - 1].tolist(), strict=True):
                        kept.append(text[end:a])
                        removed, spans, end = removed + b - a, spans + (b > a), b
                rows.append((doc_id.as_py(), len(text), removed, spans, b"".join([*kept, text[end:]]) if kept else text))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(ranges, "doc_id", "left")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and the SHA-256 of what is kept."""
    cut = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
