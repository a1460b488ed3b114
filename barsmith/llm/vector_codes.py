"""Compresses vectors to short codes: each part of a vector becomes the index of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds over whole numbers. Vectors are packed into
blocks, and every part position of a block gets a tree of halves, each node with
its bounding box, its number of parts and their sum. The 16 entries of a codebook get a
tree of the same kind. A round walks both trees at once: a pair of nodes is
dropped when all its entries are farther than another node's farthest
corner. A node left with one entry adds its cached sum to it as a whole, and only leaves that
stay uncertain are compared part by part.

A round returns one row of sums per entry component from each task, whatever the number
of vectors, and the new codebooks travel back with the next round.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.storage import staged
from barsmith.llm.vectors import as_lists, is_usable, matrix, scaled

SCALE = 4096
#: Longer vectors would give squared distances beyond 64 bits.
LONGEST = 2.0**18
PARTS, ENTRIES, ROUNDS = 8, 16, 6
BLOCK_ROWS = 4096
LEAF_ROWS = 16


@dataclass
class Tree:
    """A balanced tree over points: their order, and per level each node's bounds, box and sum."""

    order: np.ndarray
    lows: list[np.ndarray]
    highs: list[np.ndarray]
    sums: list[np.ndarray]

    @property
    def depth(self) -> int:
        return len(self.lows) - 1

    def bounds(self, level: int) -> np.ndarray:
        """Where each node of a level starts in the order, and the end."""
        return (len(self.order) * np.arange((1 << level) + 1)) >> level


def grow_tree(points: np.ndarray, leaf_rows: int) -> Tree:
    """Halves the points again and again, each node along its widest side, down to about ``leaf_rows``."""
    tree = Tree(np.arange(len(points)), [], [], [])
    for level in range(int(np.log2(max(1, len(points) / leaf_rows))) + 1):
        starts = tree.bounds(level)
        own = points[tree.order]
        tree.lows.append(np.minimum.reduceat(own, starts[:-1]))
        tree.highs.append(np.maximum.reduceat(own, starts[:-1]))
        tree.sums.append(np.add.reduceat(own, starts[:-1]))
        node = np.repeat(np.arange(1 << level), np.diff(starts))
        widest = (tree.highs[-1] - tree.lows[-1]).argmax(axis=1)
        # The lowest level keeps its order too: sorting inside a leaf changes no node.
        tree.order = tree.order[np.lexsort((own[np.arange(len(own)), widest[node]], node))]
    return tree


def nearest_entries(points: np.ndarray, tree: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The index of every point's nearest entry (the lower one on ties), and each entry's sum and number of points."""
    given = len(book)
    book = np.concatenate([book, np.repeat(book[-1:], (1 << (given - 1).bit_length()) - given, axis=0)])  # one entry a leaf; copies never win a tie
    entries = grow_tree(book, 1)
    codes, sums, counts = np.zeros(len(points), np.int64), np.zeros_like(book), np.zeros(len(book), np.int64)
    node, choice, level, entry_level = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0
    while True:
        low, high, other_low, other_high = (
            tree.lows[level][node], tree.highs[level][node], entries.lows[entry_level][choice], entries.highs[entry_level][choice]
        )
        nearest = (np.maximum(np.maximum(other_low - high, low - other_high), 0) ** 2).sum(axis=1)
        farthest = (np.maximum(high - other_low, other_high - low) ** 2).sum(axis=1)
        first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        sure = np.minimum.reduceat(farthest, first)
        kept = nearest <= np.repeat(sure, np.diff(np.append(first, len(node))))
        node, choice = node[kept], choice[kept]
        if entry_level == entries.depth:
            starts = tree.bounds(level)
            alone = np.bincount(node, minlength=1 << level)[node] == 1
            entry = entries.order[choice[alone]]
            np.add.at(sums, entry, tree.sums[level][node[alone]])
            for begin, end, e in zip(starts[node[alone]], starts[node[alone] + 1], entry, strict=True):
                codes[tree.order[begin:end]] = e
                counts[e] += end - begin
            node, choice = node[~alone], choice[~alone]
            if not len(node) or level == tree.depth:
                break
        if entry_level < entries.depth:
            node, choice = np.repeat(node, 2), (2 * choice[:, None] + [0, 1]).reshape(-1)
            entry_level += 1
        if level < tree.depth:
            # Both children of a node inherit its candidates, kept together per child.
            at = np.lexsort((np.tile(np.arange(len(node)), 2), np.concatenate([2 * node, 2 * node + 1])))
            node, choice = np.concatenate([2 * node, 2 * node + 1])[at], np.tile(choice, 2)[at]
            level += 1
    if len(node):
        starts = tree.bounds(level)
        size = starts[node + 1] - starts[node]
        pair = np.repeat(np.arange(len(node)), size)
        row = tree.order[starts[node][pair] + np.arange(len(pair)) - (np.cumsum(size) - size)[pair]]
        entry = entries.order[choice[pair]]
        distance = ((points[row] - book[entry]) ** 2).sum(axis=1)
        at = np.lexsort((entry, distance, row))
        best = at[np.append(True, row[at][1:] != row[at][:-1])]
        codes[row[best]] = entry[best]
        np.add.at(sums, entry[best], points[row[best]])
        counts += np.bincount(entry[best], minlength=len(book))
    return codes, sums[:given], counts[:given]


def packed_blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Rows of up to ``BLOCK_ROWS`` vectors as whole numbers, with the trees of all part positions."""
    widest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-widest // parts)

    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)
                points = scaled(matrix(rows.column(2), widest), SCALE)
                points = np.pad(points, ((0, 0), (0, width * parts - widest))).reshape(len(points), parts, width)
                trees = [grow_tree(points[:, p], LEAF_ROWS) for p in range(parts)]
                boxes = np.concatenate([np.concatenate(t.lows + t.highs) for t in trees])
                sums = np.concatenate([np.concatenate(t.sums) for t in trees])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(0)),
                        pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(1)),
                        as_lists(points.reshape(1, -1), pa.int32()),
                        as_lists(np.concatenate([t.order for t in trees])[None], pa.int32()),
                        as_lists(boxes.reshape(1, -1), pa.int32()),
                        as_lists(sums.reshape(1, -1), pa.int64()),
                    ],
                    ["vec_ids", "labels", "points", "orders", "boxes", "sums"],
                )

    label = dict(vectors.dtypes)["label"]
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        pack, f"vec_ids array<long>, labels array<{label}>, points array<int>, orders array<int>, boxes array<int>, sums array<long>"
    )


def unpacked(batch: pa.RecordBatch, row: int, parts: int) -> tuple[np.ndarray, list[Tree]]:
    """The points (vector, part, component) and trees of one block."""
    points, orders, boxes, sums = (batch.column(c)[row].values.to_numpy().astype(np.int64) for c in range(2, 6))
    orders = orders.reshape(parts, -1)
    n = orders.shape[1]
    points = points.reshape(n, parts, -1)
    levels = int(np.log2(max(1, n / LEAF_ROWS))) + 1
    cuts = [(1 << level) - 1 for level in range(1, levels)]
    sums = sums.reshape(parts, -1, points.shape[2])
    boxes = boxes.reshape(parts, 2, *sums.shape[1:])
    return points, [Tree(orders[p], np.split(boxes[p, 0], cuts), np.split(boxes[p, 1], cuts), np.split(sums[p], cuts)) for p in range(parts)]


def lloyd_round(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after every part is assigned and every used entry moved to the floor of its parts' mean."""
    parts, entries, width = books.shape

    def gather(batches):
        sums, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                points, trees = unpacked(batch, row, parts)
                for p in range(parts):
                    _, more, n = nearest_entries(points[:, p], trees[p], books[p])
                    sums[p] += more
                    counts[p] += n
        used = np.flatnonzero(counts.reshape(-1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))), pa.array(np.repeat(counts.reshape(-1)[used], width)), pa.array(sums.reshape(-1, width)[used].reshape(-1))],
            ["entry", "place", "n", "total"],
        )

    moved = books.reshape(-1, width).copy()
    found = blocks.mapInArrow(gather, "entry long, place long, n long, total long").groupBy("entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    for r in found.collect():
        moved[r.entry, r.place] = r.total // r.n
    return moved.reshape(books.shape)


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the ``entries`` vectors with the smallest ids."""
    # Written first, so that the smallest rows of all tasks meet on an executor.
    rows = staged(vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("vec_id", "embedding"), "first-vectors")
    seeds = [r.embedding for r in rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").collect()]
    widest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-widest // parts)
    table = scaled(np.array([v + [0.0] * (width * parts - len(v)) for v in seeds], np.float64).reshape(len(seeds), width * parts), SCALE)
    return table.reshape(len(seeds), parts, width).transpose(1, 0, 2)


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) they point into.

    ``vectors`` has ``vec_id, label`` and ``embedding`` (floats). Components become ``floor(4096 * x)``. The
    result has ``vec_id, label, code`` (two hex digits a part) and ``error``, the squared distance
    between the vector and what its code stands for.

    Rows whose vector is null, has a component that isn't finite, or has a norm of 2**18 or more are left out.
    Repeated rows each get a row. A shorter vector ends in zeros, as does the last part if the length can't be
    divided evenly. With fewer vectors than ``entries``, the codebooks are smaller. Other columns are ignored.
    """
    usable = vectors.select("vec_id", "label", "embedding").where(is_usable("embedding", LONGEST))
    books = first_codebooks(usable, parts, entries)
    blocks = staged(packed_blocks(usable, parts), "vector-blocks")
    for _ in range(rounds if books.size else 0):
        books = lloyd_round(blocks, books)

    def encoded(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                points, trees = unpacked(batch, row, parts)
                codes = np.zeros((len(points), parts), np.uint8)
                if books.size:
                    codes = np.stack([nearest_entries(points[:, p], trees[p], books[p])[0] for p in range(parts)], axis=1).astype(np.uint8)
                error = ((points - books[np.arange(parts), codes]) ** 2).sum(axis=(1, 2)) if books.size else np.zeros(len(points), np.int64)
                text = codes.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[row].values,
                        batch.column(1)[row].values,
                        pa.array([text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]),
                        pa.array(error),
                    ],
                    ["vec_id", "label", "code", "error"],
                )

    return blocks.mapInArrow(encoded, f"vec_id long, label {dict(usable.dtypes)['label']}, code string, error long"), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code and error, the error of its label, and the SHA-256 of the codebooks as decimal text."""
    codes, books = encode_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    codes = staged(codes, "vector-codes")
    per_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    joined = codes.join(per_label, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
