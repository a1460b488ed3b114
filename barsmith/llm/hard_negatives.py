"""Mines hard negatives: rows of another label that score nearly as high as an anchor's positives.

Every row stores its angles to a few reference directions. By the triangle
inequality, an anchor's and a row's angles to one direction bound the angle between
the two, so the cosine lies in an interval. Times both norms, and widened
by more than any rounding error, it bounds the integer score. Rows lie sorted by
their angles and are bounded in windows; only the windows that may hold a wanted
score are scored, in whole numbers.

Anchors and rows are dealt into blocks of bounded size, and each pair of blocks is
one group of a cogrouped job. A task returns the best few of each anchor, which are
ranked again over all blocks. The filter never loses a row: how many windows it
skips depends on how clustered the vectors are, the result does not.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.storage import staged
from barsmith.llm.vectors import as_lists, is_usable, matrix, scaled

SCALE = 256
#: Longer vectors would give scores beyond 64 bits.
LONGEST = 2.0**20
DIRECTIONS = 16
#: Rows considered when choosing the reference directions.
DIRECTION_SAMPLE = 256
WINDOW_ROWS = 128
ANCHORS_PER_BLOCK = 8192
ROWS_PER_BLOCK = 32768
LEAST_ROWS_PER_BLOCK = 1024
#: Radians; angles are stored in single precision.
ANGLE_SLACK = 1e-5

INT_MIN, INT_MAX = -(1 << 62), 1 << 62


def reference_directions(vectors: DataFrame) -> np.ndarray:
    """Up to ``DIRECTIONS`` unit vectors far from each other, from a sample of fixed size."""
    draw = F.xxhash64("vec_id")
    rows = vectors.groupBy(F.pmod(draw, F.lit(DIRECTION_SAMPLE)).alias("slot")).agg(F.min_by("embedding", F.struct(draw, "vec_id")).alias("v"))
    found = [r.v for r in rows.orderBy("slot").collect()]
    width = max(map(len, found), default=0)
    sample = np.array([v + [0.0] * (width - len(v)) for v in found], np.float64).reshape(len(found), width)
    length = np.linalg.norm(sample, axis=1)
    sample = sample[length > 0] / length[length > 0, None]
    chosen, nearest = [], np.full(len(sample), -1.0)
    while len(chosen) < min(DIRECTIONS, len(sample)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def with_angles(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` (whole numbers) ``, norm, angles`` (to every reference direction)."""
    directions = reference_directions(vectors)
    widest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    towards = np.zeros((len(directions), widest))
    towards[:, : directions.shape[1]] = directions

    def measured(batches):
        for batch in batches:
            whole = scaled(matrix(batch.column(2), widest), SCALE)
            norm = np.sqrt((whole.astype(np.float64) ** 2).sum(axis=1))
            cosine = whole @ towards.T / np.maximum(norm, 1)[:, None]
            angles = np.arccos(np.clip(cosine, -1, 1)).astype(np.float32)
            columns = [batch.column(0), batch.column(1), as_lists(whole, pa.int32()), pa.array(norm), as_lists(angles, pa.float32())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "vector", "norm", "angles"])

    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        measured, f"vec_id long, label {dict(vectors.dtypes)['label']}, vector array<int>, norm double, angles array<float>"
    )


class Side:
    """Rows of one block as arrays."""

    def __init__(self, table: pa.Table, order: bool = False):
        self.ids, self.norms = table["vec_id"].to_numpy(), table["norm"].to_numpy()
        self.labels = table["label"].combine_chunks().to_numpy(zero_copy_only=False)
        sizes = [len(table[c][0]) if len(table) else 0 for c in ("vector", "angles")]
        self.vectors, self.angles = matrix(table["vector"], sizes[0]).astype(np.int64), matrix(table["angles"], sizes[1]).astype(np.float64)
        if order and sizes[1]:
            nearest = self.angles.argmin(axis=1)
            at = np.lexsort((self.angles.min(axis=1), nearest))
            for name in ("ids", "norms", "labels", "vectors", "angles"):
                setattr(self, name, getattr(self, name)[at])


def score_bounds(anchors: Side, rows: Side, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the scores of every anchor with every window of rows."""
    least, most = np.minimum.reduceat(rows.norms, heads), np.maximum.reduceat(rows.norms, heads)
    near, far = np.zeros((len(anchors.ids), len(heads))), np.full((len(anchors.ids), len(heads)), np.pi)
    for k in range(rows.angles.shape[1]):
        low, high = np.minimum.reduceat(rows.angles[:, k], heads), np.maximum.reduceat(rows.angles[:, k], heads)
        own = anchors.angles[:, k, None]
        near = np.maximum(near, np.maximum(low - own, own - high))
        far = np.minimum(far, np.minimum(high + own, 2 * np.pi - low - own))
    upper, lower = np.cos(np.clip(near - ANGLE_SLACK, 0, np.pi)), np.cos(np.clip(far + ANGLE_SLACK, 0, np.pi))
    norm = anchors.norms[:, None]
    slack = norm * most * 1e-12 + 1
    return (
        np.floor(norm * np.where(lower < 0, most, least) * lower - slack),
        np.ceil(norm * np.where(upper < 0, least, most) * upper + slack),
    )


def scores(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact integer products; floating point is as exact while all sums stay under 2**53."""
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if largest < 2.0**52 else a @ b.T


def best_in_ranges(anchors: Side, rows: Side, low: np.ndarray, high: np.ndarray, same_label: bool, keep: int) -> tuple[np.ndarray, ...]:
    """The ``keep`` highest scores within each range of each anchor, smaller ids first on ties.

    ``low`` and ``high`` hold the ranges, one row per anchor. Returns anchor, range, score and id.
    """
    ranges = low.shape[1]
    floor, none = low.copy(), np.zeros(0, np.int64)
    slot, score, found = none, none, none
    heads = np.arange(0, len(rows.ids), WINDOW_ROWS)
    lower, upper = score_bounds(anchors, rows, heads)
    largest = anchors.norms.max(initial=0) * rows.norms.max(initial=0)
    for w, start in enumerate(heads):
        part = slice(start, start + WINDOW_ROWS)
        open_ranges = (upper[:, w, None] >= floor) & (lower[:, w, None] <= high)
        live = np.flatnonzero(open_ranges.any(axis=1))
        if not len(live):
            continue
        made = scores(anchors.vectors[live], rows.vectors[part], largest)
        fits = (anchors.labels[live, None] == rows.labels[part]) == same_label
        fits &= anchors.ids[live, None] != rows.ids[part]
        slots, values, ids = [slot], [score], [found]
        for r in range(ranges):
            a, x = np.nonzero(fits & (made >= floor[live, r, None]) & (made <= high[live, r, None]))
            slots.append(live[a] * ranges + r)
            values.append(made[a, x])
            ids.append(rows.ids[part][x])
        if not sum(map(len, slots[1:])):
            continue
        slot, score, found = map(np.concatenate, (slots, values, ids))
        at = np.lexsort((found, -score, slot))
        slot, score, found = slot[at], score[at], found[at]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        last = place == keep - 1
        floor.reshape(-1)[slot[last]] = score[last]
        slot, score, found = (x[place < keep] for x in (slot, score, found))
    return slot // ranges, slot % ranges, score, found


def paired_blocks(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int):
    """Every block of anchors with every block of rows, as a cogrouped table. Blocks are dealt by id, so they are even."""
    spread = min(rows.sparkSession.sparkContext.defaultParallelism, n_rows // LEAST_ROWS_PER_BLOCK)
    row_blocks, anchor_blocks = max(1, -(-n_rows // ROWS_PER_BLOCK), spread), max(1, -(-n_anchors // ANCHORS_PER_BLOCK))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int):
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own)
        return df.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)).groupBy("row_block", "anchor_block")

    return dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).cogroup(
        dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95
) -> DataFrame:
    """For each anchor and each of its positives, the highest rows of another label within a range of scores.

    ``vectors`` has ``vec_id, embedding`` (floats) and ``label``; ``is_anchor`` chooses the anchors. A score is
    the inner product of ``floor(256 * x)`` components. An anchor's positives are its ``positives`` best other
    rows of its label. A negative scores from ``low_percent`` to ``high_percent`` of its positive's score. Ties go to
    the smaller ``vec_id``. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``;
    a positive without any negative has no row.

    Rows with a null id, label or vector, with a component that isn't finite, or with a norm of 2**20 or more
    take no part. Rows that repeat a ``vec_id`` count once, as the smallest of them. A shorter vector ends in
    zeros. Other columns are ignored.
    """
    usable = vectors.select("vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    usable = usable.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable("embedding", LONGEST))
    once = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("row")).select("vec_id", "row.*")
    once = staged(once, "usable-vectors")
    rows = staged(with_angles(once), "vector-angles")
    anchor_ids = once.where("is_anchor").select("vec_id")
    anchors = staged(rows.join(anchor_ids, "vec_id", "left_semi"), "anchors")
    n_rows, n_anchors = rows.count(), anchors.count()

    def near_positives(row_table: pa.Table, anchor_table: pa.Table) -> pa.Table:
        found, a = [np.zeros(0, np.int64)] * 4, Side(anchor_table)
        if len(row_table) and len(anchor_table):
            low = np.full((len(a.ids), 1), INT_MIN)
            found = best_in_ranges(a, Side(row_table, order=True), low, -low, True, positives)
        return pa.table({"vec_id": a.ids[found[0]], "score": found[2], "positive_id": found[3]})

    best = Window.partitionBy("vec_id").orderBy(F.desc("score"), "positive_id")
    chosen = (
        paired_blocks(rows, anchors, n_rows, n_anchors)
        .applyInArrow(near_positives, "vec_id long, score long, positive_id long")
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= positives)
        .groupBy("vec_id")
        .agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores"))
    )
    asking = staged(anchors.join(chosen, "vec_id"), "anchors-with-positives")

    def near_negatives(row_table: pa.Table, anchor_table: pa.Table) -> pa.Table:
        found, a = [np.zeros(0, np.int64)] * 4, Side(anchor_table)
        ids, values = np.zeros((0, 1), np.int64), np.zeros((0, 1), np.int64)
        if len(row_table) and len(anchor_table):
            asked = np.array([len(x) for x in anchor_table["positive_ids"]])
            ids, values = (matrix(anchor_table[c], asked.max()) for c in ("positive_ids", "positive_scores"))
            low, high = -(-values * low_percent // 100), values * high_percent // 100
            high = np.where(np.arange(asked.max()) < asked[:, None], high, INT_MIN)
            found = best_in_ranges(a, Side(row_table, order=True), low, high, False, negatives)
        return pa.table(
            {
                "anchor_id": a.ids[found[0]],
                "positive_id": ids[found[0], found[1]],
                "negative_id": found[3],
                "positive_score": values[found[0], found[1]],
                "negative_score": found[2],
            }
        )

    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        paired_blocks(rows, asking, n_rows, n_anchors)
        .applyInArrow(near_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
        .withColumn("rank", F.row_number().over(hardest))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
