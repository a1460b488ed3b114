"""Hard negatives and vector codes, each against a plain restatement of its rule. All vectors are made up."""

from __future__ import annotations


import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, label int, embedding array<float>, score double, rank int, angles string"


def table(spark, rows):
    return spark.createDataFrame([(*r, None, 7, "clash") for r in rows], SCHEMA)


def made_up_vectors(seed=5, n=400, width=16):
    """Loose and tight clusters, equal vectors, zeros, and rows that can't take part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    rows = []
    for i in range(n):
        v = centres[i % 6] * (i % 5 != 0) + rng.normal(size=width) * (0.02 if i % 3 else 1.0)
        rows.append((i, int(rng.integers(3)), (v / 4).astype(np.float32).tolist()))
    rows += [(n + i, i % 2, rows[i][2]) for i in range(30)]
    rows += [(n + 50, 1, [0.0] * width), (n + 51, 1, None), (n + 52, None, rows[1][2]), (n + 53, 1, [None] * width)]
    rows += [(n + 54, 1, [float("nan")] * width), (n + 55, 2, [float("inf")] * width), (n + 56, 0, [0.5, -0.5]), (n + 57, 0, [])]
    return rows


def usable(rows, scale, width=16, labelled=True):
    kept = [r for r in rows if r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2]) and (r[1] is not None or not labelled)]
    kept.sort(key=lambda r: r[0])
    whole = np.array([[int(np.floor(scale * x)) for x in r[2]] + [0] * (width - len(r[2])) for r in kept], np.int64)
    return [r[0] for r in kept], [r[1] for r in kept], whole


def expected_negatives(rows, every):
    ids, labels, x = usable(rows, 256)
    out = set()
    for a in range(len(ids)):
        if ids[a] % every:
            continue
        score = [int(s) for s in x @ x[a]]
        ranked = sorted(range(len(ids)), key=lambda i: (-score[i], ids[i]))
        for p in [i for i in ranked if i != a and labels[i] == labels[a]][:5]:
            fitting = [i for i in ranked if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(ids[a], ids[p], n + 1, ids[i], score[p], score[i]) for n, i in enumerate(fitting[:3])}
    return out


@pytest.mark.parametrize("row_block", [32768, 90])
def test_hard_negatives_match_brute_force(spark, monkeypatch, row_block):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", row_block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 20)
    rows = made_up_vectors()
    got = hard_negatives.mine_hard_negatives(table(spark, [*rows, *rows[:20]]), F.col("vec_id") % 7 == 0).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == expected_negatives(rows, 7)


def test_score_bounds_hold_and_skip_windows():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(8, 16)) * 60
    x = np.floor(np.repeat(centres, 64, axis=0) + rng.normal(size=(512, 16)) * 2).astype(np.int64)
    norms = np.sqrt((x.astype(float) ** 2).sum(axis=1))
    towards = centres / np.linalg.norm(centres, axis=1)[:, None]
    side = hard_negatives.Side.__new__(hard_negatives.Side)
    side.ids, side.norms, side.vectors = np.arange(512), norms, x
    side.angles = np.arccos(np.clip(x @ towards.T / norms[:, None], -1, 1))
    heads = np.arange(0, 512, 64)
    lower, upper = hard_negatives.score_bounds(side, side, heads)
    true = x @ x.T
    assert (np.minimum.reduceat(true, heads, axis=1) >= lower).all() and (np.maximum.reduceat(true, heads, axis=1) <= upper).all()
    best = np.sort(true, axis=1)[:, -6]
    assert (upper < best[:, None]).mean() > 0.5


def test_empty_tables_have_no_negatives_and_no_codes(spark):
    empty = table(spark, made_up_vectors()).limit(0)
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).collect() == []
    codes, books = vector_codes.encode_vectors(empty)
    assert codes.collect() == [] and books.size == 0


def expected_codes(rows, parts=8, width=16):
    ids, labels, x = usable(rows, 4096, labelled=False)
    x = x.reshape(len(x), parts, -1)
    books = x[:16].transpose(1, 0, 2).copy()

    def nearest(p):
        return ((x[:, p, None] - books[p]) ** 2).sum(axis=2).argmin(axis=1)

    for _ in range(6):
        for p in range(parts):
            codes = nearest(p)
            for e in set(codes.tolist()):
                members = x[codes == e, p]
                books[p, e] = [int(total) // len(members) for total in members.sum(axis=0)]
    codes = np.stack([nearest(p) for p in range(parts)], axis=1)
    error = ((x - books[np.arange(parts), codes]) ** 2).sum(axis=(1, 2))
    return {(i, k, bytes(c.tolist()).hex(), int(e)) for i, k, c, e in zip(ids, labels, codes, error, strict=True)}, books


@pytest.mark.parametrize("block_rows", [4096, 50])
def test_codes_match_plain_lloyd(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", block_rows)
    rows = made_up_vectors()
    codes, books = vector_codes.encode_vectors(table(spark, rows).repartition(3))
    expected, expected_books = expected_codes(rows)
    assert (books == expected_books).all()
    assert {tuple(r) for r in codes.collect()} == expected


def test_tree_walk_finds_the_nearest_entries_and_their_sums():
    rng = np.random.default_rng(7)
    for entries in (1, 3, 5, 16):
        tight = np.repeat(rng.integers(-4000, 4000, (6, 4)), 60, axis=0)
        points = tight + rng.integers(-30, 30, (360, 4)) * (np.arange(360) % 60 > 20)[:, None]
        book = points[rng.integers(0, 360, entries)]
        codes, sums, counts = vector_codes.nearest_entries(points, vector_codes.grow_tree(points, 16), book)
        assert (codes == ((points[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)).all()
        assert counts.tolist() == [int((codes == e).sum()) for e in range(entries)]
        assert (sums == [points[codes == e].sum(axis=0) for e in range(entries)]).all()


def test_repeated_and_few_vectors_get_codes(spark):
    rows = [(3, 1, [0.25] * 4), (3, 1, [0.25] * 4), (9, None, [-0.5] * 4)]
    codes, books = vector_codes.encode_vectors(table(spark, rows), parts=2)
    assert sorted((r.vec_id, r.error) for r in codes.collect()) == [(3, 0), (3, 0), (9, 0)]
    assert books.shape == (2, 3, 2)
