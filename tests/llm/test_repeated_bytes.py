"""Removal of repeated byte strings against a plain restatement of its rule. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from barsmith.llm import repeated_bytes


def removed_by_brute_force(texts, length):
    """Per text: bytes, removed bytes, removed runs and what is kept."""
    times: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            times[t[i : i + length]] = times.get(t[i : i + length], 0) + 1
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if times[t[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out.append((len(t), int(gone.sum()), runs, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return out


def made_up_texts(seed=1):
    """Texts that share passages in changing surroundings, periodic texts, zero bytes and texts just long enough."""
    rng = random.Random(seed)

    def noise(n):
        return "".join(rng.choices("ab \x00cdé", k=n))

    shared = [noise(n) for n in (60, 150, 250, 400)]
    texts = []
    for _ in range(50):
        parts = [rng.choice([*shared, noise(rng.randint(0, 90))]) if rng.random() < 0.5 else noise(rng.randint(0, 120)) for _ in range(rng.randint(0, 6))]
        texts.append("".join(parts))
    return [*texts, "a" * 1000, "ab" * 500, "abc" * 300 + "x", "", None, "x" * 199, "y" * 200, "y" * 200, "z" * 200]


@pytest.mark.parametrize("setting", [{}, {"CROWD": 2}, {"CHUNK_BYTES": 300, "SLICE_BYTES": 100}, {"BATCH_PIECES": 3, "BATCH_MEMBERS": 5}])
def test_removed_bytes_match_brute_force(spark, monkeypatch, setting):
    for name, value in setting.items():
        monkeypatch.setattr(repeated_bytes, name, value)
    texts = made_up_texts()
    rows = [(i, t, "clash", 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, first int, low int").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    expected = removed_by_brute_force([(t or "").encode() for t in texts], 200)
    assert got == dict(enumerate(expected))
    assert sum(0 < e[1] < e[0] for e in expected) > 10


def test_rows_without_or_with_repeated_ids(spark):
    rng = random.Random(2)
    text, other = ("".join(rng.choices("abcdefgh", k=300)) for _ in range(2))
    docs = spark.createDataFrame([(None, other), (1, other), (2, text), (2, text), (3, text[:250])], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in repeated_bytes.remove_repeated_bytes(docs).collect())
    assert got == [(0, 300, 0), (1, 300, 0), (2, 300, 300), (2, 300, 300), (3, 250, 250)]
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0)).collect() == []


def test_prefix_intervals_cover_every_group():
    rng = random.Random(3)
    for _ in range(50):
        words = sorted("".join(rng.choices("ab", k=6)) for _ in range(12))
        common = np.array([next((k for k in range(6) if a[k] != b[k]), 6) for a, b in zip(words, words[1:], strict=False)])
        expected = set()
        for i in range(12):
            for j in range(i + 1, 12):
                shared = min(common[i:j])
                if shared >= 2 and (i == 0 or common[i - 1] < shared) and (j == 11 or common[j] < shared):
                    expected.add((i, j, int(shared)))
        assert {tuple(r) for r in repeated_bytes.prefix_intervals(common, 2).tolist()} == expected
