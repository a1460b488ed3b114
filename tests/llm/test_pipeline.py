"""The corpus pipeline's stages, and odd rows in the operators behind them. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barsmith.llm import mixing, personal_data
from barsmith.llm.sampling import sample_of_each

WORDS = {"aa": ["lorin", "sela", "tamor", "vi"], "bb": ["grox", "zuk", "brak", "ock"]}
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, _spans string, copies int"
LEAKED = "which of the seven towers was finished first by the river people of the north"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t or ""), "x", "y", 1) for i, t, lang in rows], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Sixty ordinary documents, one of them twice as a row, and one row for each stage to act on."""
    rng = random.Random(1)
    rows = []
    for i in range(60):
        lang = "aa" if i % 3 else "bb"
        words = [w + str(rng.randrange(50)) for w in rng.choices(WORDS[lang], k=60)]
        rows.append((i, " ".join(words), lang if i % 10 else None))
    rows += [rows[7], (70, rows[5][1], "aa"), (71, None, "aa"), (72, "12 !", None), (73, f"{rows[8][1][:40]} {LEAKED}", "aa"), (74, "mail a.b@c.org now", "aa")]
    out = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, rows).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(1, LEAKED)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_each_stage_acts_on_its_rows_only(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = [{71, 72}, {70}, {73}, set()]
    for (name, stage), missing in zip(corpus_pipeline.STAGES[:4], gone, strict=True):
        before = Counter(r.doc_id for r in docs.collect())
        docs = corpus_pipeline.staged(stage(spark, docs, folder), name)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        assert Counter(r.doc_id for r in docs.collect()) == Counter({i: n for i, n in before.items() if i not in missing}), name
    rows = {r.doc_id: r for r in docs.collect()}
    assert (rows[74].text, rows[74].n_chars) == ("mail [email] now", 16)
    assert {i: rows[i].lang for i in (0, 10, 20, 30)} == {0: "bb", 10: "aa", 20: "aa", 30: "bb"}
    drawn = corpus_pipeline.STAGES[4][1](spark, docs, folder).collect()
    times = Counter(r.doc_id for r in drawn)
    rates = {r.doc_id: r.rate for r in drawn}
    assert times[7] == 2 * len({r.copy for r in drawn if r.doc_id == 7})
    assert all(abs(times[i] - rates[i]) < 1 for i in times if i != 7)


def test_stages_take_an_empty_table(spark, folder):
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).collect() == []


def test_repeated_rows_are_masked_and_counted_once_each(spark):
    docs = documents(spark, [(1, "write to a.b@c.org", "aa"), (1, "write to a.b@c.org", "aa"), (2, "red sea", "bb"), (None, "x@y.org", None)])
    masked = personal_data.mask_personal_data(docs).collect()
    assert sorted(r.text for r in masked) == ["[email]", "red sea", "write to [email]", "write to [email]"]
    for labelled in (docs.limit(0), docs):
        rates = mixing.mixing_rates(docs, mixing.domain_sample(labelled, F.col("lang"))).where("doc_id is not null").collect()
        assert sorted((r.doc_id, r.n_tokens) for r in rates) == [(1, 3), (2, 2)]


def test_samples_hold_the_smallest_hashes_of_each_label(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 == 0, "rare").when(F.col("id") % 7 > 0, "often").alias("label"))
    got = {(r.label, r.doc_id) for r in sample_of_each(rows, "label", 120).collect()}
    hashed = [(r.label, r.draw, r.doc_id) for r in rows.withColumn("draw", F.xxhash64("doc_id")).collect()]
    expected = {(label, i) for label in ("rare", "often") for _, _, i in sorted(x for x in hashed if x[0] == label)[:120]}
    assert got == expected and len(got) == 220


def test_candidates_skip_what_overlaps_fixed_spans():
    rng = random.Random(2)
    parts = ["a@b.org ", "555-123-4567 ", "+1 555 123 4567 ", "123-45-6789", "4111 1111 1111 1111 ", "Mr John Smith ", "x", " "]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=8))
        taken = personal_data.base_spans(text)
        free = {(kind, start, end) for kind, start, end, _ in personal_data.candidates(text, [])}
        expected = {s for s in free if not any(a < s[2] and s[1] < b for _, a, b in taken)}
        assert {s[:3] for s in personal_data.candidates(text, taken)} == expected
