"""Operators over whole texts, each against a plain restatement of its rule.

All texts are made up for these tests, personal data and insults included.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash

from barsmith.llm import (
    decontamination,
    importance,
    language_id,
    mixing,
    personal_data,
    quality_rules,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rate string, domain string"
ODD_TEXTS = [None, "", " \n\t ", "12 ;;", "Ärger", "a" * 3000, "word " * 4000, "x\x00y\x1cz"]


def table(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else None, None, None, "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, words, n):
    return " ".join(rng.choices(words, k=n))


def labels_table(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


OPERATORS = {
    "languages": lambda s, d: language_id.identify_languages(d, language_id.train_language_model(d)),
    "tokens": lambda s, d: token_counts.token_budgets(d, token_counts.read_vocabulary()),
    "passages": lambda s, d: substring_dedup.remove_repeated_passages(d),
    "quality": lambda s, d: quality_rules.judge_quality(d),
    "personal": lambda s, d: personal_data.find_personal_data(d),
    "toxicity": lambda s, d: toxicity.score_toxicity(d, toxicity.train_toxicity_model(d, labels_table(s))),
    "mixing": lambda s, d: mixing.mixing_rates(d, mixing.domain_sample(d, mixing.F.col("lang"))),
    "near": lambda s, d: simhash.near_duplicate_groups(d),
    "importance": lambda s, d: importance.resample(d, np.array([1], np.int64)),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_odd_and_empty_tables_give_one_row_per_document(spark, name):
    docs = table(spark, ODD_TEXTS + ODD_TEXTS[4:6], ["de", None, "en", "en", "de", "en", "en", None, "de", "en"])
    assert sorted(r.doc_id for r in OPERATORS[name](spark, docs).collect()) == list(range(10))
    assert OPERATORS[name](spark, docs.limit(0)).collect() == []


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(40)]
    passage = prose(rng, words, 70)
    texts = [prose(rng, words, rng.randint(0, 120)) for _ in range(12)]
    texts += [texts[3] + "\n" + passage, passage + " end", texts[3], "w1 " * 130, "start " + "w1 " * 90, passage[5:], *ODD_TEXTS]
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    owner = {}
    for i, w in enumerate(split):
        for k in range(len(w) - 49):
            owner.setdefault(tuple(w[k : k + 50]), i)
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(table(spark, texts).repartition(5)).collect()}
    for i, w in enumerate(split):
        gone = {j for k in range(len(w) - 49) if owner[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(w), len(gone), kept)


def test_hot_groups_join_like_the_others(spark):
    rows = spark.createDataFrame([(0 if i % 2 else i, i) for i in range(5000)], "key long, at long")
    groups = rows.groupBy("key").agg(substring_dedup.F.min("at").alias("first"), substring_dedup.F.count("*").alias("n")).where("key <> 4")
    got = sorted(tuple(r) for r in substring_dedup.join_groups(rows, groups, ["key"], 5000).collect())
    assert got == sorted((0, i, 0) if i % 2 or not i else (i, i, i) for i in range(5000) if i != 4)


def test_the_sketch_grows_with_the_corpus_up_to_its_bound():
    assert [substring_dedup.sketch_bits(n) for n in (0, 10**9, 4 * 10**9, 3 * 10**10, 10**14)] == [26, 26, 27, 30, 30]


def test_fingerprint_groups_match_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(200)]
    texts = [None, "", "One", "one"]
    for _ in range(12):
        base = prose(rng, words, 300).split()
        for _ in range(5):
            base[rng.randrange(300)] = rng.choice(words)
            texts.append(" ".join(base))
    rows = simhash.near_duplicate_groups(table(spark, texts)).collect()
    prints = {r.doc_id: r.print & (1 << 64) - 1 for r in rows}
    group = {i: i for i in prints}
    for _ in prints:  # labels travel along links until nothing changes
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in rows} == group
    assert len(set(group.values())) < len(texts) / 2


def test_large_buckets_lose_no_link(spark):
    rng = random.Random(13)
    base = rng.getrandbits(63)
    prints = sorted({base ^ rng.getrandbits(14) << 20 for _ in range(900)})
    group = {p: p for p in prints}

    def components(links):
        for _ in prints:
            before = dict(group)
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
            if group == before:
                return set(group.items())

    rows = spark.createDataFrame([(p,) for p in prints], "print long")
    # With seven masks, buckets above 4 are dealt into blocks and those above 28 are masked again.
    found = [tuple(r) for r in simhash.close_links(rows, distance=2, bucket=4).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in found)
    got = components(found)
    group = {p: p for p in prints}
    assert got == components([(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2])
    assert 1 < len({c for _, c in got}) < 300


def test_covering_masks_hide_any_four_bits():
    masks, rng = [m & (1 << 64) - 1 for m in simhash.covering_masks(4)], random.Random(3)
    for _ in range(5000):
        difference = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not m & difference for m in masks)


def test_token_counts_equal_the_library_at_every_prefix():
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE))
    counter, rng = token_counts.PrefixCounter(token_counts.read_vocabulary()), random.Random(4)
    parts = ["a", "ing", "'ll", "'", "!", "12", "é", " ", "\n", "日本", "<|endoftext|>", "the", "😀", "\x1c"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
        expected = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == expected
        ends = counter.word_ends(text)
        assert (ends or [0])[-1] == expected[-1]
        assert counter.fitting(text, ends, 3) == max(i for i, n in enumerate(expected) if n <= 3)


def test_stored_prefix_counts_answer_every_budget(spark):
    docs = table(spark, [*ODD_TEXTS, "unspaced日本語" * 40])
    vocabulary = token_counts.read_vocabulary()
    stored = {r.doc_id: r.counts for r in token_counts.prefix_token_counts(docs, vocabulary).collect()}
    for r in token_counts.token_budgets(docs, vocabulary, 7).collect():
        counts = stored[r.doc_id]
        assert (r.n_tokens, r.over_limit) == (counts[-1], counts[-1] > 7)
        assert r.fitting_chars == max(i for i, n in enumerate(counts) if n <= 7)


def test_long_words_are_not_remembered():
    counter, rng = token_counts.PrefixCounter(token_counts.read_vocabulary()), random.Random(12)
    for _ in range(50):
        counter.word_ends("".join(rng.choices("天地玄黄宇宙洪荒", k=400)))
    assert not counter.word_totals and not counter.piece_totals


def test_quality_counts_and_votes(spark):
    rng = random.Random(5)
    words = "the cat sat on a warm mat while it rained over green hills and old towns near some rivers".split()
    good = [" ".join(f"{w}{rng.randrange(30)}a" for w in rng.choices(words, k=80)) for _ in range(40)]
    junk = [" ".join(w + "%%%" for w in g.split()) for g in good[:8]]
    rows = {r.doc_id: r for r in quality_rules.judge_quality(table(spark, [*good, *junk, "a b c\na b c\n\nx", "é # b"])).collect()}
    assert all(rows[i].kept for i in range(40)) and not any(rows[i].kept for i in range(40, 48))
    assert (rows[48].n_words, rows[48].n_dup_lines, rows[48].n_repeat_words, rows[48].base_failed) == (7, 1, 6, True)
    assert (rows[49].word_chars, rows[49].n_symbols) == (3, 1)


def test_personal_data_patterns_match_plain_regular_expressions():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}"}
    rng = random.Random(6)
    for _ in range(5000):
        text = "".join(rng.choices(["@", "a", "b.", "-", "22", "256", " ", "+", "a@b.c", "1.2.3.4", "é"], k=10))
        spans = personal_data.base_spans(text)
        assert [s[1:] for s in spans if s[0] == "email"] == [m.span() for m in re.finditer(patterns["email"], text)]
        assert [s[1:] for s in spans if s[0] == "ip"] == [m.span() for m in re.finditer(patterns["ip"], text) if all(int(p) < 256 for p in m[0].split("."))]
    assert personal_data.base_spans("4111 1111 1111 1111, 4111 1111 1111 1112") == [("card", 0, 19)]
    assert personal_data.base_spans("+49 (30) 555-1234 +1 22") == [("phone", 0, 17)]


def test_masking_keeps_columns_and_rows(spark):
    secret = hashlib.sha1(b"made up").hexdigest()
    docs = table(spark, ["mail a.b@c.org now", f'token = "{secret}"', "plain", None])
    masked = personal_data.mask_personal_data(docs)
    assert masked.schema == docs.schema
    assert {r.doc_id: r.text for r in masked.collect()} == {0: "mail [email] now", 1: 'token = "[secret]"', 2: "plain", 3: None}


def test_leaked_items_are_found_despite_edits(spark):
    rng = random.Random(7)
    letters = "abcdefghijklmnop"
    items = ["".join(rng.choices(letters + "  ", k=150)).strip() for _ in range(6)]
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, "short"), (None, items[0])], "item_id long, text string")
    edited = items[2][:30] + "x" + items[2][32:90] + items[2][92:]
    texts = ["before " + items[0].upper() + "!! after", edited, items[4][:60], None, "short", *items[1:2] * 2]
    got = {(r.doc_id, r.item_id): r.distance for r in decontamination.contaminated_documents(table(spark, texts), bench).collect()}
    assert set(got) == {(0, 0), (1, 2), (4, 91), (5, 1), (6, 1)}
    assert got[0, 0] == got[5, 1] == 0 < got[1, 2] <= 5


def test_edit_distances_match_a_plain_table():
    def least_distance(item, passage):
        row = [0] * (len(passage) + 1)
        for i, c in enumerate(item, 1):
            above, row = row, [i]
            for j, d in enumerate(passage, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (c != d)))
        return min(row)

    rng, found = random.Random(14), 0
    for _ in range(60):
        item = "".join(rng.choices("abcdef", k=rng.randint(32, 90)))
        edited = list(item)
        for _ in range(rng.randint(0, 7)):
            at = rng.randrange(len(edited))
            edited[at : at + 1] = rng.choice(["", "a", "bc", "f" + edited[at]])
        text = "".join([*rng.choices("abcdef", k=40), *edited, *rng.choices("abcdef", k=40)])
        budget, distance = int(len(item) * decontamination.ERROR_SHARE), least_distance(item, text)
        expected = {5: (distance, budget)} if distance <= budget else {}
        assert decontamination.matches(text, decontamination.piece_index(((5, item),))) == expected
        found += len(expected)
    assert 10 < found < 50


def test_short_items_are_found_as_exact_whole_words(spark):
    items = ["Who wrote Faust?", "ice", "天空为什么是蓝色的", "?!", "…", " ", "cafe"]
    texts = ["Quiz: “who wrote FAUST” (1808)", "who wrote Fausts", "twice iced, nice … ?!", "Dry ice.", "请问天空为什么是蓝色的呢", "who wrote a Faust", "cafe\u0301", "ice-cafe"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = sorted(tuple(r) for r in decontamination.contaminated_documents(table(spark, texts), bench).collect())
    assert got == [(0, 0, 0, 0), (3, 1, 0, 0), (4, 2, 0, 0), (7, 1, 0, 0), (7, 6, 0, 0)]


def test_models_learn_what_their_labels_mark(spark):
    rng = random.Random(8)
    by_lang = {"aa": ["lorin", "sela", "tamor", "vi"], "bb": ["grox", "zuk", "brak", "ock"]}
    langs = [rng.choice(["aa", "bb"]) for _ in range(240)]
    toxic = [i % 4 == 0 for i in range(240)]
    texts = [prose(rng, by_lang[lang], 40) + (" you snarfle" if bad else "") + prose(rng, by_lang[lang], 9) for lang, bad in zip(langs, toxic, strict=True)]
    docs = table(spark, texts, langs)
    train = docs.where("doc_id < 180")
    guesses = language_id.identify_languages(docs, language_id.train_language_model(train)).collect()
    assert np.mean([langs[r.doc_id] == r.lang_pred for r in guesses if r.doc_id >= 180]) > 0.95
    marked = [(i, None, int(bad)) for i, bad in enumerate(toxic) if i < 180]
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels_table(spark, marked))).collect()
    assert np.mean([toxic[r.doc_id] == (r.score >= toxicity.TOXIC_FROM) for r in scores if r.doc_id >= 180]) > 0.9


def test_toxicity_scores_keep_to_the_real_share_of_labels_above_the_sample_size(spark):
    rng = random.Random(11)
    size = 5 * toxicity.SAMPLE_PER_LABEL
    toxic = [i % 10 == 0 for i in range(size)]
    # Made-up texts: half of the toxic ones cannot be told from clean ones.
    texts = [prose(rng, ["lorin", "sela", "tamor"], 5) + (" you snarfle" if bad and rng.random() < 0.5 else "") for bad in toxic]
    docs = table(spark, texts)
    model = toxicity.train_toxicity_model(docs, labels_table(spark, [(i, None, int(bad)) for i, bad in enumerate(toxic)]))
    scores = [r.score for r in toxicity.score_toxicity(docs, model).collect()]
    assert abs(np.mean(scores) - 0.1) < 0.015


def test_mixing_meets_its_targets_and_draws_whole_copies(spark):
    rng = random.Random(9)
    texts = [prose(rng, ["red", "rot", "rouge"] if i % 4 else ["sea", "mer", "meer"], 60) for i in range(400)]
    docs = table(spark, texts, ["warm" if i % 4 else "cold" for i in range(400)])
    rates = mixing.mixing_rates(docs, mixing.domain_sample(docs, mixing.F.col("lang")), {"warm": 0.5, "cold": 0.5}).collect()
    total = sum(r.n_tokens for r in rates)
    assert abs(sum(r.n_tokens * r.rate * r.membership["cold"] for r in rates) / total - 0.5) < 1e-3
    drawn = mixing.draw_mixture(docs, spark.createDataFrame([(0, 2.0), (1, 0.0), (2, 1.0)], "doc_id long, rate double")).collect()
    assert sorted((r.doc_id, r.copy) for r in drawn) == [(0, 1), (0, 2), (2, 1)]


def test_memberships_and_gap_match_plain_sums(spark):
    rng = random.Random(15)
    langs = [rng.choice(["aa", "bb", "cc"]) for _ in range(60)]
    words = {"aa": ["red", "sea", "owl"], "bb": ["sea", "fir", "oak"], "cc": ["owl", "elm"]}
    texts = [prose(rng, words[lang], rng.randint(1, 40)) for lang in langs]
    docs = table(spark, texts, langs)
    rows = mixing.mixing_rates(docs, mixing.domain_sample(docs, mixing.F.col("lang")), {"aa": 1.0, "bb": 3.0}).collect()
    seen = {d: Counter(w for t, lang in zip(texts, langs, strict=True) if lang == d for w in t.split()) for d in words}
    for r in rows:
        text = texts[r.doc_id].split()
        logs = [sum(math.log((seen[d][w] + 1) / (seen[d].total() + mixing.WORD_BUCKETS)) for w in text) * 20 / max(20, len(text)) for d in words]
        odds = [math.exp(x - max(logs)) for x in logs]
        assert [r.membership[d] for d in words] == pytest.approx([x / sum(odds) for x in odds])
    total = sum(r.n_tokens for r in rows)
    before, after = ([sum(r.n_tokens * rate(r) * r.membership[d] for r in rows) / total for d in words] for rate in (lambda r: 1, lambda r: r.rate))
    targets = [(1 - before[2]) / 4, (1 - before[2]) * 3 / 4, before[2]]
    assert rows[0].gap == pytest.approx(max(abs(x - y) for x, y in zip(after, targets, strict=True)), abs=1e-9)
    assert rows[0].gap < 0.01 and min(r.rate for r in rows) >= 0


def test_targets_out_of_reach_show_as_a_gap(spark):
    docs = table(spark, ["red sea"] * 20, ["aa", "bb"] * 10)  # the texts can't tell the languages apart
    rates = mixing.mixing_rates(docs, mixing.domain_sample(docs, mixing.F.col("lang")), {"aa": 9.0, "bb": 1.0}).collect()
    assert all(r.gap == pytest.approx(0.4) for r in rates)


def test_importance_weights_and_draws_match_plain_counts(spark):
    rng = random.Random(16)
    texts = [prose(rng, ["good", "fine", "junk", "noise"], rng.randint(0, 30)) for _ in range(50)]
    target = set(range(0, 50, 3))
    grams = [[*t.split(), *zip(t.split(), t.split()[1:], strict=False)] for t in texts]
    raw, good = Counter(g for x in grams for g in x), Counter(g for i in target for g in grams[i])
    chance = lambda counts, g: (counts[g] + 1) / (counts.total() + importance.BUCKETS)
    expected = {}
    for i, x in enumerate(grams):
        noise = xxhash.xxh64_intdigest(b"gumbel", xxhash.xxh64_intdigest(struct.pack("<q", i), 42)) % (1 << 52)
        expected[i] = sum(math.log(chance(good, g) / chance(raw, g)) for g in x) - math.log(-math.log((noise + 0.5) / (1 << 52)))
    rows = importance.resample(table(spark, texts), np.array(sorted(target)), 0.3).collect()
    assert {r.doc_id: r.draw for r in rows} == pytest.approx(expected)
    assert {r.doc_id for r in rows if r.kept} == set(sorted(expected, key=expected.get)[-15:])


def test_resampling_keeps_the_exact_share(spark):
    rng = random.Random(10)
    texts = [prose(rng, ["good", "fine", "clear"] if i % 2 else ["bad", "junk", "noise"], 50) for i in range(100)]
    rows = importance.resample(table(spark, texts), np.arange(1, 60, 2), 0.5).collect()
    assert sum(r.kept for r in rows) == 50 and all(r.kept == (r.doc_id % 2 == 1) for r in rows)
