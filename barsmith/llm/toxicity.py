"""Toxicity scores from boosted trees over a few dense features of a text.

A lexicon of telling words and word beginnings is learned from labelled documents.
Features are how densely a text uses it, plainly or disguised by digits and
symbols, how close it stands to words that address the reader, and the rates of
capitals, exclamation and punctuation. Isotonic calibration turns the trees' margins into
probabilities. It learns from margins of documents that neither the lexicon nor the trees
behind them had seen: each third of the sample is judged by a model of the other two.

Training takes a bounded number of documents of each label. Each counts for as many
labelled documents as it stands for, so probabilities keep to the labels' real shares.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barsmith.llm.boosting import BoostedTrees, isotonic
from barsmith.llm.folds import held_out
from barsmith.llm.sampling import sample_of_each
from barsmith.llm.storage import staged

TOXIC_FROM = 0.3
SAMPLE_PER_LABEL = 6000
FOLDS = 3
LEXICON_TERMS = 400
CANDIDATE_TERMS = 4000
CLEAN_USE_COST = 5
STEM_LETTERS = range(3, 9)
REMEMBERED_WORDS = 500_000
NEARBY_WORDS = 3

#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine euch euer ihr tu te toi ton tes vous votre vos usted ustedes ti tus vosotros".split())
#: Digits and symbols that stand in for letters in disguised words.
DISGUISE = str.maketrans("013457@$!|", "oieastasil")
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
INNER_MARKS = re.compile(r"[*._\-]")


def terms_of(word: str) -> set[str]:
    """A word and its beginnings, marked with a caret."""
    return {word} | {"^" + word[:n] for n in STEM_LETTERS if len(word) >= n}


def bare(word: str) -> str:
    return word.strip(EDGES)


class WordKinds(dict):
    """The kind of every lower-cased word: 1 in the lexicon, 2 in it once undisguised, 4 second person, 8 mixed with symbols."""

    def __init__(self, lexicon: frozenset[str]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        plain = bare(word)
        kind = 4 if plain in SECOND_PERSON else 0
        if not terms_of(plain).isdisjoint(self.lexicon):
            kind |= 1
        elif plain and not plain.isalpha():
            clear = INNER_MARKS.sub("", word.translate(DISGUISE).strip(EDGES))
            mixed = any(c.isalpha() for c in plain)
            kind |= 8 * mixed | 2 * (mixed and not terms_of(clear).isdisjoint(self.lexicon))
        self[word] = kind
        return kind


def text_features(text: str, kinds: WordKinds) -> list[float]:
    """Dense features of one whole text; all zero for an empty one."""
    words = text.lower().split()
    found = [kinds[w] for w in words]
    by_kind = Counter(found)
    n = max(1, len(words))

    def having(bit: int) -> int:
        return sum(c for kind, c in by_kind.items() if kind & bit)

    hits, disguised = having(1), having(2)
    near = 0
    if hits or disguised:
        for at in (i for i, kind in enumerate(found) if kind & 3):
            near += any(k & 4 for k in found[max(0, at - NEARBY_WORDS) : at + NEARBY_WORDS + 1])
    data = text.encode()
    size = max(1, len(data))
    letters = size - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    shouts = len(data) - len(data.translate(None, b"!?"))
    marks = len(data) - len(data.translate(None, EDGES.encode()))
    return [hits / n, float(hits), disguised / n, float(disguised), near / n, having(4) / n, having(8) / n, letters / size, shouts / n, marks / size, float(np.log1p(len(words)))]


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """``doc_id, text, toxic, weight, fold`` of at most ``per_label`` documents of each label, chosen by hash.

    ``weight`` is how many labelled documents each chosen one stands for. Each label's texts are
    dealt evenly into ``FOLDS`` folds; copies of a text share one.
    """
    labels = labels.where("toxic in (0, 1)")
    chosen = sample_of_each(labels.select("doc_id", "toxic"), "toxic", per_label)
    weights = labels.groupBy("toxic").agg((F.count("*") / F.least(F.count("*"), F.lit(per_label))).alias("weight"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen.join(F.broadcast(weights), "toxic")), "doc_id").select("doc_id", "text", "toxic", "weight")
    place = F.row_number().over(Window.partitionBy("toxic").orderBy("key"))
    sample = staged(sample.withColumn("key", F.xxhash64("text")), "labelled-sample")
    folds = sample.select("toxic", "key").distinct().select("toxic", "key", (place % FOLDS).alias("fold"))
    return sample.join(F.broadcast(folds), ["toxic", "key"]).select("doc_id", "text", "toxic", "weight", "fold")


def learn_lexicon(sample: DataFrame) -> frozenset[str]:
    """Terms that mark toxic documents far beyond chance.

    Terms are taken by how many toxic documents they mark that lack three marks so
    far, each from another word, less ``CLEAN_USE_COST`` for each clean document they mark. The words of one often-copied document therefore add nothing once the common
    terms mark it.

    Whether a term's uses can be chance is judged by the sampled documents themselves.
    How often it marks clean documents is judged by those they stand for.
    """

    def term_counts(batches):
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts[toxic].update(set().union(*map(terms_of, set(map(bare, text.lower().split())) - {""})))
        terms = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)], ["term", "clean", "toxic"])

    unique = sample.dropDuplicates(["text"])
    sizes = {r.toxic: r for r in unique.groupBy("toxic").agg(F.count("*").alias("docs"), F.first("weight").alias("weight")).collect()}
    if len(sizes) < 2:
        return frozenset()
    base = sizes[1].docs / (sizes[0].docs + sizes[1].docs)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    clean_weight = sizes[0].weight / sizes[1].weight
    real_base = sizes[1].docs / (clean_weight * sizes[0].docs + sizes[1].docs)
    real_share = F.col("toxic") / (F.col("toxic") + clean_weight * F.col("clean"))
    terms = unique.select("text", "toxic").mapInArrow(term_counts, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    surprise = F.col("toxic") * F.log(share / base) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0)
    telling = terms.where("toxic > 1").where(real_share > (1 + real_base) / 2).where(surprise > float(np.log(1e7))).orderBy(F.desc(surprise), "term").limit(CANDIDATE_TERMS)
    clean_uses = {r.term: clean_weight * r.clean for r in telling.collect()}
    candidates = frozenset(clean_uses)

    def marks_of(batches):
        for batch in batches:
            for text in batch.column(0).to_pylist():
                marks = set().union(*map(terms_of, set(map(bare, text.lower().split())))) & candidates
                yield pa.RecordBatch.from_arrays([pa.array([sorted(marks)], pa.list_(pa.string()))], ["marks"])

    marked = [r.marks for r in unique.where("toxic = 1").select("text").mapInArrow(marks_of, "marks array<string>").collect()]
    holders: dict[str, set[int]] = {}
    for i, marks in enumerate(marked):
        for term in marks:
            holders.setdefault(term, set()).add(i)
    left, chosen = np.full(len(marked), 3), []
    while holders and len(chosen) < LEXICON_TERMS:
        open_docs = {term: sum(left[i] > 0 for i in found) for term, found in holders.items()}
        term = max(open_docs, key=lambda t: (open_docs[t] - CLEAN_USE_COST * clean_uses[t], len(t), t))
        if open_docs[term] < 2 + CLEAN_USE_COST * clean_uses[term]:
            break
        chosen.append(term)
        left[list(holders.pop(term))] -= 1
        letters = term.lstrip("^")
        holders = {t: found for t, found in holders.items() if open_docs[t] > 1 and not (letters.startswith(t.lstrip("^")) or t.lstrip("^").startswith(letters))}
    return frozenset(chosen)


class ToxicityModel:
    """The lexicon, the trees and the calibration curve."""

    def __init__(self, lexicon: frozenset[str], trees: BoostedTrees, curve: tuple[np.ndarray, np.ndarray]):
        self.lexicon, self.trees, self.curve = lexicon, trees, curve

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Calibrated probabilities; a small part of the raw ones keeps the order within a step."""
        margins = self.trees.margins(features)
        return 0.99 * np.interp(margins, *self.curve) + 0.01 / (1 + np.exp(-margins))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from a bounded sample of ``labels`` (``doc_id, toxic``); None unless each label has a text in every fold."""
    sample = labelled_sample(docs, labels)
    if sample.select("toxic", "fold").distinct().count() < 2 * FOLDS:
        return None

    def fitted(unseen: int | None = None) -> tuple[frozenset[str], BoostedTrees, list[np.ndarray]]:
        """The lexicon and trees of all folds but one; that one's margins, labels and weights."""
        lexicon = learn_lexicon(sample if unseen is None else sample.where(F.col("fold") != unseen))
        rows = features_of(sample, lexicon).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
        features, targets, weights = (np.array([r[name] for r in rows], float) for name in ("features", "toxic", "weight"))
        out = np.array([r.fold == unseen for r in rows])
        weights /= weights.mean()
        trees = BoostedTrees(features[~out], targets[~out], weights[~out])
        return lexicon, trees, [trees.margins(features[out]), targets[out], weights[out]]

    judged = [fitted(fold)[2] for fold in range(FOLDS)]
    lexicon, trees, _ = fitted()
    return ToxicityModel(lexicon, trees, isotonic(*map(np.concatenate, zip(*judged, strict=True))))


def features_of(sample: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    def measured(batches):
        kinds = WordKinds(lexicon)
        for batch in batches:
            values = [text_features(t, kinds) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array(values, pa.list_(pa.float64()))], ["doc_id", "toxic", "weight", "fold", "features"])

    return sample.mapInArrow(measured, "doc_id long, toxic int, weight double, fold int, features array<double>")


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score``: the probability that a whole text is toxic.

    Null and empty texts are scored like any other, on zero features. Without a model
    every score is zero.
    """

    def scored(batches):
        kinds = WordKinds(model.lexicon) if model else None
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            if model and batch.num_rows:
                scores = model.scores(np.array([text_features(t.as_py() or "", kinds) for t in batch.column(1)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of three quarters of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
