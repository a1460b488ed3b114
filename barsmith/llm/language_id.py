"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of ``WINDOW`` bytes. Filters of several widths slide over
each window's byte embeddings, the strongest response of each filter is kept, and a
softmax layer turns these into language probabilities. All windows of a text count,
so its length doesn't matter. The network is trained with numpy on the driver, from a
bounded sample of labelled texts, and is applied in the tasks.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.folds import held_out
from barsmith.llm.sampling import sample_of_each

WINDOW = 256
EMBEDDING = 8
WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 12
SAMPLE_PER_LANGUAGE = 400
SAMPLE_CHARS = 1500
PASSES = 6
BATCH = 64
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether any character is a letter; characters like a half sign are not."""
    return any(m[0].isalpha() for m in LETTER.finditer(text))


def windows_of(text: bytes) -> np.ndarray:
    """The text as rows of ``WINDOW`` bytes; zeros fill the last one."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


class ByteNetwork:
    """Byte embeddings, filters of widths ``WIDTHS``, max pooling and softmax."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        filters = len(WIDTHS) * FILTERS_PER_WIDTH
        span = max(WIDTHS)
        self.languages = languages
        self.reach = np.zeros((span * EMBEDDING, filters), np.float32)  # narrow filters see fewer bytes
        for i, width in enumerate(WIDTHS):
            self.reach[: width * EMBEDDING, i * FILTERS_PER_WIDTH : (i + 1) * FILTERS_PER_WIDTH] = 1
        self.weights = {
            "embedding": rng.normal(0, 0.5, (256, EMBEDDING)),
            "filters": rng.normal(0, 0.3, self.reach.shape) * self.reach,
            "filter_bias": np.zeros(filters),
            "output": rng.normal(0, 0.1, (filters, len(languages))),
            "output_bias": np.zeros(len(languages)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _neighbourhoods(self, windows: np.ndarray) -> np.ndarray:
        """For each position, the embeddings of the bytes that the widest filter sees there."""
        embedded = self.weights["embedding"][windows]
        places = windows.shape[1] - max(WIDTHS) + 1
        return np.concatenate([embedded[:, k : k + places] for k in range(max(WIDTHS))], axis=2)

    def _pooled(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        responses = seen @ self.weights["filters"]
        return responses, np.maximum(responses.max(axis=1) + self.weights["filter_bias"], 0)

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Log probabilities of every language for each window."""
        out = []
        for at in range(0, len(windows), BATCH):
            _, pooled = self._pooled(self._neighbourhoods(windows[at : at + BATCH]))
            out.append(log_softmax(pooled @ self.weights["output"] + self.weights["output_bias"]))
        return np.concatenate(out)

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 11) -> None:
        """Cross-entropy on balanced classes, by Adam."""
        rng = np.random.default_rng(seed)
        balance = len(labels) / np.maximum(np.bincount(labels, minlength=len(self.languages)), 1) / len(self.languages)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step = 0
        for _ in range(PASSES):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), BATCH):
                rows = order[at : at + BATCH]
                step += 1
                for name, slope in self._gradients(windows[rows], labels[rows], balance).items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    self.weights[name] -= (0.005 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)).astype(np.float32)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray, balance: np.ndarray) -> dict[str, np.ndarray]:
        seen = self._neighbourhoods(windows)
        responses, pooled = self._pooled(seen)
        guess = np.exp(log_softmax(pooled @ self.weights["output"] + self.weights["output_bias"]))
        guess[np.arange(len(labels)), labels] -= 1
        guess *= (balance[labels] / len(labels))[:, None]
        back = (guess @ self.weights["output"].T) * (pooled > 0)
        # Only the place of each filter's strongest response passes a gradient on.
        row, column = np.indices(back.shape)
        place = responses.argmax(axis=1)
        filters = np.einsum("bf,bfk->kf", back, seen[row, place]) * self.reach
        embedding = np.zeros((256, EMBEDDING))
        down = back[:, :, None] * self.weights["filters"].T[column]
        for k in range(max(WIDTHS)):
            np.add.at(embedding, windows[row, place + k], down[:, :, k * EMBEDDING : (k + 1) * EMBEDDING])
        return {"embedding": embedding, "filters": filters, "filter_bias": back.sum(0), "output": pooled.T @ guess, "output_bias": guess.sum(0)}


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def train_language_model(labelled: DataFrame) -> ByteNetwork | None:
    """A network trained on at most ``SAMPLE_PER_LANGUAGE`` excerpts a language; None without labels.

    ``labelled`` has ``doc_id, text, lang``. Excerpts start at a place chosen by hash, so
    they come from all parts of the texts.
    """
    hashed = F.xxhash64("doc_id")
    start = 1 + F.pmod(hashed, F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(1)))
    known = labelled.where("lang is not null and text is not null")
    excerpts = known.select("doc_id", "lang", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("part"))
    rows = sample_of_each(excerpts, "lang", SAMPLE_PER_LANGUAGE).select("lang", "part").collect()
    rows = sorted((r.lang, r.part) for r in rows if has_letter(r.part))
    if not rows:
        return None
    languages = sorted({lang for lang, _ in rows})
    cut = [windows_of(part.encode()) for _, part in rows]
    labels = np.repeat([languages.index(lang) for lang, _ in rows], list(map(len, cut)))
    network = ByteNetwork(languages)
    network.train(np.concatenate(cut), labels)
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score``: the likeliest language of every whole text and its probability.

    A null text, or one without letters, is ``und`` with score zero, as is every text
    when there was nothing to learn from.
    """

    def predicted(batches):
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                if network is None or not has_letter(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                chances = np.exp(log_softmax(network.scores(windows_of(text.encode())).mean(axis=0, keepdims=True)))[0]
                names.append(network.languages[int(chances.argmax())])
                scores.append(float(min(1.0, chances.max())))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    network = train_language_model(docs.where(~held_out()))
    return identify_languages(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
