"""Keeps or drops documents by quality rules that vote, weighted by how reliable they prove.

Each rule reads a few counts of a document and votes for good, votes for bad or
abstains. No labels are needed: expectation-maximisation over all documents'
votes estimates how each rule votes on good and on bad documents, and with that
the probability that a document is good. One weak rule alone cannot drop it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.label_model import good_probabilities
from barsmith.llm.storage import staged
from barsmith.llm.wordhash import SPACES, Runs, Words, mix, text_slices

SYMBOLS = b"#*$%&|<>"
FEWEST_WORDS = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_bare_words"]


def slice_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every text in a slice."""

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])

    words = Words(data, offsets)
    n = len(words)
    solid = np.diff(np.append(0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int64))[np.stack([words.starts, words.ends])], axis=0)[0] if n else np.zeros(0, np.int64)
    text = words.text_of_word()
    repeated = np.zeros(n + 1, dtype=np.int64)
    if n > 2:
        inside = np.flatnonzero(text[:-2] == text[2:])
        keys = Runs(words.hashes()).grams(3)[inside] + mix(text[inside].astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        np.add.at(repeated, inside[twice], 1)
        np.add.at(repeated, np.minimum(inside[twice] + 3, n), -1)
    covered = np.append(0, np.cumsum(np.cumsum(repeated)[:n] > 0))
    ascii_letter = ((data | 0x20) >= 97) & ((data | 0x20) <= 122)
    letters = ascii_letter | (data >= 0xC3)
    with_letters = np.append(0, np.cumsum(letters))
    bare = np.append(0, np.cumsum(with_letters[words.ends] == with_letters[words.starts]))
    line_counts = [_line_counts(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return {
        "n_words": words.per_text,
        "word_chars": np.diff(np.append(0, np.cumsum(solid))[words.first]),
        "n_symbols": per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
        "n_dup_lines": np.array([dup for dup, _ in line_counts], np.int64),
        "n_repeat_words": np.diff(covered[words.first]),
        "n_lines": np.array([lines for _, lines in line_counts], np.int64),
        "n_letters": per_text(letters),
        "n_capitals": per_text((data >= 65) & (data <= 90)),
        "n_bare_words": np.diff(bare[words.first]),
    }


def _line_counts(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and all lines with a word."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines)), len(lines)


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every whole text. A null text has none of anything."""

    def counted(batches):
        for batch in batches:
            for start, end, data, offsets in text_slices(batch):
                counts = slice_counts(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)], ["doc_id", *COUNTS]
                )

    return docs.select("doc_id", "text").mapInArrow(counted, ", ".join(f"{c} long" for c in ["doc_id", *COUNTS]))


def rule_votes() -> dict[str, Column]:
    """Every rule's vote: 1 for good, -1 for bad, 0 to abstain.

    A fault is a reason to vote for bad, but its absence says little, so most rules
    then abstain. Two rules vote for good, on prose-like and on varied text.
    """
    words, lines, letters = (F.greatest(c, F.lit(1)) for c in ("n_words", "n_lines", "n_letters"))
    symbols, bare, capitals = F.col("n_symbols") / words, F.col("n_bare_words") / words, F.col("n_capitals") / letters
    dup_lines, repeats = F.col("n_dup_lines") / lines, F.col("n_repeat_words") / words

    def bad_if(fault: Column) -> Column:
        return F.when(fault, -1).otherwise(0)

    return {
        "symbols": bad_if(symbols > 0.1),
        "word_length": bad_if(~(F.col("word_chars") / words).between(2, 12)),
        "repeated_lines": bad_if(dup_lines > 0.3),
        "repeated_words": bad_if(repeats > 0.25),
        "capitals": bad_if(capitals > 0.3),
        "bare_words": bad_if(bare > 0.15),
        "prose": F.when((symbols < 0.1) & (bare < 0.15) & (capitals < 0.3), 1).otherwise(0),
        "variety": F.when((dup_lines < 0.3) & (repeats < 0.25), 1).otherwise(0),
    }


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id``, the ``COUNTS``, ``base_failed``, ``quality`` (probability of good) and ``kept``.

    A document fails outright with under ``FEWEST_WORDS`` words, or when over half of
    its words lie in repeated three-word runs. Every other one is kept if its
    probability is at least ``least``. Null and empty texts fail outright.
    """
    rows = staged(text_counts(docs), "text-counts")
    votes = rule_votes()
    voted = rows.select("*", *[v.alias(f"vote_{name}") for name, v in votes.items()])
    columns = [f"vote_{name}" for name in votes]
    patterns = voted.groupBy(*columns).count().collect()  # at most three to the number of rules
    table = np.array([[r[c] for c in columns] for r in patterns], float).reshape(-1, len(columns))
    quality = good_probabilities(table, np.array([r["count"] for r in patterns], float))
    known = docs.sparkSession.createDataFrame(
        [(*map(int, v), float(q)) for v, q in zip(table, quality, strict=True)], ", ".join([*(f"{c} int" for c in columns), "quality double"])
    )
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = voted.join(F.broadcast(known), columns).withColumn("base_failed", failed)
    return judged.select("doc_id", *COUNTS, "base_failed", "quality", (~F.col("base_failed") & (F.col("quality") >= least)).alias("kept"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether it is kept."""
    judged = judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "quality")
