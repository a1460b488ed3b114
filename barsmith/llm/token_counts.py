"""Exact token counts at every prefix of a text, for tokenizers that merge byte pairs within words.

Byte-pair encoding of a prefix is fixed by its last token and the encoding of what
comes before it, so one left-to-right pass over a word gives the token count of
each of its prefixes. A text's counts are its words' counts on top of the running
total. They answer how many tokens a cut text has, and how much text fits a budget,
without encoding anything again. ``prefix_token_counts`` stores the count of every
prefix. ``token_budgets`` keeps those at the ends of words, and looks inside only the one word
that crosses the budget.

The tokenizer file must describe byte-level pair merging with an end-of-word mark,
NFC and lower-case normalisation, as a ``tokenizers`` JSON file. Prefixes are
measured in characters of the normalised text. Texts that are already NFC keep their
length, except for the rare letter whose lower case is two characters.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

TOKEN_LIMIT = 2048
VOCABULARY_FILE = "word_bpe_49k.json"
#: Words kept with their counts in each Python worker before the memory starts afresh.
REMEMBERED_WORDS = 600_000
#: Longer words, such as whole sentences of scripts without spaces, are counted each time, which bounds that memory.
REMEMBERED_LENGTH = 48
#: Words that begin with the same so many symbols share that part of their tables.
HEAD_SYMBOLS = 5

#: Unicode white space, as a regular expression's class: it separates words and never joins a neighbour under NFC.
WHITE_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CONTROL_SEPARATORS = re.compile("[\x1c-\x1f]")
NEVER = 1 << 60


def byte_symbols() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PrefixCounter:
    """Counts tokens at every prefix with one tokenizer, remembering the words it has met."""

    def __init__(self, vocabulary: str):
        tokenizer = json.loads(vocabulary)
        self.end = tokenizer["model"]["end_of_word_suffix"]
        self.symbols = byte_symbols()
        split = tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(split.replace(r"\s", WHITE_SPACE))
        self.words = regex.compile(f"[^{WHITE_SPACE}]+")
        special = [t["content"] for t in tokenizer["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self._load_merges([tuple(m) for m in tokenizer["model"]["merges"]])
        self.piece_totals: dict[str, int] = {}
        self.heads: dict[str, tuple[list[str], list[int]]] = {}
        self.word_totals = WordTotals(self)
        self.separates: dict[tuple[str, str], bool] = {}

    def _load_merges(self, merges: list[tuple[str, str]]) -> None:
        """For each token, the symbols at its edges over time, each with the rank of the merge that absorbs it."""
        self.rank = {pair: i for i, pair in enumerate(merges)}
        alphabet = list(self.symbols.values())
        self.left = {s: [(s, NEVER)] for a in alphabet for s in (a, a + self.end)}
        self.right = dict(self.left)
        for rank, (a, b) in enumerate(merges):
            if a in self.left and b in self.left and not self._merge_across(a, b, rank):
                token = a + b
                self.left[token] = [(token, NEVER), (a, rank), *self.left[a][1:]]
                self.right[token] = [(token, NEVER), (b, rank), *self.right[b][1:]]
        # The lengths of tokens of three symbols or more, by their last three.
        self.long_tokens: dict[str, set[int]] = {}
        for token in self.left:
            size = len(token.removesuffix(self.end))
            if size >= 3:
                self.long_tokens.setdefault(token[size - 3 :], set()).add(size)
        self.lengths: dict[str, list[int]] = {}

    def _token_lengths(self, tail: str, closing: str) -> list[int]:
        """The lengths, longest first, of all tokens that can end in ``tail``, up to three symbols."""
        if len(self.lengths) > REMEMBERED_WORDS:
            self.lengths.clear()
        short = {n for n in range(1, min(3, len(tail) + 1)) if tail[-n:] + closing in self.left}
        found = self.lengths[tail + closing] = sorted(short | self.long_tokens.get(tail + closing, set()), reverse=True)
        return found

    def _merge_across(self, a: str, b: str, before: int = NEVER) -> bool:
        """Whether encoding ``a + b`` merges symbols over their border earlier than rank ``before``."""
        for x, x_gone in self.right[a]:
            for y, y_gone in self.left[b]:
                rank = self.rank.get((x, y), NEVER)
                if rank < before and rank < x_gone and rank <= y_gone:
                    return True
        return False

    def _token_before(self, line: str, end: int, last: list[str], closing: str = "") -> tuple[int, str]:
        """The start and text of the token that ends the encoding of ``line[:end] + closing``.

        Exactly one token fits: it doesn't merge with the last token before it.
        """
        separates = self.separates
        tail = line[max(0, end - 3) : end]
        for length in self.lengths.get(tail + closing) or self._token_lengths(tail, closing):
            start = end - length
            if start >= 0:
                token = line[start:end] + closing
                if token in self.left:
                    pair = last[start], token
                    apart = not start or separates.get(pair)
                    if apart is None:
                        if len(separates) > REMEMBERED_WORDS:
                            separates.clear()
                        apart = separates[pair] = not self._merge_across(*pair)
                    if apart:
                        return start, token
        raise ValueError(f"no token ends {line[:end]!r}")

    def _table(self, line: str) -> tuple[list[str], list[int]]:
        """For every prefix of a word that goes on: the last token, and the number of tokens."""
        head = line[:HEAD_SYMBOLS]
        known = self.heads.get(head) if len(line) > HEAD_SYMBOLS else None
        last, total = (known[0].copy(), known[1].copy()) if known else ([""], [0])
        for end in range(len(last), len(line)):
            start, token = self._token_before(line, end, last)
            last.append(token)
            total.append(total[start] + 1)
        if known is None and len(line) > HEAD_SYMBOLS:
            if len(self.heads) > REMEMBERED_WORDS // 10:
                self.heads.clear()
            self.heads[head] = last[: HEAD_SYMBOLS + 1], total[: HEAD_SYMBOLS + 1]
        return last, total

    def piece_total(self, piece: str) -> int:
        """Tokens of a piece that holds letters, one digit or punctuation only."""
        found = self.piece_totals.get(piece)
        if found is None:
            if len(self.piece_totals) > REMEMBERED_WORDS:
                self.piece_totals.clear()
            line = piece if piece.isascii() and piece.isalpha() else "".join(map(self.symbols.__getitem__, piece.encode()))
            last, total = self._table(line)
            found = total[self._token_before(line, len(line), last, self.end)[0]] + 1
            if len(piece) <= REMEMBERED_LENGTH:
                self.piece_totals[piece] = found
        return found

    def piece_counts(self, piece: str) -> np.ndarray:
        """Tokens of each non-empty prefix of a piece."""
        line = "".join(map(self.symbols.__getitem__, piece.encode()))
        last, total = self._table(line)
        ends = np.cumsum([len(c.encode()) for c in piece]).tolist()
        return np.array([total[self._token_before(line, end, last, self.end)[0]] + 1 for end in ends], np.int32)

    def _count(self, text: str) -> int:
        return sum(map(self.piece_total, self.pieces.findall(text)))

    def word_counts(self, word: str) -> np.ndarray:
        """Tokens of each non-empty prefix of a run without white space."""
        parts, base, at = [], 0, 0
        for mark in [*self.special.finditer(word), None]:
            plain = normalised(word[at : mark.start() if mark else None])
            before = base
            for piece in self.pieces.findall(plain):
                if piece[0] == "'" and len(piece) > 1 and piece[1].isalpha():  # cut short, a contraction falls apart
                    counts = np.array([self._count(piece[:i]) for i in range(1, len(piece))] + [self.piece_total(piece)], np.int32)
                else:
                    counts = self.piece_counts(piece)
                parts.append(counts + base)
                base += int(counts[-1])
            if mark:  # a special token counts as ordinary text until it is complete
                name = mark[0]
                parts.append(np.array([before + self._count(plain + name[:i]) for i in range(1, len(name))] + [base + 1], np.int32))
                base, at = base + 1, mark.end()
        return np.concatenate(parts)

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of every prefix of the normalised text, from the empty one to the whole."""
        parts, total, at = [np.zeros(1, np.int32)], 0, 0
        for word in self.words.finditer(text):
            counts = self.word_counts(word[0])
            parts += [np.full(word.start() - at, total, np.int32), counts + total]
            total, at = total + int(counts[-1]), word.end()
        return np.concatenate([*parts, np.full(len(text) - at, total, np.int32)])

    def word_total(self, word: str) -> int:
        """Tokens of a run without white space."""
        if word.isascii() and word.isalpha():
            return self.piece_total(word.lower())
        parts = self.special.split(word)
        return sum(self._count(normalised(part)) for part in parts) + len(parts) - 1

    def word_ends(self, text: str) -> list[int]:
        """Tokens of the prefixes that end with each word of a text: the last one counts the whole text."""
        # str.split also splits at four control characters that the tokenizer reads as text.
        words = self.words.findall(text) if CONTROL_SEPARATORS.search(text) else text.split()
        return list(accumulate(map(self.word_totals.__getitem__, words)))

    def fitting(self, text: str, ends: list[int], budget: int) -> int:
        """Characters of the longest prefix of the normalised text with at most ``budget`` tokens, by its ``word_ends``."""
        whole = bisect_right(ends, budget)
        if whole == len(ends):
            return len(normalised(text))
        word = next(islice(self.words.finditer(text), whole, None))
        before = ends[whole - 1] if whole else 0
        inside = np.flatnonzero(self.word_counts(word[0]) <= budget - before)
        return len(normalised(text[: word.start()])) + (int(inside[-1]) + 1 if len(inside) else 0)


class WordTotals(dict):
    """Total tokens by word, counted as words come up."""

    def __init__(self, counter: PrefixCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        total = self.counter.word_total(word)
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = total
        return total


def normalised(text: str) -> str:
    """NFC and lower case, letter by letter: a capital sigma never becomes a final one."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@lru_cache(maxsize=2)
def prefix_counter(vocabulary: str) -> PrefixCounter:
    """One counter per vocabulary and Python worker, so tasks share the words already met."""
    return PrefixCounter(vocabulary)


def prefix_token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, counts``: the token count of every prefix of every text, empty prefix first.

    Element ``i + 1`` of ``counts`` answers how many tokens the first ``i`` characters
    have. A null text counts as empty. ``vocabulary`` is the tokenizer's JSON text.
    """

    def counted(batches):
        count = prefix_counter(vocabulary).prefix_counts
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array([doc_id.as_py()], pa.int64()), pa.array([count(text.as_py() or "")], pa.list_(pa.int32()))], ["doc_id", "counts"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, counts array<int>")


def token_budgets(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Every document's size against a token budget: ``doc_id, n_bytes, n_tokens, over_limit, fitting_chars``.

    ``fitting_chars`` is the length of the longest prefix with at most ``limit`` tokens.
    No begin, end or padding tokens are counted, but special tokens spelled out in a
    text are. A null text counts as empty.
    """

    def measured(batches):
        counter = prefix_counter(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.to_pydict().values(), strict=True):
                text = text or ""
                ends = counter.word_ends(text)
                tokens = ends[-1] if ends else 0
                rows.append((doc_id, len(text.encode()), tokens, tokens > limit, counter.fitting(text, ends, limit)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64())
            names = ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(
        measured, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    )


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """The text of a tokenizer file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds 2,048 of them."""
    return token_budgets(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary())
