"""Finds documents that contain benchmark items, allowing for edits.

An item may differ from the passage by an error budget of ``ERROR_SHARE`` of its
length. Cut into one piece more than the budget allows errors, an item has at least
one piece that the passage holds exactly. All pieces are looked up in one scan of a
text, and each hit is verified by the exact edit distance around it. Items too short
to tell an edit from another phrase must stand in the text exactly, as whole words.

Texts are compared in lower case, with every run of white space and ASCII
punctuation as one space. Distances count bytes of that form.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ERROR_SHARE = 0.06
EDITS_FROM = 32
BLOCK_CHARS = 20_000_000

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
LETTERS_AND_DIGITS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain(text: str | None) -> str:
    """The compared form of a text, one character per byte."""
    return b" ".join((text or "").lower().encode().translate(LETTERS_AND_DIGITS).split()).decode("latin-1")


def is_evidence(text: str | None) -> bool:
    """Whether an item has a letter or digit, or is long enough to be telling without."""
    return any(map(str.isalnum, text or "")) or len(plain(text)) >= EDITS_FROM


def within_word(text: str, place: int) -> bool:
    """Whether a place between two characters of a compared text lies inside a word."""
    left = text[max(0, place - 4) : place].encode("latin-1").decode(errors="ignore")[-1:]
    right = text[place : place + 4].encode("latin-1").decode(errors="ignore")[:1]
    if not left or not right or " " in (left, right):
        return False
    if unicodedata.category(right)[0] == "M":
        return True
    return all(unicodedata.category(c)[0] in "LMN" and not UNSPACED.match(c) for c in (left, right))


class Pattern:
    """One item with its error budget and the bit masks of its characters."""

    def __init__(self, item_id: int, text: str):
        self.item_id, self.text = item_id, text
        self.budget = int(len(text) * ERROR_SHARE) if len(text) >= EDITS_FROM else 0
        self.masks: dict[str, int] = {}
        for i, c in enumerate(text):
            self.masks[c] = self.masks.get(c, 0) | 1 << i

    def pieces(self) -> list[tuple[int, str]]:
        """The item in ``budget + 1`` pieces, each with the place where it ends."""
        n, count = len(self.text), self.budget + 1
        cuts = [i * n // count for i in range(count + 1)]
        return [(b, self.text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]

    def distance(self, passage: str) -> int:
        """The least edit distance of the item to any part of ``passage``, by bit-parallel columns."""
        if self.text in passage:
            return 0
        size = len(self.text)
        full, top = (1 << size) - 1, 1 << size - 1
        up, down, score = full, 0, size
        best = size
        for c in passage:
            same = self.masks.get(c, 0)
            vertical = same | down
            horizontal = (((same & up) + up) ^ up) | same
            more, less = down | (full & ~(horizontal | up)), up & horizontal
            if more & top:
                score += 1
            elif less & top:
                score -= 1
                best = min(best, score)
            more, less = more << 1 & full, less << 1 & full
            up, down = less | (full & ~(vertical | more)), more & vertical
        return best


@lru_cache(maxsize=2)
def piece_index(items: tuple[tuple[int, str], ...]) -> ahocorasick.Automaton:
    """All pieces of all items, each leading to its items and places."""
    index = ahocorasick.Automaton()
    for item_id, text in items:
        pattern = Pattern(item_id, text)
        for place, piece in pattern.pieces():
            index.add_word(piece, [*index.get(piece, []), (pattern, place)])
    if len(index):
        index.make_automaton()
    return index


def matches(text: str, index: ahocorasick.Automaton) -> dict[int, tuple[int, int]]:
    """The items a text holds: their least distance and their budget."""
    found: dict[int, tuple[int, int]] = {}
    tried: set[tuple[int, int]] = set()
    for end, owners in index.iter(text) if len(index) else ():
        for pattern, place in owners:
            start = end + 1 - place
            if not pattern.budget:
                if found.get(pattern.item_id, (1, 0))[0] and not within_word(text, start) and not within_word(text, end + 1):
                    found[pattern.item_id] = 0, 0
                continue
            # Passages that start within one budget of each other share a verification.
            step = pattern.budget + 1
            if found.get(pattern.item_id, (1, 0))[0] == 0 or (pattern.item_id, start // step) in tried:
                continue
            tried.add((pattern.item_id, start // step))
            low = start // step * step - pattern.budget
            distance = pattern.distance(text[max(0, low) : low + len(pattern.text) + 3 * step])
            if distance <= pattern.budget:
                found[pattern.item_id] = min(distance, found.get(pattern.item_id, (distance,))[0]), pattern.budget
    return found


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, distance, budget``: every benchmark item that a document contains.

    Items of under ``EDITS_FROM`` compared characters are found as exact whole words only.
    Of these, items without any letter or digit, null and empty ones included, match nothing. Items go to the tasks in blocks
    of about ``BLOCK_CHARS`` characters, so a benchmark of any size can be searched.
    A null or empty document contains nothing.
    """
    size = benchmark.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    found = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).where("item_id is not null").select("item_id", "text").distinct().collect()
        items = tuple(sorted((r.item_id, plain(r.text)) for r in rows if is_evidence(r.text)))
        found.append(docs.select("doc_id", "text").mapInArrow(_search(items), "doc_id long, item_id long, distance int, budget int"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _search(items: tuple[tuple[int, str], ...]):
    def searched(batches):
        index = piece_index(items)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows += [(doc_id, item, *found) for item, found in matches(plain(text.as_py()), index).items()]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "distance", "budget"])

    return searched


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    return docs.join(contaminated_documents(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, and how many edits it took."""
    return contaminated_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
