"""Vectorised word splitting and hashing of Arrow text columns, for use inside tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are polynomial in the bytes (or words), so the
hash of any run is a difference of two prefix sums; nothing loops per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 2 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES)] = True

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1B54A32D192ED03


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=8)
def _powers(base: int, size_bits: int) -> np.ndarray:
    out = np.full(1 << size_bits, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    bits = max(16, int(n).bit_length())
    return _powers(base, bits)[:n], _powers(pow(base, -1, 1 << 64), bits)[:n]


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of about ``limit`` bytes: (first row, end row, bytes, offsets).

    A longer text gets a slice of its own; it is never cut. Nulls count as empty.
    """
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "").cast(pa.large_binary())
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """The words of one slice: byte bounds, the first word of each text, and hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        n = len(data)
        solid = ~IS_SPACE[data]
        edge = np.zeros(n + 1, dtype=bool)
        edge[offsets] = True
        before = np.zeros(n, dtype=bool)
        before[1:] = solid[:-1]
        self.starts = np.flatnonzero(solid & (~before | edge[:n]))
        after = np.zeros(n, dtype=bool)
        after[:-1] = solid[1:]
        self.ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.data = data

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        up, down = powers(BYTE_BASE, len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[self.data] * up[:-1], out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * down[self.starts])


class Runs:
    """Hashes of any run of consecutive words, from prefix sums of word hashes."""

    def __init__(self, word_hashes: np.ndarray):
        up, self.down = powers(WORD_BASE, len(word_hashes) + 1)
        self.total = np.zeros(len(word_hashes) + 1, dtype=np.uint64)
        np.cumsum(word_hashes * up[:-1], out=self.total[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def grams(self, n: int) -> np.ndarray:
        """The hash of the ``n`` words from each start; runs may cross texts, so callers mask them."""
        starts = np.arange(max(0, len(self.total) - n))
        return self.hashes(starts, starts + n)
