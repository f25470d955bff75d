"""Whole-batch word hashing on the UTF-8 bytes of a text column.

A word is a run of bytes other than the six ASCII white-space characters.  Texts
are hashed straight from Arrow's buffers with numpy, so a task spends no Python
time per word.  Hashes are 64 bits wide and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Bytes of text hashed at a time: keeps the 8-byte working arrays small.
SLICE_BYTES = 1 << 20

_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_STEP = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_STEP, -1, 1 << 64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for texts of n bytes."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_STEP, _INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def text_bytes(text: str | Column) -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch holding at most `limit` bytes of text each (a longer text stands alone)."""
    offsets = text_offsets(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop
        start = stop


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Where each text of a binary array starts in its buffer, and where the last one ends."""
    kind = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


class Words:
    """The words of consecutive texts: hash, owning row, and byte range of each."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        offsets = text_offsets(texts)
        data = texts.buffers()[2]
        whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        self.data = whole[offsets[0] : offsets[-1]]
        first = offsets[:-1] - offsets[0]
        n = len(self.data)
        inside = ~_IS_SPACE[self.data]
        before = np.zeros(n + 1, bool)
        before[1:] = inside
        after = np.zeros(n + 1, bool)
        after[:n] = inside
        before[first] = False
        breaks = after.copy()
        breaks[first] = False
        self.start = np.flatnonzero(inside & ~before[:n])
        self.end = np.flatnonzero(inside & ~breaks[1:]) + 1
        self.row = np.searchsorted(first, self.start, side="right") - 1
        self.rows = len(texts)
        powers, inverses = _power_tables(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _EXACT)[self.data] * powers[:n], out=total[1:])
        length = (self.end - self.start).astype(np.uint64)
        self.hash = mix((total[self.end] - total[self.start]) * inverses[self.start] + length)

    def row_starts(self) -> np.ndarray:
        """Index of each row's first word, with the number of all words at the end."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n words inside one text, and the index of each run's first word."""
        size = len(self.hash) - n + 1
        if size <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        return _runs(self.hash, n, size), np.flatnonzero(self.row[:size] == self.row[n - 1 :])

    def shingle_sets(self, n: int) -> list[np.ndarray]:
        """Each text's distinct n-word shingles, sorted; a shorter text counts as one shingle."""
        hashes, _ = self.grams(n)
        starts = self.row_starts()
        sets = []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            if b - a >= n:
                sets.append(np.unique(hashes[a : b - n + 1]))
            elif b > a:
                sets.append(_runs(self.hash[a:b], int(b - a), 1))
            else:
                sets.append(np.empty(0, np.uint64))
        return sets


def _runs(hashes: np.ndarray, n: int, size: int) -> np.ndarray:
    total = hashes[:size].copy()
    for i in range(1, n):
        total *= np.uint64(_STEP)
        total += hashes[i : i + size]
    return mix(total + np.uint64(n))
