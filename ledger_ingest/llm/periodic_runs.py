"""Find stretches of text that repeat themselves, such as looping output, and cut them to one period.

The words of a text are sorted by what follows them, which gives its tree of shared
beginnings (intervals of the suffix array by their longest common prefix).  Climbing it
from the leaves, two places that meet at a node and follow different words share exactly
the node's length and can't be extended to either side: a maximal pair.  If they lie no
further apart than the shared length allows, they are a run whose period is their distance.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from ledger_ingest.llm.words import slices, text_bytes

SHORTEST_RUN = 24
PERIODS = 3
_RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())


def _doubled(ranks: np.ndarray, size: int) -> np.ndarray:
    """Ranks of all runs of 2 * size words, from those of size words; past the end comes first."""
    following = np.zeros(len(ranks), np.int64)
    following[:-size] = ranks[size:] + 1
    return np.unique(ranks * (len(ranks) + 1) + following, return_inverse=True)[1]


def repeating_texts(words: np.ndarray, owners: np.ndarray, shared: int) -> np.ndarray:
    """Which texts hold some `shared` words in a row, or nearly so many, twice.

    words numbers the words of all texts in a row, no two texts having a number in common.
    """
    size, ranks = 1, words
    while 2 * size <= shared and len(ranks) > size:
        size, ranks = 2 * size, _doubled(ranks, size)
    return np.unique(owners[np.bincount(ranks)[ranks] > 1]) if len(ranks) >= size else owners[:0]


class _Places:
    """Places in a text that begin alike, in order, and those among them that follow another word than the place before."""

    def __init__(self, place: int):
        self.all, self.blocks = [place], [place]

    def near(self, place: int, reach: int, left: list[int]) -> Iterator[int]:
        """Places at most `reach` away that follow another word.  Blocks that follow the same word are skipped."""
        at = bisect_right(self.all, place)
        while at < len(self.all) and self.all[at] <= place + reach:
            if left[self.all[at]] != left[place]:
                yield self.all[at]
                at += 1
            else:
                block = bisect_right(self.blocks, self.all[at])
                at = bisect_left(self.all, self.blocks[block]) if block < len(self.blocks) else len(self.all)
        at = bisect_left(self.all, place) - 1
        while at >= 0 and self.all[at] >= place - reach:
            if left[self.all[at]] != left[place]:
                yield self.all[at]
                at -= 1
            else:
                at = bisect_left(self.all, self.blocks[bisect_right(self.blocks, self.all[at]) - 1]) - 1

    def add(self, place: int, left: list[int]) -> None:
        at = bisect_left(self.all, place)
        if at == 0 or left[self.all[at - 1]] != left[place]:
            insort(self.blocks, place)
        if at < len(self.all):
            after = self.all[at]
            block = bisect_left(self.blocks, after)
            starts = block < len(self.blocks) and self.blocks[block] == after
            if starts and left[after] == left[place]:
                del self.blocks[block]
            elif not starts and left[after] != left[place]:
                self.blocks.insert(block, after)
        self.all.insert(at, place)


def find_runs(words: np.ndarray, shortest: int = SHORTEST_RUN, periods: int = PERIODS) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) of a text given as word numbers, by start and period.

    A run is a stretch of at least `shortest` words and `periods` periods (two or more)
    that no neighbouring word extends.
    """
    shared = -(-shortest * (periods - 1) // periods)
    levels = [np.unique(words, return_inverse=True)[1]]
    while (size := 1 << len(levels) - 1) < len(words) and levels[-1].max() < len(words) - 1:
        levels.append(_doubled(levels[-1], size))
    order = np.argsort(levels[-1])
    common = np.zeros(max(0, len(words) - 1), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        one, other = order[:-1] + common, order[1:] + common
        ranks = np.concatenate((levels[level], [-1, -2]))
        inside = np.maximum(one, other) < len(words)
        common += (inside & (ranks[np.minimum(one, len(words))] == ranks[np.minimum(other, len(words) + 1)])) << level
    left = [-1, *words[:-1].tolist()]
    found: dict[tuple[int, int], int] = {}

    def meet(one: _Places, other: _Places, length: int) -> _Places:
        small, large = sorted((one, other), key=lambda places: len(places.all))
        for place in small.all:
            for partner in large.near(place, length // (periods - 1), left):
                period = abs(place - partner)
                if length + period >= shortest:
                    run = min(place, partner), length + period
                    found[run] = min(found.get(run, period), period)
        for place in small.all:
            large.add(place, left)
        return large

    deep = common >= shared
    edges = np.flatnonzero(np.diff(np.concatenate(([False], deep, [False]))))
    for first, last in edges.reshape(-1, 2).tolist():
        waiting: list[tuple[int, _Places]] = []
        for place, length in zip(order[first : last + 1].tolist(), [*common[first:last].tolist(), 0], strict=True):
            places = _Places(place)
            while waiting and waiting[-1][0] >= length:
                depth, earlier = waiting.pop()
                places = meet(earlier, places, depth)
            waiting.append((length, places))
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST_RUN, periods: int = PERIODS) -> DataFrame:
    """Find the periodic runs of every text and cut each to its first period.

    docs has doc_id and text; other columns are ignored.  Words are separated by ASCII
    white space.  Returns a row per input row: doc_id, n_words, runs (array of start,
    length and period in words, by start and period) and text, the words that are left
    with a blank between each two.  Null and empty texts have no words, no runs and an
    empty text; repeated rows each give a row.  Nothing is shuffled.
    """
    shared = -(-shortest * (periods - 1) // periods)

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                texts = [text.split() for text in part["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, texts)])
                numbers, base = np.empty(ends[-1], np.int64), 0
                for (start, end), words in zip(pairwise(ends.tolist()), texts, strict=True):
                    known = {word: i for i, word in enumerate(dict.fromkeys(words), base)}
                    numbers[start:end] = [known[word] for word in words]
                    base += len(known)
                runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                for row in repeating_texts(numbers, np.repeat(np.arange(len(texts)), np.diff(ends)), shared).tolist():
                    runs[row] = find_runs(numbers[ends[row] : ends[row + 1]], shortest, periods)
                    dropped = np.zeros(len(texts[row]), bool)
                    for start, length, period in runs[row]:
                        dropped[start + period : start + length] = True
                    texts[row] = [texts[row][i] for i in np.flatnonzero(~dropped).tolist()]
                found = pa.array([[dict(zip(_RUN.names, run, strict=True)) for run in one] for one in runs], _RUNS)
                left = pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(ends)), found, left], schema.names)

    schema = StructType([docs.schema["doc_id"]]).add("n_words", LongType()).add("runs", ArrayType(_RUN)).add("text", StringType())
    return docs.select(F.col("doc_id"), text_bytes("text").alias("text")).mapInArrow(collapsed, schema)


_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in _RUN.names]))
