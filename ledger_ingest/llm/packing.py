"""Pack documents into training sequences of a fixed length, keeping their order.

The token stream is cut into windows at document ends, sentence ends or, at a higher
price, on a grid in between.  The cheapest cuts, counting padding and cut penalties,
come from dynamic programming: the best start of a window that ends at cut j is the
smallest cost(i) + i over the cuts i at most one sequence length back, a sliding
minimum kept in a monotone queue.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_ingest.llm.encoder import encoder, sentence_ends
from ledger_ingest.llm.words import slices

SEQUENCE_TOKENS = 1024
# Prices of a cut, in padding tokens.
SENTENCE_PENALTY = 2
INNER_PENALTY = 8
GRID = 32
# Tokens planned at a time; the last window of a plan moves on to the next.
PLAN_TOKENS = 1 << 18
_NO_ID = np.iinfo(np.int64).min
PIECES = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Indexes of the cheapest cuts through `places` (ascending, from 0, gaps at most `length`)."""
    at, price = places.tolist(), penalties.tolist()
    cost, back = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0, 0)])  # (cost + place, place, index), ascending in all three
    for j in range(1, len(at)):
        place = at[j]
        while queue[0][1] < place - length:
            queue.popleft()
        total, _, back[j] = queue[0]
        cost[j] = total + length - place + price[j]
        ahead = cost[j] + place
        while queue and queue[-1][0] >= ahead:
            queue.pop()
        queue.append((ahead, place, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


class _Stream:
    """Tokens not yet packed, and the parts of documents they belong to."""

    def __init__(self, length: int, ends: np.ndarray, dtype: np.dtype):
        self.length, self.sentence_end = length, ends
        self.ids = np.empty(0, dtype)
        self.parts = np.empty((0, 4), np.int64)  # doc_id, start in document, tokens here, tokens of document
        self.sequence = TaskContext.get().partitionId() << 33

    def add(self, ids: list[int], tokens: list[np.ndarray]) -> None:
        sizes = [len(t) for t in tokens]
        self.ids = np.concatenate([self.ids, *tokens])
        known = [_NO_ID if i is None else i for i in ids]
        self.parts = np.concatenate([self.parts, np.array([known, [0] * len(ids), sizes, sizes], np.int64).T])

    def pack(self, last: bool) -> pa.RecordBatch:
        total = len(self.ids)
        price = np.full(total + 1, -1, np.int64)
        price[::GRID] = INNER_PENALTY
        price[1:][self.sentence_end[self.ids]] = SENTENCE_PENALTY
        bounds = np.concatenate(([0], np.cumsum(self.parts[:, 2])))
        price[bounds] = 0
        places = np.flatnonzero(price >= 0)
        cuts = places[best_cuts(places, price[places], self.length)]
        if not last:
            cuts = cuts[:-1]
        done = cuts[-1]
        edges = np.unique(np.concatenate((cuts, bounds[bounds < done])))
        start, size = edges[:-1], np.diff(edges)
        part = np.searchsorted(bounds, start, side="right") - 1
        window = np.searchsorted(cuts, start, side="right") - 1
        data = self.ids[:done].astype("<u4")
        packed = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(data)])
        ids = self.parts[part, 0]
        columns = [
            pa.array(ids, mask=ids == _NO_ID), self.parts[part, 1] + start - bounds[part], size, packed,
            self.parts[part, 3], self.sequence + window, start - cuts[window],
        ]
        self.sequence += len(cuts) - 1
        first = np.searchsorted(bounds, done, side="right") - 1
        rest = self.parts[first:].copy()
        if len(rest):
            rest[0, 1] += done - bounds[first]
            rest[0, 2] -= done - bounds[first]
        self.parts, self.ids = rest, self.ids[done:]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in PIECES.split(", ")])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all tokens of docs into sequences of at most `length` tokens.

    docs has doc_id and text (null: empty); other columns are ignored.  A document's
    tokens are its ids by the tokenizer file, then end_id.  Returns one row per piece
    of a document: doc_id, start (its tokens before the piece), length, token_ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (tokens of the
    sequence before the piece).  Sequences keep the order of the rows in each input
    partition, and only the last one of a partition can be short for lack of text.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], encode.dtype)
        stream = _Stream(length, sentence_ends(tokenizer), encode.dtype)
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                stream.add(part["doc_id"].to_pylist(), [np.concatenate((ids, end)) for ids in encode.encode(part["text"])])
                if len(stream.ids) >= PLAN_TOKENS:
                    yield stream.pack(last=False)
        if len(stream.ids):
            yield stream.pack(last=True)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(packed, PIECES)
