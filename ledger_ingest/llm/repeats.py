"""Remove passages that an earlier document already holds: shared anchors, equal runs, maximal repeats.

A passage is any run of `length` consecutive words.  Each run is represented by its
lowest-hashed short phrase (winnowing), so equal runs carry the same anchor and only
every few words hold one.  Only runs whose anchor another document shares can repeat there;
these are grouped by their hash, and every run belongs to the smallest doc_id that has
it.  The runs a document does not own form
the maximal repeats to cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_ingest.llm.tables import saved
from ledger_ingest.llm.words import Words, slices, text_bytes

PASSAGE_WORDS = 13
ANCHOR_WORDS = 7


class _Runs:
    """All runs of a slice of texts, with the anchor of each."""

    def __init__(self, texts: pa.Array, length: int, anchor: int):
        self.words = Words(texts)
        hashes, first = self.words.grams(length)
        self.first = first
        self.hash = hashes[first].view(np.int64)
        self.row = self.words.row[first]
        phrases, _ = self.words.grams(anchor)
        if len(first):
            self.anchor = np.lib.stride_tricks.sliding_window_view(phrases, length - anchor + 1).min(axis=1)[first].view(np.int64)
        else:
            self.anchor = self.hash

    def listed(self, values: np.ndarray, lists: pa.Array) -> np.ndarray:
        """For each run, whether its value is in its row's list."""
        inside = np.zeros(len(values), bool)
        starts = np.searchsorted(self.row, np.arange(self.words.rows + 1))
        for i in np.flatnonzero(np.diff(starts)):
            listed = lists[int(i)].values
            if listed is not None and len(listed):
                a, b = starts[i], starts[i + 1]
                inside[a:b] = np.isin(values[a:b], listed.to_numpy())
        return inside


def _distinct(rows: np.ndarray, values: np.ndarray, ids: np.ndarray, name: str) -> pa.RecordBatch:
    """One row per document and value."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return pa.RecordBatch.from_arrays([pa.array(ids[rows[new]]), pa.array(values[new])], ["doc_id", name])


def repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Word ranges to cut from each document, and what is left of it.

    docs has doc_id (not null, one text each) and text; other columns are ignored.  Words are taken unchanged.
    A word is cut when a run of `length` words over it also starts in a document with
    a smaller doc_id.  Returns only documents that lose words: doc_id, n_words,
    n_removed, spans (array of first word and word after the last) and text (the kept
    words joined by one space).
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes("text").alias("text"))

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                runs = _Runs(part["text"], length, anchor)
                yield _distinct(runs.row, runs.anchor, part["doc_id"].to_numpy(), "anchor")

    def sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                runs = _Runs(part["text"], length, anchor)
                near = ~runs.listed(runs.anchor, part["alone"])
                rows, first = np.unique(runs.row[near], return_index=True)
                shared = [pa.array(np.unique(anchors)) for anchors in np.split(runs.anchor[near], first[1:])] if len(rows) else []
                some = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([some["doc_id"], some["text"], pa.array([x.to_pylist() for x in shared], pa.list_(pa.int64()))], ["doc_id", "text", "shared"])

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                runs = _Runs(part["text"], length, anchor)
                near = runs.listed(runs.anchor, part["shared"])
                yield _distinct(runs.row[near], runs.hash[near], part["doc_id"].to_numpy(), "run")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                runs = _Runs(part["text"], length, anchor)
                near = runs.listed(runs.anchor, part["shared"])
                yield _cut_rows(part["doc_id"], runs, near & ~runs.listed(runs.hash, part["owned"]), length)

    anchors = texts.mapInArrow(anchored, "doc_id long, anchor long")
    alone = (
        anchors.groupBy("anchor").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).where("n = 1")
        .groupBy("doc_id").agg(F.collect_list("anchor").alias("alone"))
    )
    seeds = texts.join(alone, "doc_id", "left")
    seeded = saved(seeds.mapInArrow(sharing, "doc_id long, text binary, shared array<long>"), "seeded")
    runs = seeded.mapInArrow(extended, "doc_id long, run long")
    owned = runs.groupBy("run").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.collect_list("run").alias("owned"))
    return seeded.join(owned, "doc_id", "left").select("doc_id", "text", "shared", "owned").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, spans array<struct<start:long,stop:long>>, text string"
    )


def _cut_rows(ids: pa.Array, runs: _Runs, repeated: np.ndarray, length: int) -> pa.RecordBatch:
    words = runs.words
    steps = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(steps, runs.first[repeated], 1)
    np.add.at(steps, runs.first[repeated] + length, -1)
    gone = np.cumsum(steps[:-1]) > 0
    starts = words.row_starts()
    rows = []
    for i, doc_id in enumerate(ids.to_pylist()):
        a, b = int(starts[i]), int(starts[i + 1])
        mine = gone[a:b]
        if mine.any():
            edges = np.flatnonzero(np.diff(np.concatenate(([False], mine, [False])).astype(np.int8)))
            kept = np.flatnonzero(~mine) + a
            text = b" ".join([words.data[s:e].tobytes() for s, e in zip(words.start[kept].tolist(), words.end[kept].tolist(), strict=True)])
            spans = [{"start": int(s), "stop": int(e)} for s, e in zip(edges[::2], edges[1::2], strict=True)]
            rows.append((doc_id, b - a, int(mine.sum()), spans, text))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])), pa.binary()]
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
    columns[4] = columns[4].cast(pa.string())
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "spans", "text"])
