"""Token ids as flat binary files for training jobs that memory-map them.

A data set is a folder with, per part: `<part>.tokens`, the ids of all its documents in
a row as unsigned 16- or 32-bit little-endian integers (32 bits only where the
vocabulary needs them); `<part>.offsets`, 64-bit integers, the first token of every
document and the end; and `<part>.docs`, the 64-bit document ids.  Parts and documents
ascend by document id.  The manifest gives each part's base: the tokens before it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledger_ingest.llm.encoder import encoder
from ledger_ingest.llm.tables import mounted_folder, saved
from ledger_ingest.llm.words import slices


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode every text and write the files; returns the manifest, one row per part.

    docs has doc_id and text (null: empty); every document's ids end with end_id.
    Rows without a doc_id come first, with id -1.  folder must be one that all
    machines mount.  Manifest columns: part, path (without suffix), width (bytes per
    id), n_docs, n_tokens, base.  A repeated task writes files under another name, and
    the manifest lists those of the attempt that counted.
    """
    target = mounted_folder(folder)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], encode.dtype)
        part = TaskContext.get().partitionId()
        path = os.path.join(target, f"part-{part:05d}-{uuid.uuid4().hex[:8]}")
        docs_done, total = 0, 0
        os.makedirs(target, exist_ok=True)
        with open(f"{path}.tokens", "wb") as tokens, open(f"{path}.offsets", "wb") as offsets, open(f"{path}.docs", "wb") as names:
            np.zeros(1, "<i8").tofile(offsets)
            for batch in batches:
                for a, b in slices(batch["text"]):
                    rows = batch.slice(a, b - a)
                    ids = [np.concatenate((one, end)) for one in encode.encode(rows["text"])]
                    np.concatenate(ids).tofile(tokens)
                    ends = total + np.cumsum([len(one) for one in ids])
                    ends.astype("<i8").tofile(offsets)
                    rows["doc_id"].to_numpy().astype("<i8").tofile(names)
                    docs_done, total = docs_done + len(ids), int(ends[-1])
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "path": path, "width": encode.dtype.itemsize, "n_docs": docs_done, "n_tokens": total}]
        )

    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = saved(ordered.mapInArrow(written, "part long, path string, width long, n_docs long, n_tokens long"), "manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.where("n_docs > 0").withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Memory-map the files of a manifest: doc_id, start (tokens of the data set before it), token_ids.

    token_ids holds little-endian unsigned 32-bit integers.  Every part is its own task.
    """

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                tokens = np.memmap(f"{part['path']}.tokens", f"<u{part['width']}", "r")
                offsets = np.memmap(f"{part['path']}.offsets", "<i8", "r")
                names = np.memmap(f"{part['path']}.docs", "<i8", "r")
                first = 0
                while first < len(names):
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 20), side="right")) - 1)
                    edges = offsets[first : last + 1] - offsets[first]
                    data = tokens[offsets[first] : offsets[last]].astype("<u4")
                    ids = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(data)])
                    starts = offsets[first:last] + part["base"]
                    yield pa.RecordBatch.from_arrays([pa.array(np.array(names[first:last])), pa.array(np.array(starts)), ids], ["doc_id", "start", "token_ids"])
                    first = last

    parts = max(1, manifest.count())
    return manifest.repartition(parts).mapInArrow(mapped, "doc_id long, start long, token_ids binary")
