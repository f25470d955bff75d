"""Near-duplicate documents: similarity sketches, banding, exact verification, connected groups.

Each document's shingle set is sketched by rounds of hashed bin placement: a round
throws every shingle into one of t bins, earlier rounds win, and from round t on
each round fills one fixed bin, so every coordinate is filled and agrees between two
sets with the probability of their Jaccard similarity.  Documents that agree in a
band of coordinates meet in a bucket.  Nobody compares all pairs of a bucket:

1. documents with equal shingle sets stand behind one representative;
2. a bucket's members are checked against its best connected member only;
3. where that leaves a bucket in several groups, its outsiders are checked against
   the members of other groups, except pairs that cannot reach the threshold:
   shingles that occur nowhere else are left out, the others are counted per bin
   of their hashes, and two sets share at most the smaller count of each bin.

Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_ingest.llm.components import connected_components
from ledger_ingest.llm.tables import saved
from ledger_ingest.llm.words import Words, mix, slices, text_bytes

BAND_ROWS = 4
# Chance that two documents exactly at the threshold never share a band.
MISS_RATE = 1e-5
# Bins in which a set's shingles are counted to bound what two sets can share.
SIZE_BINS = 32
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(shingles: np.ndarray, owner: np.ndarray, rows: int, bins: int) -> np.ndarray:
    """Sketch `rows` sets at once; shingles[i] belongs to set owner[i].  Empty sets keep empty bins."""
    placed = np.full(rows * bins, _EMPTY)
    low = np.uint64(0xFFFFFFFF)
    for turn in range(2 * bins):
        if not len(shingles):
            break
        hashed = mix(shingles + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        if turn < bins:
            target = ((hashed >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            target = turn - bins
        np.minimum.at(placed, owner * bins + target, (hashed & low) | np.uint64(turn << 32))
        open_rows = (placed.reshape(rows, bins) == _EMPTY).any(axis=1)
        left = open_rows[owner]
        shingles, owner = shingles[left], owner[left]
    return placed.reshape(rows, bins)


def bands_for(percent: int) -> int:
    """Bands needed so that a pair at the threshold is missed at most once in 1/MISS_RATE."""
    return ceil(log(MISS_RATE) / log(1 - (percent / 100) ** BAND_ROWS))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents.

    docs has doc_id and text; other columns are ignored.  Texts are lower-cased
    (A-Z); a document's set holds its distinct runs of `words` words, a shorter
    text is one run.  Documents are linked when the sets' intersection is at least
    `percent` hundredths of their union.  Returns one row per row of docs: doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (doc_id = component_id).  A document without words, or without an id, is linked
    with nothing.  Rows that repeat a doc_id get the same component.
    """
    bands = bands_for(percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes("text").alias("text"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                yield _sketch_rows(part["doc_id"], Words(part["text"], fold_case=True).shingle_sets(words), bands)

    sketches = saved(
        texts.mapInArrow(sketched, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"),
        "sketches",
    )
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("doc_id"))
    buckets = classes.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    met = saved(buckets.join(crowded, "bucket"), "buckets")
    standing = met.groupBy("doc_id").agg(F.sum("members").alias("standing"))
    pivots = (
        met.join(standing, "doc_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("standing", (-F.col("doc_id")).alias("negated"))).alias("best"))
        .select("bucket", (-F.col("best.negated")).alias("pivot"))
    )
    starred = met.join(pivots, "bucket").where("doc_id != pivot")
    pairs = saved(starred.select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct(), "pairs")
    # The id side grows with the corpus: always a sort-merge join, never a broadcast.
    members = saved(texts.join(met.select("doc_id").distinct().hint("merge"), "doc_id"), "candidates")
    stars = saved(_verified(pairs, members, words, percent), "links")
    groups = connected_components(stars)
    rest = _open_pairs(met, groups, pairs, members, words, percent)
    more = saved(_verified(rest, members, words, percent), "links")
    groups = connected_components(
        groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more)
    )
    labelled = classes.select("set_a", "set_b", "n_shingles", F.col("doc_id").alias("id")).join(groups, "id", "left")
    labels = labelled.select("set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return (
        sketches.drop("bands")
        .join(labels, ["set_a", "set_b", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _sketch_rows(ids: pa.Array, sets: list[np.ndarray], bands: int) -> pa.RecordBatch:
    sizes = np.array([len(s) for s in sets], np.int64)
    shingles = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    placed = sketch(shingles, owner, len(sets), bands * BAND_ROWS).reshape(len(sets), bands, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(sets), bands)).copy()
    for i in range(BAND_ROWS):
        keys = mix(keys + placed[:, :, i])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    prints = []
    for salt in (1, 2):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(salt)), dtype=np.uint64)))
        prints.append(pa.array((total[starts[1:]] - total[starts[:-1]]).view(np.int64)))
    lists = pa.ListArray.from_arrays(
        pa.array(np.arange(0, len(sets) * bands + 1, bands, dtype=np.int32)), pa.array(keys.reshape(-1).view(np.int64))
    )
    return pa.RecordBatch.from_arrays([ids, pa.array(sizes), *prints, lists], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _verified(pairs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Keep the pairs (a, b) whose full shingle sets reach the threshold."""
    left = members.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = members.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text_a"]):
                part = batch.slice(a, b - a)
                first = Words(part["text_a"], fold_case=True).shingle_sets(words)
                second = Words(part["text_b"], fold_case=True).shingle_sets(words)
                linked = [_similar(x, y, percent) for x, y in zip(first, second, strict=True)]
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.hint("merge").join(left, "a").hint("merge").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(confirmed, "a long, b long")


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    total = len(x) + len(y)
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.concatenate((x, y))
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (total - shared)


def _open_pairs(met: DataFrame, groups: DataFrame, done: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Unchecked pairs of one bucket but different groups that could still reach the threshold."""
    placed = met.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")
    )
    per_group = placed.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    main = per_group.groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("parts"))
    split = saved(placed.join(main.where("parts > 1").select("bucket", "main.component").withColumnRenamed("component", "main"), "bucket"), "split")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                sets = Words(part["text"], fold_case=True).shingle_sets(words)
                owner = np.repeat(part["doc_id"].to_numpy(), [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64)), pa.array(owner)], ["shingle", "doc_id"])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                sets = Words(part["text"], fold_case=True).shingle_sets(words)
                sizes = [np.bincount((s & np.uint64(SIZE_BINS - 1)).astype(np.int64), minlength=SIZE_BINS) for s in sets]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes, pa.list_(pa.int64()))], ["doc_id", "sizes"])

    texts = members.join(split.select("doc_id").distinct(), "doc_id")
    place = F.col("shingle").bitwiseAND(SIZE_BINS - 1)
    alone = (
        texts.mapInArrow(spread, "shingle long, doc_id long")
        .groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .where("doc_id = last").groupBy("doc_id")
        .agg(F.array(*(F.count_if(place == i) for i in range(SIZE_BINS))).alias("alone"))
    )
    common = F.when(F.col("alone").isNull(), F.col("sizes")).otherwise(F.zip_with("sizes", "alone", lambda x, y: x - y))
    sizes = texts.mapInArrow(binned, "doc_id long, sizes array<long>").join(alone, "doc_id", "left").select("doc_id", common.alias("common"))
    rated = saved(
        split.join(sizes, "doc_id")
        .where(100 * F.aggregate("common", F.lit(0).cast("long"), lambda x, y: x + y) >= percent * F.col("n_shingles")),
        "split",
    )
    outside = rated.where("component != main").select("bucket", *(F.col(c).alias(f"{c}_a") for c in ("doc_id", "n_shingles", "component", "common")))
    shared = F.aggregate(F.zip_with("common", "common_a", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda x, y: x + y)
    pairs = (
        outside.join(rated, "bucket")
        .where((F.col("component") != F.col("component_a")) & ((100 + percent) * shared >= percent * (F.col("n_shingles") + F.col("n_shingles_a"))))
        .select(F.greatest("doc_id", "doc_id_a").alias("a"), F.least("doc_id", "doc_id_a").alias("b"))
        .distinct()
    )
    seen = done.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return pairs.join(seen, ["a", "b"], "left_anti")
