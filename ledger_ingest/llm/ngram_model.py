"""A word-pair language model in a compact trie that scoring tasks memory-map.

The first level lists the words (by hash, so a word's number is its rank) with their
counts and, per word, an Elias-Fano pointer to its successors.  The second level holds
each word's successors in ascending order, packed, with one byte for the quantised
count; the steps of each part file reach up to its largest count.  A pair is looked up
by searching the successors of its first word only.

Probabilities use absolute discounts for pairs seen once, twice and more often; what is
taken off goes to the single-word estimate (count + 0.5) / (tokens + 0.5 * (words + 1)).
Every text is read as its words (white-space separated, A-Z lower-cased) and one end.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledger_ingest.llm.compact import Monotone, Packed, write_monotone, write_packed
from ledger_ingest.llm.tables import mounted_folder, saved
from ledger_ingest.llm.words import Words, mix, slices, text_bytes

END = int(mix(np.array([2], np.uint64)).view(np.int64)[0])
# Bytes of text looked up together; sorting the look-ups keeps them local.
_LOOKUP_BYTES = 4 << 20
_COUNTED_TOGETHER = 1 << 22


def count_table(largest: int) -> np.ndarray:
    """The counts that one byte stands for: exact to 128, then steps of 9 %, or wider ones where `largest` needs them."""
    step = max(1.09, (largest / 128) ** (1 / 127))
    return np.concatenate((np.arange(129), np.round(128 * step ** np.arange(1, 128)))).astype(np.float64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of consecutive texts, each closed by an end token, and where each text starts."""
    words = Words(texts, fold_case=True)
    starts = words.row_starts()
    tokens = np.insert(words.hash.view(np.int64), starts[1:], END)
    return tokens, starts + np.arange(len(starts))


def _counted(keys: Iterator[np.ndarray], name: str) -> Iterator[pa.RecordBatch]:
    """Count equal keys of many arrays, some millions at a time."""
    held: list[np.ndarray] = []
    for more in keys:
        held.append(more)
        if sum(map(len, held)) >= _COUNTED_TOGETHER:
            yield _count_rows(held, name)
            held = []
    if held:
        yield _count_rows(held, name)


def _count_rows(held: list[np.ndarray], name: str) -> pa.RecordBatch:
    values, counts = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], [name, "n"])


class _Vocabulary:
    """The word level: numbers, counts and totals, over the part files in order."""

    def __init__(self, parts: tuple[tuple[str, int, int], ...], tokens: int):
        self.words = [np.memmap(f"{path}.words", "<i8", "r") for path, _, _ in parts]
        self.counts = [np.memmap(f"{path}.counts", "<i8", "r") for path, _, _ in parts]
        self.bases = np.array([base for _, _, base in parts] + [parts[-1][1] + parts[-1][2]], np.int64)
        self.first = np.array([words[0] for words in self.words], np.int64)
        self.size, self.tokens = int(self.bases[-1]), tokens

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers of ascending hashes; `size` for unknown words."""
        numbers = np.full(len(hashes), self.size, np.int64)
        edges = np.append(np.searchsorted(hashes, self.first), len(hashes))
        for i, words in enumerate(self.words):
            wanted = hashes[edges[i] : edges[i + 1]]
            if len(wanted):
                at = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
                numbers[edges[i] : edges[i + 1]] = np.where(words[at] == wanted, self.bases[i] + at, self.size)
        return numbers

    def count(self, numbers: np.ndarray) -> np.ndarray:
        """Counts of ascending word numbers; 0 for unknown words."""
        found = np.zeros(len(numbers), np.int64)
        edges = np.searchsorted(numbers, self.bases)
        for i, counts in enumerate(self.counts):
            a, b = edges[i], edges[i + 1]
            if b > a:
                found[a:b] = counts[numbers[a:b] - self.bases[i]]
        return found


@cache
def _vocabulary(parts: tuple[tuple[str, int, int], ...], tokens: int) -> _Vocabulary:
    return _Vocabulary(parts, tokens)


class _Successors:
    """The pair level: one part holds all successors of a range of word numbers."""

    def __init__(self, path: str, first: int, pointer_width: int, word_width: int, largest: int):
        self.first, self.counts = first, count_table(largest)
        self.pointers = Monotone(f"{path}.pointers", pointer_width)
        self.words = Packed(f"{path}.successors", word_width)
        self.codes = np.memmap(f"{path}.codes", np.uint8, "r")
        self.seen = np.memmap(f"{path}.seen", "<u4", "r").reshape(-1, 2)

    def find(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of pairs (0: not seen), and per pair how many successors its context has, by count 1, 2, more."""
        known, which = np.unique(contexts - self.first, return_inverse=True)
        start, stop = self.pointers[known], self.pointers[known + 1]
        once, twice = self.seen[known].astype(np.int64).T
        kinds = np.stack((once, twice, stop - start - once - twice), axis=1)
        low, high = start[which], stop[which]
        end = high.copy()
        wanted = words.astype(np.uint64)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            less = self.words[middle] < wanted[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
            open_ = open_[low[open_] < high[open_]]
        at = np.minimum(low, len(self.codes) - 1)
        hit = (low < end) & (self.words[at] == wanted)
        return np.where(hit, self.counts[self.codes[at]], 0), kinds[which]


@cache
def _successors(*part: object) -> _Successors:
    return _Successors(*part)  # type: ignore[arg-type]


# Every seen pair gives up some probability, so that no pair of known words has none.
LEAST_DISCOUNT = 0.1


def train(docs: DataFrame, folder: str) -> dict:
    """Count words and word pairs of all texts and write the trie under a folder all machines mount.

    docs has text (null: empty).  Returns the model: the lists of part files, totals and
    discounts.  It grows with the number of files, not with the corpus.
    """
    target = os.path.join(mounted_folder(folder), f"ngrams-{uuid.uuid4().hex[:12]}")
    texts = docs.select(text_bytes("text").alias("text"))

    def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted((_tokens(b["text"].slice(i, j - i))[0] for b in batches for i, j in slices(b["text"])), "word")

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, size, total, first = _new_part(target, "words"), 0, 0, None
        with open(f"{path}.words", "wb") as words, open(f"{path}.counts", "wb") as counts:
            for batch in batches:
                if batch.num_rows:
                    first = batch["word"][0].as_py() if first is None else first
                    batch["word"].to_numpy().astype("<i8").tofile(words)
                    batch["n"].to_numpy().astype("<i8").tofile(counts)
                    size, total = size + batch.num_rows, total + int(batch["n"].to_numpy().sum())
        if size:
            yield pa.RecordBatch.from_pylist([{"path": path, "first": first, "size": size, "tokens": total}])

    counted = texts.mapInArrow(word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    ranked = counted.repartitionByRange("word").sortWithinPartitions("word")
    files = saved(ranked.mapInArrow(write_words, "path string, first long, size long, tokens long"), "words")
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0))).orderBy("first").collect()
    if not files:
        return {"words": (), "tokens": 0, "texts": 0, "pairs": (), "discounts": (0.0, 0.0, 0.0)}
    words = tuple((f.path, f["size"], f.base) for f in files)
    tokens = sum(f.tokens for f in files)
    size = sum(f["size"] for f in files)
    if size >= 1 << 31:
        raise ValueError("more than 2**31 distinct words")
    start, width = size, (size + 1).bit_length()

    def pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        vocabulary = _vocabulary(words, tokens)
        for batch in batches:
            for i, j in slices(batch["text"], _LOOKUP_BYTES):
                hashes, starts = _tokens(batch["text"].slice(i, j - i))
                distinct, which = np.unique(hashes, return_inverse=True)
                numbers = vocabulary.number(distinct)[which]
                yield (_contexts(numbers, starts, start) << 32) | numbers

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted(pair_keys(batches), "pair")

    def write_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b["pair"].to_numpy(), b["n"].to_numpy()) for b in batches if b.num_rows]
        if held:
            pairs, counts = (np.concatenate(column) for column in zip(*held, strict=True))
            yield pa.RecordBatch.from_pylist([_write_successors(_new_part(target, "pairs"), pairs, counts, width)])

    paired = texts.mapInArrow(pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    grouped = paired.withColumn("context", F.shiftright("pair", 32)).repartitionByRange("context").sortWithinPartitions("pair").select("pair", "n")
    schema = "path string, first long, last long, pointer_width long, largest long, seen array<long>"
    parts = saved(grouped.mapInArrow(write_pairs, schema), "pairs").orderBy("first").collect()
    once, twice, thrice, four = (sum(p.seen[i] for p in parts) for i in range(4))
    scale = once / max(1, once + 2 * twice)
    discounts = tuple(
        min(max(k - (k + 1) * scale * more / max(1, n), LEAST_DISCOUNT), float(k)) for k, n, more in ((1, once, twice), (2, twice, thrice), (3, thrice, four))
    )
    return {
        "words": words, "tokens": tokens, "texts": docs.count(), "discounts": discounts,
        "pairs": tuple((p.path, p.first, p.pointer_width, width, p.largest, p.last) for p in parts),
    }


def _new_part(target: str, kind: str) -> str:
    os.makedirs(target, exist_ok=True)
    return os.path.join(target, f"{kind}-{uuid.uuid4().hex[:12]}")


def _contexts(numbers: np.ndarray, starts: np.ndarray, start: int) -> np.ndarray:
    """The token before each token; `start` for the first of a text."""
    contexts = np.empty_like(numbers)
    contexts[1:] = numbers[:-1]
    contexts[starts[:-1]] = start
    return contexts


def _write_successors(path: str, pairs: np.ndarray, counts: np.ndarray, width: int) -> dict:
    contexts = pairs >> 32
    first, last = int(contexts[0]), int(contexts[-1])
    pointers = np.searchsorted(contexts, np.arange(first, last + 2))
    pointer_width = write_monotone(f"{path}.pointers", pointers)
    write_packed(f"{path}.successors", pairs & 0xFFFFFFFF, width)
    largest = int(counts.max())
    table = count_table(largest)
    edges = (table[1:] + table[:-1]) / 2
    np.searchsorted(edges, counts, side="right").astype(np.uint8).tofile(f"{path}.codes")
    seen = [np.bincount((contexts - first)[counts == n], minlength=last - first + 1) for n in (1, 2)]
    np.stack(seen, axis=1).astype("<u4").tofile(f"{path}.seen")
    kinds = [int((counts == n).sum()) for n in (1, 2, 3, 4)]
    return {"path": path, "first": first, "last": last, "pointer_width": pointer_width, "largest": largest, "seen": kinds}


def score(docs: DataFrame, model: dict) -> DataFrame:
    """Score every text with a trained model.

    docs has doc_id and text (null: empty); other columns are ignored.  Returns per row:
    doc_id, n_tokens (words and the end), n_known (tokens that training saw),
    train_tokens, base_score (log10 probability by single words) and score (by word pairs).
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch["text"], _LOOKUP_BYTES):
                part = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *_scores(part["text"], model)], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes("text").alias("text"))
    return texts.mapInArrow(scored, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _scores(texts: pa.Array, model: dict) -> list[pa.Array]:
    hashes, starts = _tokens(texts)
    distinct, which = np.unique(hashes, return_inverse=True)
    if model["words"]:
        vocabulary = _vocabulary(model["words"], model["tokens"])
        numbers, size = vocabulary.number(distinct), vocabulary.size
        counts = vocabulary.count(numbers[order := np.argsort(numbers, kind="stable")])[np.argsort(order)]
    else:
        numbers, counts, size = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64), 0
    total = model["tokens"]
    single = (counts + 0.5) / (total + 0.5 * (size + 1))
    numbers, single, known = numbers[which], single[which], counts[which]
    contexts = _contexts(numbers, starts, size + 1)
    context_counts = np.zeros(len(known), np.int64)
    context_counts[1:] = known[:-1]
    context_counts[starts[:-1]] = model["texts"]
    # `size` stands for unknown words here, and for the start of a text in the pair level.
    usable = np.flatnonzero((contexts != size) & (context_counts > 0))
    keys, back = np.unique((np.where(contexts == size + 1, size, contexts)[usable] << 32) | numbers[usable], return_inverse=True)
    seen, kinds = np.zeros(len(keys)), np.zeros((len(keys), 3), np.int64)
    for path, first, pointer_width, width, largest, last in model["pairs"]:
        a, b = np.searchsorted(keys, (first << 32, (last + 1) << 32))
        if b > a:
            seen[a:b], kinds[a:b] = _successors(path, first, pointer_width, width, largest).find(keys[a:b] >> 32, keys[a:b] & 0xFFFFFFFF)
    off = np.array((0.0, *model["discounts"]))
    kept = np.maximum(seen - off[np.minimum(seen, 3).astype(np.int64)], 0)
    freed = kinds @ off[1:]
    paired = single.copy()
    paired[usable] = (kept[back] + freed[back] * single[usable]) / context_counts[usable]
    sums = [np.add.reduceat(values, starts[:-1]) for values in ((known > 0).astype(np.int64), np.log10(single), np.log10(paired))]
    return [pa.array(np.diff(starts)), pa.array(sums[0]), pa.array(np.full(len(texts), total)), pa.array(sums[1]), pa.array(sums[2])]
