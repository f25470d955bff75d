"""Exact deduplication by block naming: equality is decided on content, never on a hash.

Texts are cut into fixed-size blocks.  Blocks that occur more than once are sorted
and numbered, so equal blocks share one integer name; a block seen once gets a
number of its own.  Adjacent pairs of names are named in the same way, level by
level, until one name is left per document.  Two documents end with the same name on
the same level exactly when their texts are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_ingest.llm.tables import saved

BLOCK_CHARS = 16384
_DOC = ["doc_id", "version"]


def text_names(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One identity (levels, name) per document, equal exactly for equal texts.

    docs has doc_id and text; a null text counts as empty.  The version column tells
    apart rows that repeat a doc_id with another text; full repeats appear once.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))
    count = F.greatest(F.ceil(F.char_length("text") / block_chars), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring("text", i * block_chars + 1, F.lit(block_chars)))
    pieces = rows.select(*_DOC, F.posexplode(cut).alias("place", "block"))
    content, level, names = ["block"], 0, None
    while True:
        named = _named(pieces, content)
        last = named.groupBy(*_DOC).agg(F.max("place").alias("last"), F.min_by("name", "place").alias("name"))
        whole = last.where("last = 0").select(*_DOC, F.lit(level).alias("levels"), "name")
        names = whole if names is None else names.unionByName(whole)
        longer = last.where("last > 0").select(*_DOC)
        if longer.isEmpty():
            return names
        odd = F.col("place") % 2 == 1
        pieces = (
            named.join(longer, _DOC, "left_semi")
            .groupBy(*_DOC, F.floor(F.col("place") / 2).cast("int").alias("place"))
            .agg(F.max(F.when(~odd, F.col("name"))).alias("left"), F.max(F.when(odd, F.col("name"))).alias("right"))
        )
        content, level = ["left", "right"], level + 1


def _named(pieces: DataFrame, content: list[str]) -> DataFrame:
    """Replace the content columns by an integer name, equal exactly for equal content.

    Content whose 64-bit print occurs once is unique and only needs a number (below
    zero); the rest is sorted and numbered from zero up.
    """
    printed = pieces.withColumn("print", F.xxhash64(*content))
    again = saved(printed.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print", F.lit(True).alias("again")), "prints")
    met = saved(
        printed.join(again.hint("merge"), "print", "left").select(
            *_DOC, "place", F.when(F.col("again"), F.struct(*content)).alias("content"), (-1 - F.monotonically_increasing_id()).alias("own")
        ),
        "blocks",
    )
    shared = met.where("content is not null")
    numbers = saved(shared.select("content").distinct().sortWithinPartitions("content").withColumn("name", F.monotonically_increasing_id()), "numbers")
    lone = met.where("content is null").select(*_DOC, "place", F.col("own").alias("name"))
    return saved(lone.unionByName(shared.join(numbers, "content").select(*_DOC, "place", "name")).distinct(), "names")


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents with identical texts; the largest doc_id of each group stays.

    Returns one row per document: doc_id, version (a print of its text), keep_id,
    group_size and kept.  A null text equals an empty one; full repeats of a row
    count as one document; a null doc_id stays only where its group has no other.
    """
    names = text_names(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), block_chars)
    names = saved(names, "identities")
    groups = saved(names.groupBy("levels", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    return names.join(groups, ["levels", "name"]).select(
        *_DOC, "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of docs that stay, all columns unchanged (full repeats of a row all stay or all go)."""
    gone = exact_duplicates(docs, block_chars).where("not kept").select(F.col("doc_id").alias("gone_id"), F.col("version").alias("gone_version"))
    version = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    same = docs["doc_id"].cast("long").eqNullSafe(gone["gone_id"]) & (version == gone["gone_version"])
    return docs.join(gone.hint("merge"), same, "left_anti")
