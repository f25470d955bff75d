"""Prepare a corpus for training: quality, exact and near duplicates, source mix, packed sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame.  run() applies them in
order; every stage's result is written as Parquet and read back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_ingest.llm import exact_dedup, mixing, near_dedup, packing, quality
from ledger_ingest.llm.queries import tokenizer_path
from ledger_ingest.llm.tables import saved
from ledger_ingest.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    gone = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(gone.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give the documents the order in which the sources reach their target weights: by mix_slot, then mix_place."""
    return mixing.mix_sources(docs).drop("mix_block")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences in the order of the mix, one row per piece of a document.

    Files are not read back in the order they were written, so the rows are sorted here.
    """
    mixed = docs.select("doc_id", "text", "mix_slot", "mix_place").repartitionByRange("mix_slot", "mix_place")
    return packing.pack_documents(mixed.sortWithinPartitions("mix_slot", "mix_place"), tokenizer_path())


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
