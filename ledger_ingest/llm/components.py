"""Connected components of a link table of any size, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_ingest.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id it is connected with.

    links has two integer columns a and b (loops and repeats are harmless); the
    result has one row (id, component) per id that is linked to another.  Each
    pass re-hangs neighbours under smaller ids, so the number of passes grows with
    the logarithm of the longest chain.  An id with a great many links is reduced
    by a map-side minimum and its links stay spread over tasks.
    """
    edges = saved(_downward(links), "links")
    state = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = _downward(hung)
        lowest = hung.groupBy("a").agg(F.min("b").alias("m"))
        pulled = hung.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(_downward(pulled.unionByName(lowest.withColumnRenamed("m", "b"))), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links, each from the larger id to the smaller."""
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return pairs.where("a > b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.hash("a", "b"))).first())
