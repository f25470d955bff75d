"""Compare replicas of WARC archives by hash trees and locate damaged records.

Every record is hashed; the hashes of a range of offsets, in order, make the hash of the
range, and FAN_OUT neighbouring ranges make the next level, up to one root per archive
file.  Replicas with equal roots are equal.  Under differing roots only the differing
branches are followed, down to single records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_ingest.llm.tables import saved

RANGE_BYTES = 1 << 20
FAN_OUT = 16


def hash_tree(records: DataFrame, levels: int, range_bytes: int = RANGE_BYTES) -> list[DataFrame]:
    """Hash tables from single records (first) to whole archives (last).

    records has archive, offset and record (the record's bytes, header included); null
    bytes count as empty.  Each table has archive, node and hash; a node of the first
    is a record's offset, one of the next a range of range_bytes, then FAN_OUT ranges.
    """
    leaves = records.select("archive", F.col("offset").cast("long").alias("node"), F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("hash"))
    tables = [saved(leaves, "records")]
    for level in range(levels + 1):
        width = range_bytes if level == 0 else FAN_OUT
        parent = F.floor(F.col("node") / width) if level < levels else F.lit(0)
        ordered = F.sort_array(F.collect_list(F.struct("node", "hash")))
        joined = F.array_join(F.transform(ordered, lambda r: F.concat_ws(":", r["node"].cast("string"), r["hash"])), ",")
        above = tables[-1].groupBy("archive", parent.cast("long").alias("parent")).agg(F.sha2(joined, 256).alias("hash"))
        tables.append(saved(above.withColumnRenamed("parent", "node"), "ranges"))
    return tables


def audit_replicas(first: DataFrame, second: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records that differ between two replicas, one row per archive and offset.

    Both tables have archive, offset and record.  Returns archive, offset, first_hash,
    second_hash and status: altered, or missing in the replica that lacks the record.
    Repeated rows of an offset count; a null archive or offset is a value of its own.
    """
    largest = [t.agg(F.max(F.col("offset").cast("long"))).first()[0] or 0 for t in (first, second)]
    levels, reach = 1, range_bytes
    while reach * FAN_OUT <= max(largest):
        levels, reach = levels + 1, reach * FAN_OUT
    trees = [hash_tree(table, levels, range_bytes) for table in (first, second)]
    open_nodes = None
    for level in range(levels + 1, -1, -1):
        sides = [tree[level] for tree in trees]
        if open_nodes is not None:
            width = {levels: None, 0: range_bytes}.get(level, FAN_OUT)
            parent = F.lit(0) if width is None else F.floor(F.col("node") / width)
            inside = F.col("archive").eqNullSafe(F.col("open_archive")) & parent.cast("long").eqNullSafe(F.col("open_node"))
            sides = [side.join(open_nodes, inside, "left_semi") for side in sides]
        differing = _differing(*sides)
        if level:
            open_nodes = saved(differing.select(F.col("archive").alias("open_archive"), F.col("node").alias("open_node")), "differing")
    status = F.when(F.col("second_hash").isNull(), "missing in second").when(F.col("first_hash").isNull(), "missing in first").otherwise("altered")
    return differing.select("archive", F.col("node").alias("offset"), "first_hash", "second_hash", status.alias("status"))


def _differing(first: DataFrame, second: DataFrame) -> DataFrame:
    """Nodes whose hashes differ or that only one side has."""
    sides = [
        first.select("archive", "node", F.col("hash").alias("first_hash"), F.lit(None).cast("string").alias("second_hash")),
        second.select("archive", "node", F.lit(None).cast("string").alias("first_hash"), F.col("hash").alias("second_hash")),
    ]
    hashes = [F.array_join(F.sort_array(F.collect_list(name)), ",").alias(name) for name in ("first_hash", "second_hash")]
    met = reduce(DataFrame.unionByName, sides).groupBy("archive", "node").agg(*hashes)
    return met.where("first_hash != second_hash").withColumns({name: F.nullif(name, F.lit("")) for name in ("first_hash", "second_hash")})
