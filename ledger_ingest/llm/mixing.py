"""Interleave sources so that every prefix of the corpus follows the target weights.

Sources are cut into blocks.  The clock is the number of bytes placed so far: with share w of
them and blocks of b bytes, a source's i-th block is released at i*b/w and due at (i+1)*b/w.
Taking the released block with the earliest deadline keeps a source less than a block ahead,
and behind by no more than its block and its share of another one that was just begun.

The schedule is a cycle that repeats until the corpus is used up.  A source's share of the
cycle is exact, as its block size takes up the rounding of its number of blocks.  So nothing
adds up over the cycles, and the schedule has the same length for any corpus.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Every source stays within this many bytes of its share.
BLOCK_BYTES = 64 * 1024
# Bytes of a cycle in units of the largest block.  Rounding up adds less than a block per source.
CYCLE_BLOCKS = 4096
# Default weights flatten the natural shares: share ** FLATTEN, rescaled.
FLATTEN = 0.7
# The least share of a source; a weight of zero puts its rows far back instead of nowhere.
_LEAST_SHARE = 2.0**-30
# The plan has a row per source and is broadcast up to this many sources.
_BROADCAST_SOURCES = 200_000


def source_blocks(weights: list[float], block_bytes: int = BLOCK_BYTES) -> list[tuple[float, list[int]]]:
    """Block size in bytes and slots in the cycle of every source: earliest deadline first among the released blocks.

    Blocks have at most half of block_bytes, so that a block and a part of another are within it.
    """
    total = sum(weights) or 1
    shares = [max(weight / total, _LEAST_SHARE) for weight in weights]
    counts = [math.ceil(share * CYCLE_BLOCKS) for share in shares]
    # Times and sizes are in largest blocks; a source with n blocks has one every CYCLE_BLOCKS / n.
    sizes = [share * CYCLE_BLOCKS / count for share, count in zip(shares, counts, strict=True)]
    waiting = [(0.0, source) for source in range(len(shares))]
    ready: list[tuple[float, int]] = []
    slots: list[list[int]] = [[] for _ in shares]
    clock = 0.0
    for slot in range(sum(counts)):
        while waiting and (waiting[0][0] <= clock or not ready):
            _, source = heapq.heappop(waiting)
            heapq.heappush(ready, ((len(slots[source]) + 1) * CYCLE_BLOCKS / counts[source], source))
        _, source = heapq.heappop(ready)
        slots[source].append(slot)
        clock += sizes[source]
        if len(slots[source]) < counts[source]:
            heapq.heappush(waiting, (len(slots[source]) * CYCLE_BLOCKS / counts[source], source))
    return [(size * block_bytes / 2, mine) for size, mine in zip(sizes, slots, strict=True)]


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, columns: list[str] | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Give every row of docs its place in the mixed corpus.

    docs has doc_id, text and source (null counts as '').  weights maps sources to
    target weights; sources it leaves out, or all without weights, get their share of
    bytes to the power FLATTEN.  Returns the named columns (all by default) plus
    mix_slot (the block's slot), mix_block (its number within the source) and mix_place
    (bytes of the source before the row), which replace columns of those names.
    Sorting by (mix_slot, mix_place) gives the mix.  Every row appears once, repeated rows
    too, in the block it starts in.  When a source runs out its slots stay empty, and the
    others go on in proportion.
    """
    source = F.coalesce(docs["source"].cast("string"), F.lit(""))
    text = F.coalesce(docs["text"], F.lit(""))
    sized = docs.select(
        F.struct(*(docs[name] for name in columns or docs.columns)).alias("row"),
        source.alias("mix_source"), F.octet_length(text).cast("long").alias("size"), F.xxhash64(docs["doc_id"], text).alias("order"),
    )
    found = sorted(sized.groupBy("mix_source").agg(F.sum("size"), F.count("*")).collect())
    total = sum(size for _, size, _ in found) or 1
    wanted = [(weights or {}).get(name, (max(size, 1) / total) ** FLATTEN) for name, size, _ in found]
    blocks = source_blocks(wanted, block_bytes)
    cycle = sum(len(slots) for _, slots in blocks)
    plan = docs.sparkSession.createDataFrame(
        [(name, math.isqrt(rows) + 1, *block) for (name, _, rows), block in zip(found, blocks, strict=True)],
        "mix_source string, chunks long, block double, slots array<long>",
    )
    plan = F.broadcast(plan) if len(found) <= _BROADCAST_SOURCES else plan
    # Running sizes within a source of n rows: about sqrt(n) chunks, then the rows of a chunk.
    # The chunk is one key, so that no source's rows meet in one task.
    unit = F.shiftrightunsigned("order", 11) / float(1 << 53)
    chunk = F.struct("mix_source", F.floor(unit * F.col("chunks")).alias("number"))
    chunked = sized.join(plan.select("mix_source", "chunks"), "mix_source").select("row", "size", "order", chunk.alias("chunk"))
    sums = chunked.groupBy("chunk").agg(F.sum("size").alias("chunk_size"))
    earlier = Window.partitionBy("chunk.mix_source").orderBy("chunk.number").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("chunk", F.coalesce(F.sum("chunk_size").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("chunk").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        chunked.join(sums, "chunk")
        .withColumn("mix_place", F.col("base") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .withColumn("mix_source", F.col("chunk.mix_source"))
        .join(plan.select("mix_source", "block", "slots"), "mix_source")
        .withColumn("mix_block", F.floor(F.col("mix_place") / F.col("block")))
    )
    turn = F.floor(F.col("mix_block") / F.size("slots"))
    slot = turn * cycle + F.get("slots", (F.col("mix_block") % F.size("slots")).cast("int"))
    names = [name for name in columns or docs.columns if name not in ("mix_slot", "mix_block", "mix_place")]
    return placed.select(*(F.col("row")[name].alias(name) for name in names), slot.alias("mix_slot"), "mix_block", "mix_place")
