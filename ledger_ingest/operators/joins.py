"""Checking a batch of keys against a very large append-only target.

Lookups elsewhere are ordinary joins: adaptive execution picks the strategy from the
sizes it measures and splits partitions that one busy key fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most batch keys broadcast to every task (36-character ids: about 200 MB).
BROADCAST_ROWS = 2_000_000


def present_in_batch(target: DataFrame, batch: DataFrame, key: str, batch_rows: int) -> DataFrame:
    """Rows of the target whose key a batch (one row per key) holds.

    Up to BROADCAST_ROWS keys the target is scanned and not shuffled.
    """
    keys = batch.select(key)
    return target.join(F.broadcast(keys) if batch_rows <= BROADCAST_ROWS else keys, key, "left_semi")


def absent_from_target(batch: DataFrame, target_keys: DataFrame, key: str, batch_rows: int | None = None) -> DataFrame:
    """Rows of a batch (one row per key) whose key the target does not hold.

    Where the caller already knows the batch's row count and it is small, the target's
    key column is scanned against the broadcast batch keys and never shuffled.
    Otherwise both key columns are shuffled, which is balanced because keys are unique.
    """
    if batch_rows is not None and batch_rows <= BROADCAST_ROWS:
        hits = target_keys.select(key).join(F.broadcast(batch.select(key)), key, "left_semi")
        return batch.join(F.broadcast(hits), key, "left_anti")
    return batch.join(target_keys.select(key), key, "left_anti")
