"""Every version of each account, also those that the daily upsert overwrites or ignores.

A version is stored once, with the time from which it holds; it ends where the account's next
one begins.  So a new feed only adds rows, and no stored version is written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import ts_literal
from ..operators.loads import collapse_accounts
from ..schema import ACCOUNTS
from ..sources.store import TableStore
from .jobs import MASTER

VERSIONS = "acct_versions"
_VALUES = [name for name in ACCOUNTS.file_names if name != ACCOUNTS.key]


def record_versions(store: TableStore, feed: DataFrame, as_of: object) -> None:
    """Add a version for each account that is new in the feed or differs from its latest version.

    The first call takes the account master as the first versions; record the feed before the
    master is updated with it.  The same feed again adds nothing.
    """
    key = ACCOUNTS.key
    if not store.exists(VERSIONS):
        store.replace(VERSIONS, store.read(MASTER).select(key, F.lit(1).alias("version"), *_VALUES, F.col("loaded_at").alias("valid_from")))
    latest = store.read(VERSIONS).groupBy(key).agg(F.max(F.struct("version", F.struct(*_VALUES).alias("held"))).alias("latest"))
    sent = collapse_accounts(feed, ACCOUNTS).select(key, F.struct(*_VALUES).alias("sent"))
    changed = sent.join(latest, key, "left").where(~F.col("sent").eqNullSafe(F.col("latest.held")))
    version = (F.coalesce("latest.version", F.lit(0)) + 1).alias("version")
    path = store.stage(VERSIONS, changed.select(key, version, "sent.*", ts_literal(as_of).alias("valid_from")))
    if not store.read_version_path(path).isEmpty():
        store.publish(VERSIONS, path)


def account_versions(store: TableStore) -> DataFrame:
    """All versions with valid_from and valid_to, which is null for an account's latest."""
    following = F.lead("valid_from").over(Window.partitionBy(ACCOUNTS.key).orderBy("version"))
    return store.read(VERSIONS).withColumn("valid_to", following)
