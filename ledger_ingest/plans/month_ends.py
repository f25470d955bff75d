"""Stored month-end balances per account, kept current as transactions are added.

A refresh appends new versions of the months it changes; the latest version of a month counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.balances import monthly_balances, refreshed_balances
from ..sources.store import TableStore
from .jobs import LEDGER, MASTER

MONTH_ENDS = "acct_month_ends"


def store_month_ends(store: TableStore) -> None:
    """Compute the balances of all accounts and months from the whole ledger."""
    store.replace(MONTH_ENDS, monthly_balances(store.read(LEDGER), store.read(MASTER)).withColumn("revision", F.lit(0)))


def refresh_month_ends(store: TableStore, added: DataFrame) -> None:
    """Bring the stored balances up to date with transactions added to the ledger, of any date.

    The ledger is not read again, and accounts without new transactions and months before
    an account's first new one are left as they are.
    """
    changed = refreshed_balances(month_ends(store), added, store.read(MASTER))
    store.append(MONTH_ENDS, changed.withColumn("revision", F.lit(store.version(MONTH_ENDS))))


def month_ends(store: TableStore) -> DataFrame:
    """The current balances: account_id, month, transactions, closing; and first_closing,
    the balance as first computed, null for months that came with a refresh."""
    latest = F.max_by(F.struct("transactions", "closing"), "revision").alias("latest")
    first = F.max(F.when(F.col("revision") == 0, F.col("closing"))).alias("first_closing")
    return store.read(MONTH_ENDS).groupBy("account_id", "month").agg(latest, first).select("account_id", "month", "latest.*", "first_closing")
