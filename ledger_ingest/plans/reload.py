"""Take whole loads back out of the ledger and load a new delivery in their place.

A load is known by its clock, loaded_at.  Appended folders hold one load each, so most
folders stay or go as they are; one that holds loads of both kinds, such as a table
registered from elsewhere, is rewritten with a folder per month of loading, so that a later
reload rewrites one month at most.  The new ledger is put together as a draft table and published in one step.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ts_literal
from ..schema import TRANSACTIONS, TableSpec
from ..sources.store import TableStore
from .jobs import LEDGER, TransactionLoad, load_transactions

Folders = list[tuple[str, _dt.datetime | None]]


def reload_loads(
    store: TableStore, batch: DataFrame, from_day: str, as_of: object, spec: TableSpec = TRANSACTIONS, table: str = LEDGER
) -> TransactionLoad:
    """Replace the loads stamped at or after from_day's midnight by a load of the batch.

    The mark is the latest date among the rows that stay, and the batch is loaded by the
    usual rules against those rows.  A row taken out comes back only if the batch holds
    it.  The table changes in one step; after a failure it is as before.
    """
    draft = f"{table}_reload"
    staying = folders_before(store, table, from_day)
    store.restate(draft, staying or [(store.stage(draft, store.spark.createDataFrame([], spec.struct)), None)])
    loaded = load_transactions(store, batch, as_of, spec, table=draft)
    store.restate(table, [(commit.path, commit.max_ts) for commit in store.current_commits(draft)])
    return loaded


def folders_before(store: TableStore, table: str, from_day: str) -> Folders:
    """Folders with the rows of all loads before a day, rewriting only those that hold later loads too."""
    commits = store.current_commits(table)
    later = F.coalesce(F.col("loaded_at") >= ts_literal(f"{from_day} 00:00:00"), F.lit(False))
    spans = [
        store.read_version_path(commit.path).agg(
            F.lit(i).alias("folder"), F.count(F.when(later, 1)).alias("later"), F.count(F.when(~later, 1)).alias("earlier")
        )
        for i, commit in enumerate(commits)
    ]
    staying: Folders = []
    for span in sorted(reduce(DataFrame.unionAll, spans).collect(), key=lambda span: span.folder):
        commit = commits[span.folder]
        if span.later == 0:
            staying.append((commit.path, commit.max_ts))
        elif span.earlier:
            staying += _by_load_month(store, table, store.read_version_path(commit.path).where(~later))
    return staying


def _by_load_month(store: TableStore, table: str, rows: DataFrame) -> Folders:
    """Write rows with a folder per month of loading; a large month is spread over several files."""
    month = F.coalesce(F.date_format("loaded_at", "yyyyMM"), F.lit("none"))
    dated = rows.withColumn("load_month", month).repartitionByRange("load_month", "transaction_id")
    path = store.stage(table, dated, partition_by=["load_month"])
    months = store.read_version_path(path).groupBy(F.col("load_month").cast("string").alias("month")).agg(F.max("transaction_date").alias("latest"))
    return [(f"{path}/load_month={row.month}", row.latest) for row in months.orderBy("month").collect()]
