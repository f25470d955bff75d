"""Changes to a ledger that the daily load, which only inserts, leaves undone.

apply_resent_versions takes over the new values of transactions that were sent again;
recover_rejected loads set-aside transactions whose account can be found.  Each publishes
everything it changes in one step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import all_present, ts_literal
from ..operators import loads
from ..operators.joins import absent_from_target, present_in_batch
from ..operators.loads import LoadError
from ..schema import TRANSACTIONS, TableSpec
from ..sources.store import APPEND, REPLACE, TableStore
from .jobs import LEDGER, MASTER, QUARANTINE

REPLACED = "txn_replaced"


def apply_resent_versions(store: TableStore, batch: DataFrame, as_of: object, spec: TableSpec = TRANSACTIONS, table: str = LEDGER) -> int:
    """Give ledger rows the values of the last complete batch row with their id.

    Rows that differ take all values of the batch row, nulls included, and loaded_at =
    as_of; the versions they had go to the table `txn_replaced`.  Returns how many rows
    changed.  Only the folders that hold such rows are written again.  Text over its
    declared length fails the whole change.
    """
    key, values = spec.key, [name for name in spec.file_names if name != spec.key]
    last = loads.complete_rows(batch, spec).groupBy(key).agg(F.max(F.struct(*loads.FILE_ORDER, F.struct(*values).alias("sent"))).alias("last"))
    sent = store.read_version_path(store.stage("txn_resent", last.select(key, "last.sent")))
    commits = store.current_commits(table)
    ledger = reduce(
        DataFrame.unionByName,
        (store.read_version_path(commit.path).select(*spec.names, F.lit(i).alias("folder")) for i, commit in enumerate(commits)),
    )
    known = present_in_batch(ledger, sent, key, sent.count())
    held = known.select("folder", key, F.struct(*values).alias("held"), "loaded_at")
    differing = held.join(sent, key).where(~F.col("held").eqNullSafe(F.col("sent")))
    changed = store.read_version_path(store.stage("txn_changed", differing))
    folders = {
        row.folder: row
        for row in changed.select("folder", "sent.*").groupBy("folder")
        .agg(F.count("*").alias("changed"), F.count_if(loads.too_long(spec, values)).alias("too_long")).collect()
    }
    if any(row.too_long for row in folders.values()):
        raise LoadError(f"re-sent rows hold values longer than their declared length in {table}")
    if not folders:
        return 0
    versions = changed.groupBy(key).agg(F.first("sent").alias("sent"))
    entries = []
    for i, commit in enumerate(commits):
        path, latest = commit.path, commit.max_ts
        if i in folders:
            path = store.stage(table, _with_versions(store.read_version_path(path), versions, values, as_of, spec))
            latest = store.read_version_path(path).agg(F.max("transaction_date")).first()[0]
        entries.append((table, APPEND if i else REPLACE, path, latest))
    old = changed.select(key, "held.*", "loaded_at", ts_literal(as_of).alias("replaced_at"))
    store.publish_together([*entries, (REPLACED, APPEND, store.stage(REPLACED, old), None)])
    return sum(row.changed for row in folders.values())


def _with_versions(rows: DataFrame, versions: DataFrame, values: list[str], as_of: object, spec: TableSpec) -> DataFrame:
    sent = F.col("sent")
    changes = sent.isNotNull() & ~F.struct(*values).eqNullSafe(sent)
    taken = {name: F.when(changes, sent[name]).otherwise(F.col(name)).alias(name) for name in values}
    taken["loaded_at"] = F.when(changes, ts_literal(as_of)).otherwise(F.col("loaded_at")).alias("loaded_at")
    return rows.join(versions, spec.key, "left").select(*(taken.get(name, F.col(name)) for name in spec.names))


def recover_rejected(store: TableStore, as_of: object, spec: TableSpec = TRANSACTIONS, table: str = LEDGER) -> DataFrame:
    """Load the quarantined transactions that lack only an account id which the master tells.

    An account is found by branch code and account number if exactly one has them.  Rows
    then complete are loaded whatever their date, the first per id in file order and only
    if the ledger lacks the id; they leave the quarantine, as do repeats.  Returns every
    quarantined row with found_account and outcome: loaded, duplicate or incomplete.
    """
    key = spec.key
    owners = (
        store.read(MASTER).groupBy("bsb", "account_number")
        .agg(F.min("account_id").alias("owner"), F.max("account_id").alias("other")).where("owner = other").drop("other")
    )
    rejected = store.read(QUARANTINE)
    found = F.when(F.col("account_id").isNull(), F.col("owner"))
    present = all_present([name for name in spec.required if name != "account_id"]) & F.coalesce("account_id", "owner").isNotNull()
    matched = rejected.join(owners, ["bsb", "account_number"], "left").select(
        *rejected.columns, found.alias("found_account"), present.alias("complete"), F.monotonically_increasing_id().alias("row")
    )
    # Written once, so that the row numbers stay as they are.
    rows = store.read_version_path(store.stage("txn_matched", matched))
    firsts = rows.where("complete").groupBy(key).agg(F.min(F.struct(*loads.FILE_ORDER, "row")).alias("first")).select(key, "first.row")
    new = absent_from_target(firsts, store.read(table), key, rows.where("complete").count())
    outcome = F.when(~F.col("complete"), "incomplete").when(F.col("new"), "loaded").otherwise("duplicate")
    judged = rows.join(new.select("row", F.lit(True).alias("new")), "row", "left").withColumn("outcome", outcome)
    judged = store.read_version_path(store.stage("txn_recovery", judged))
    account = F.coalesce("account_id", "found_account").alias("account_id")
    loaded = judged.where("outcome = 'loaded'").select(
        *(account if name == "account_id" else F.col(name) for name in spec.file_names), ts_literal(as_of).alias("loaded_at")
    )
    latest = loaded.agg(F.count("*").alias("n"), F.max("transaction_date").alias("latest")).first()
    left = judged.where("outcome = 'incomplete'").select(*rejected.columns)
    entries = [(QUARANTINE, REPLACE, store.stage(QUARANTINE, left), None)]
    if latest.n:
        entries.append((table, APPEND, store.stage(table, loaded), latest.latest))
    store.publish_together(entries)
    return judged
