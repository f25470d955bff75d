"""The ingestion jobs: quality check, account upsert, transaction load, audit,
and the daily run that chains them.

Jobs read their targets from a TableStore and publish results through it, so a
table changes all at once or not at all.  Every decision a job makes is taken
against the target version it read at the start (the mark is fixed as a value),
so recomputing a plan after publishing gives the same answer.  Only counts,
issue lines and the mark reach the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import missing_columns, ts_literal
from ..operators import audit, loads, quality
from ..operators.joins import absent_from_target
from ..operators.loads import LoadError
from ..schema import ACCOUNTS, EPOCH, RUNS, TRANSACTIONS, TableSpec
from ..sources.files import require_inputs
from ..sources.parts import KeyParts
from ..sources.store import APPEND, TableStore

LEDGER = "txn_ledger"
MASTER = "acct_master"
RUN_LOG = "run_log"
QUARANTINE = "txn_rejected"
# Counts of a load that are published together with its rows.
RECEIPT = "name string, inserted long, rejected long"


@dataclass
class TransactionLoad:
    rows_read: int = 0
    skipped: int = 0
    rejected: int = 0
    batch_conflicts: int = 0
    target_conflicts: int = 0
    inserted: int = 0
    mark: _dt.datetime | None = None
    new_mark: _dt.datetime | None = None
    version_path: str | None = None


@dataclass
class AccountLoad:
    rows_read: int = 0
    rejected: int = 0
    keys_inserted: int = 0
    keys_updated: int = 0
    keys_kept: int = 0
    master_rows: int = 0


@dataclass
class QualityResult:
    total_rows: int
    issues: list[str] = field(default_factory=list)


def check_quality(batch: DataFrame, as_of: object) -> QualityResult:
    """Profile the whole batch in one pass; warnings only, nothing is filtered."""
    row = quality.issues_from_profile(quality.batch_profile(batch, as_of)).first()
    issues = row["issues"].split("\n") if row["issues"] else []
    return QualityResult(int(row["total_rows"]), issues)


def load_transactions(
    store: TableStore,
    batch: DataFrame,
    as_of: object,
    spec: TableSpec = TRANSACTIONS,
    use_mark: bool = True,
    table: str = LEDGER,
    quarantine: bool = False,
    receipt: tuple[str, str] | None = None,
) -> TransactionLoad:
    """Append the batch's new rows to the ledger, all or nothing.

    Rows after the ledger's mark (all rows when use_mark is False) that have
    every required value, first per id in file order, with ids the ledger lacks,
    are appended with loaded_at = as_of.  A text value over its declared length
    in a considered row fails the load before anything is written.  With nothing
    new, nothing is written; a rerun therefore appends nothing.

    With `receipt`, a table and a name, the load's counts are published under that name in
    the same step as the rows, so they can be reported even if the run ends right after it.
    """
    target = store.read(table)
    # The mark comes from the commit log where writers recorded it; only versions
    # without a recorded value (such as a registered starting table) are scanned.
    if use_mark:
        latest = store.latest(table, "transaction_date")
        mark = latest if latest is not None else _dt.datetime.fromisoformat(EPOCH)
    else:
        mark = None
    key = spec.key
    # Without a mark (a backfill) every row is considered; an undated row is then
    # rejected for its missing date rather than skipped.
    after = F.lit(True) if mark is None else F.coalesce(loads.after_mark("transaction_date", mark), F.lit(False))
    complete = loads.all_present(spec.required)
    stats = batch.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(~after, 1)).alias("skipped"),
        F.count(F.when(after & ~complete, 1)).alias("rejected"),
        F.count(F.when(after & loads.too_long(spec), 1)).alias("too_long"),
        F.count(F.when(after & complete, 1)).alias("candidates"),
    ).first()
    if stats["too_long"]:
        raise LoadError(f"{stats['too_long']} rows hold a value longer than its declared length in {table}")
    # Only candidates are grouped: the mark and the required columns filter the scan.
    considered = loads.complete_rows(batch, spec) if mark is None else loads.load_candidates(batch, mark, spec)
    firsts = loads.first_per_key(considered, key, count_as=None).persist()
    n_firsts = firsts.count()
    n_candidates = stats["candidates"] or 0
    new = absent_from_target(firsts, target, key, batch_rows=n_firsts)
    rows = new.select(*spec.file_names).withColumn("loaded_at", ts_literal(as_of)).persist()
    new_stats = rows.agg(F.count(F.lit(1)).alias("n"), F.max("transaction_date").alias("latest")).first()
    inserted = new_stats["n"]
    marks = [m for m in (mark, new_stats["latest"]) if m is not None]
    result = TransactionLoad(
        rows_read=stats["rows_read"] or 0,
        skipped=stats["skipped"] or 0,
        rejected=stats["rejected"] or 0,
        batch_conflicts=n_candidates - n_firsts,
        target_conflicts=n_firsts - inserted,
        inserted=inserted,
        mark=mark,
        new_mark=max(marks) if marks else None,
    )
    if quarantine and result.rejected:
        store.append(QUARANTINE, rejected_with_clock(batch, spec, mark, as_of))
    entries = []
    if inserted > 0:
        result.version_path = store.stage(table, rows)
        entries.append((table, APPEND, result.version_path, new_stats["latest"]))
    if receipt:
        counts = store.spark.createDataFrame([(receipt[1], inserted, result.rejected)], RECEIPT)
        entries.append((receipt[0], APPEND, store.stage(receipt[0], counts.coalesce(1)), None))
    if entries:
        store.publish_together(entries)
    rows.unpersist()
    firsts.unpersist()
    return result


def rejected_with_clock(batch: DataFrame, spec: TableSpec, mark: object, as_of: object) -> DataFrame:
    """Rows a load rejects for missing values (after the mark, when there is
    one), whole and with the names of the missing columns, stamped with the run's clock."""
    considered = batch if mark is None else loads.filter_after_mark(batch, mark)
    return considered.where(~loads.all_present(spec.required)).select(
        "file_name",
        "line_no",
        *spec.file_names,
        missing_columns(spec.required).alias("missing"),
        ts_literal(as_of).alias("as_of"),
    )


def load_accounts(store: TableStore, feed: DataFrame, as_of: object, spec: TableSpec = ACCOUNTS) -> AccountLoad:
    """Upsert the accounts file into the master and publish the new snapshot.

    Incomplete rows are rejected; repeated ids collapse to the first row's
    attributes and the last row's balance; known accounts take only the new
    balance and load time.  The snapshot replaces the old one atomically.  Of a master
    kept in parts (see sources.parts), only the parts with accounts of the feed are written.
    """
    read = feed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(~loads.all_present(spec.required), 1)).alias("rejected"),
        F.count(F.when(loads.all_present(spec.required) & loads.too_long(spec, spec.file_names), 1)).alias("too_long"),
    ).first()
    if read["too_long"]:
        raise LoadError(f"{read['too_long']} rows hold a value longer than its declared length in {MASTER}")
    parts = KeyParts.of(store, MASTER, spec.key)
    touched = parts.touched_by(loads.complete_rows(feed, spec)) if parts else []
    master = parts.read(touched) if parts else store.read(MASTER)
    collapsed = loads.collapse_accounts(feed, spec)
    merged = loads.upsert(master, collapsed, spec, as_of)
    # The counts are taken while the snapshot is written, so the merge runs once.
    seen = Observation("account upsert")
    snapshot = merged.observe(seen, *loads.upsert_measures()).select(*spec.names)
    untouched = 0
    if not parts:
        store.replace(MASTER, snapshot)
    elif touched:
        untouched = parts.rows_outside(touched)
        parts.replace(touched, snapshot)
    else:
        rows = parts.rows_outside([])
        return AccountLoad(rows_read=read["rows_read"], rejected=read["rejected"], keys_kept=rows, master_rows=rows)
    counts = seen.get
    return AccountLoad(
        rows_read=read["rows_read"],
        rejected=read["rejected"],
        keys_inserted=counts["keys_inserted"],
        keys_updated=counts["keys_updated"],
        keys_kept=counts["keys_kept"] + untouched,
        master_rows=counts["master_rows"] + untouched,
    )


def write_audit(
    store: TableStore,
    dag_id: str,
    run_date: object,
    started_at: object,
    rows_ingested: int | None,
    rows_rejected: int | None,
    issues: Sequence[str] | None,
    failed: bool,
    together: tuple[str, DataFrame] | None = None,
) -> DataFrame:
    """Append one audit row to the run log and return it as published.

    `together`, a table and rows, is published in the same step.
    """
    spark = store.spark
    runs = store.read(RUN_LOG)
    row = audit.audit_row(
        spark, runs, dag_id, run_date, started_at, rows_ingested, rows_rejected, issues, failed
    )
    path = store.stage(RUN_LOG, audit.conform_runs(row).coalesce(1))
    more = [(together[0], APPEND, store.stage(*together), None)] if together else []
    store.publish_together([(RUN_LOG, APPEND, path, None), *more])
    return store.read_version_path(path).select(*RUNS.names)


@dataclass
class DailyRun:
    audit: DataFrame
    quality: QualityResult | None
    accounts: AccountLoad | None
    transactions: TransactionLoad | None
    error: Exception | None


def daily_ingest(
    store: TableStore,
    txn_batch: DataFrame | Callable[[], DataFrame],
    acct_batch: DataFrame | Callable[[], DataFrame],
    as_of: object,
    dag_id: str,
    input_paths: Sequence[str] = (),
    raise_on_failure: bool = True,
) -> DailyRun:
    """Check inputs, profile the transactions, upsert accounts, append new
    transactions and audit the run.

    A failed step stops the later loads; the audit row is written in every case,
    with status FAILED and 0 rows after a failure; it always counts the transactions
    that miss a required value, unless the batch could not be read.  Batches given as functions are opened
    inside the run, so an input that is missing or unreadable is audited too.  Each table is published on its
    own, so accounts stay updated when the transaction load fails.
    """
    started = as_of
    run_date = str(as_of)[:10]
    batch: DataFrame | None = None
    qres: QualityResult | None = None
    acct: AccountLoad | None = None
    txn: TransactionLoad | None = None
    error: Exception | None = None
    try:
        if input_paths:
            require_inputs(store.spark, input_paths)
        # The batch is read by the profile and by several load steps; keep it for the
        # run (a lost block is recomputed from the source files).
        batch = (txn_batch() if callable(txn_batch) else txn_batch).persist(StorageLevel.MEMORY_AND_DISK)
        qres = check_quality(batch, as_of)
        acct = load_accounts(store, acct_batch() if callable(acct_batch) else acct_batch, as_of)
        txn = load_transactions(store, batch, as_of, quarantine=True)
    except Exception as exc:
        error = exc
    failed = error is not None
    rejected = txn.rejected if txn else _rejected_rows(store, batch) if qres else None
    if batch is not None:
        batch.unpersist()
    row = write_audit(
        store,
        dag_id,
        run_date,
        started,
        0 if failed or txn is None else txn.inserted,
        rejected,
        qres.issues if qres else [],
        failed,
    )
    if failed and raise_on_failure:
        raise error
    return DailyRun(row, qres, acct, txn, error)


def _rejected_rows(store: TableStore, batch: DataFrame, spec: TableSpec = TRANSACTIONS) -> int:
    """Transactions after the mark that miss a required value."""
    mark = store.latest(LEDGER, "transaction_date") or _dt.datetime.fromisoformat(EPOCH)
    return loads.filter_after_mark(batch, mark).where(~loads.all_present(spec.required)).count()


def bootstrap_store(spark: SparkSession, root: str, tables: dict[str, str]) -> TableStore:
    """A store whose tables start as the given existing Parquet paths."""
    store = TableStore(spark, root)
    store.register_many(tables)
    return store


def create_tables(store: TableStore, specs=(TRANSACTIONS, ACCOUNTS, RUNS)) -> None:
    """Create the target tables, empty and typed, unless they exist."""
    for spec in specs:
        store.ensure(spec.name, spec.struct)
