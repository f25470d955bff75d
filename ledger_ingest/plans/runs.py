"""The jobs run against one folder of delivered tables.

Each function takes a session and the folder holding the delivered tables.  It
opens a fresh table store in a new run folder under the cluster's shared folder
(spark.checkpoint.dir), starts the targets (txn_ledger, acct_master, run_log)
from the delivered Parquet files without copying them, runs the job, and
returns its result read back from what was published.  The delivered files are
never modified.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ts_literal
from ..functions.csv_text import csv_record
from ..operators import loads, quality
from ..schema import ACCOUNTS, RUNS, TRANSACTIONS
from ..sources.files import csv_export, csv_read_back, exported_records
from ..sources.handover import export_with_manifest
from ..sources.jdbc import read_mark
from ..sources.store import TableStore
from ..streaming.backlog import load_backlog
from ..tables import Inputs, new_run_folder
from . import jobs, relational
from .account_versions import account_versions, record_versions
from .corrections import REPLACED, apply_resent_versions, recover_rejected
from .month_ends import month_ends, refresh_month_ends, store_month_ends
from .reload import reload_loads

RUN_CLOCK = "2025-01-01 00:00:00"
DAG_ID = "ledger_daily_ingest"
TARGETS = ("txn_ledger", "acct_master", "run_log")


def open_run(spark: SparkSession, folder: str, label: str) -> tuple[Inputs, TableStore]:
    inp = Inputs(spark, folder)
    store = jobs.bootstrap_store(spark, new_run_folder(spark, label), {t: inp.path(t) for t in TARGETS})
    return inp, store


def _txn_counts(spark: SparkSession, res: jobs.TransactionLoad) -> DataFrame:
    return spark.createDataFrame(
        [
            (
                res.rows_read,
                res.skipped,
                res.rejected,
                res.batch_conflicts,
                res.target_conflicts,
                res.inserted,
                res.new_mark,
            )
        ],
        "rows_read long, skipped long, rejected long, batch_conflicts long, target_conflicts long, "
        "inserted long, new_mark timestamp_ntz",
    )


def daily_ingest(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """The whole daily run; returns the audit row it appended."""
    inp, store = open_run(spark, folder, "daily-ingest")
    run = jobs.daily_ingest(
        store,
        lambda: inp.txn_feed,
        lambda: inp.acct_feed,
        as_of,
        DAG_ID,
        input_paths=[inp.path("txn_feed"), inp.path("acct_feed")],
        raise_on_failure=False,
    )
    return run.audit


def load_transactions_job(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    inp, store = open_run(spark, folder, "load-transactions")
    return _txn_counts(spark, jobs.load_transactions(store, inp.txn_feed, as_of))


def load_transactions_job_with_quarantine(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Run the transaction load; returns its counts, one row each, and every rejected
    row as the quarantine table holds it (outcome 'quarantined')."""
    inp, store = open_run(spark, folder, "load-with-quarantine")
    res = jobs.load_transactions(store, inp.txn_feed, as_of, quarantine=True)
    names = ("rows_read", "skipped", "rejected", "batch_conflicts", "target_conflicts", "inserted")
    counts = spark.createDataFrame([(name, getattr(res, name)) for name in names], "outcome string, n long")
    aside = jobs.rejected_with_clock(inp.txn_feed.limit(0), TRANSACTIONS, None, as_of)
    if store.exists(jobs.QUARANTINE):
        aside = store.read(jobs.QUARANTINE)
    aside = aside.select(F.lit("quarantined").alias("outcome"), F.lit(1).cast("long").alias("n"), "*")
    return aside.unionByName(counts, allowMissingColumns=True)


def load_accounts_job(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    inp, store = open_run(spark, folder, "load-accounts")
    res = jobs.load_accounts(store, inp.acct_feed, as_of)
    return spark.createDataFrame(
        [(res.rows_read, res.rejected, res.keys_inserted, res.keys_updated, res.keys_kept, res.master_rows)],
        "rows_read long, rejected long, keys_inserted long, keys_updated long, keys_kept long, master_rows long",
    )


def quality_check_job(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """The warning-only profile as one row: total rows, issue count and text."""
    return quality.issues_from_profile(quality.batch_profile(Inputs(spark, folder).txn_feed, as_of))


def incremental_load(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Run the transaction load and return the rows it appended."""
    inp, store = open_run(spark, folder, "incremental-load")
    res = jobs.load_transactions(store, inp.txn_feed, as_of)
    if res.version_path is None:
        return spark.createDataFrame([], TRANSACTIONS.struct)
    return store.read_version_path(res.version_path).select(*TRANSACTIONS.names)


def backfill_transactions(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Load the batch without the mark; returns the rows appended."""
    inp, store = open_run(spark, folder, "backfill")
    res = jobs.load_transactions(store, inp.txn_feed, as_of, use_mark=False)
    if res.version_path is None:
        return spark.createDataFrame([], TRANSACTIONS.struct)
    return store.read_version_path(res.version_path).select(*TRANSACTIONS.names)


def load_landing_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed files in one run, each judged as if the files before it had been
    loaded first; returns one audit row per file."""
    inp, store = open_run(spark, folder, "landing-backlog")
    return load_backlog(store, inp.txn_landing)


def refresh_monthly_balances(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Store month-end balances, backfill the batch, and refresh what it changes; returns
    the balances afterwards with those first stored."""
    inp, store = open_run(spark, folder, "month-ends")
    store_month_ends(store)
    loaded = jobs.load_transactions(store, inp.txn_feed, as_of, use_mark=False)
    if loaded.version_path:
        refresh_month_ends(store, store.read_version_path(loaded.version_path))
    return month_ends(store).withColumnRenamed("first_closing", "before")


def reload_from_day(
    spark: SparkSession, folder: str, from_day: str = "2024-12-15", as_of: str = RUN_CLOCK
) -> DataFrame:
    """Take the loads since a day back out of the ledger, load the batch in their
    place, and return the ledger afterwards."""
    inp, store = open_run(spark, folder, "reload")
    reload_loads(store, inp.txn_feed, from_day, as_of)
    return store.read("txn_ledger").select(*TRANSACTIONS.names)


def apply_resent_changes(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Take over the values of transactions sent again; returns the ledger afterwards
    and which of its rows were replaced."""
    inp, store = open_run(spark, folder, "resent")
    ledger = [*TRANSACTIONS.names, F.coalesce("replaced", F.lit(False)).alias("replaced")]
    if not apply_resent_versions(store, inp.txn_feed, as_of):
        return store.read("txn_ledger").withColumn("replaced", F.lit(False)).select(*ledger)
    old = store.read(REPLACED).where(F.col("replaced_at") == ts_literal(as_of))
    marks = old.select("transaction_id", F.col("replaced_at").alias("loaded_at"), F.lit(True).alias("replaced")).distinct()
    return store.read("txn_ledger").join(marks, ["transaction_id", "loaded_at"], "left").select(*ledger)


def recover_rejected_rows(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Run the day's loads, then load the rejected transactions whose account is found
    by branch code and account number; returns what became of each rejected row."""
    inp, store = open_run(spark, folder, "recover")
    jobs.load_accounts(store, inp.acct_feed, as_of)
    jobs.load_transactions(store, inp.txn_feed, as_of, quarantine=True)
    if not store.exists(jobs.QUARANTINE):
        return spark.createDataFrame([], "file_name string, line_no long, transaction_id string, found_account string, outcome string")
    return recover_rejected(store, as_of).select("file_name", "line_no", "transaction_id", "found_account", "outcome")


def account_history(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Record the accounts file as new versions beside the master's; returns all versions."""
    inp, store = open_run(spark, folder, "account-history")
    record_versions(store, inp.acct_feed, as_of)
    return account_versions(store)


def upsert_accounts(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Run the account upsert and return the master snapshot it published."""
    inp, store = open_run(spark, folder, "upsert-accounts")
    jobs.load_accounts(store, inp.acct_feed, as_of)
    return store.read("acct_master").select(*ACCOUNTS.names)


def rerun_daily_ingest(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Run the transaction load, then run it again as a retry would; returns the
    ledger afterwards, which equals the ledger after one clean run."""
    inp, store = open_run(spark, folder, "rerun")
    jobs.load_transactions(store, inp.txn_feed, as_of)
    second = jobs.load_transactions(store, inp.txn_feed, as_of)
    if second.inserted != 0:
        raise RuntimeError(f"a rerun appended {second.inserted} rows")
    return store.read("txn_ledger").select(
        "transaction_id", "account_id", "transaction_date", "amount", "transaction_type", "status", "loaded_at"
    )


def catch_up_daily_runs(
    spark: SparkSession,
    folder: str,
    first_day: str = "2024-12-20",
    last_day: str = "2024-12-31",
) -> DataFrame:
    """Replay missed daily runs in date order.

    Run d loads the batch rows dated before d + 1 day, against the ledger as
    the earlier runs left it, so each run's mark comes from the runs before it.
    """
    inp, store = open_run(spark, folder, "catch-up")
    day = _dt.date.fromisoformat(first_day)
    end = _dt.date.fromisoformat(last_day)
    results = []
    while day <= end:
        cutoff = _dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time())
        batch = inp.txn_feed.where(F.col("transaction_date") < ts_literal(cutoff))
        res = jobs.load_transactions(store, batch, cutoff)
        results.append((day, res.mark, res.inserted))
        day += _dt.timedelta(days=1)
    return spark.createDataFrame(results, "run_day date, mark timestamp_ntz, inserted long")


def audit_run(spark: SparkSession, folder: str) -> DataFrame:
    """Append one audit row for a run that loaded 120 rows with two warnings;
    returns the run log afterwards."""
    inp, store = open_run(spark, folder, "audit")
    jobs.write_audit(
        store,
        DAG_ID,
        "2025-01-01",
        "2025-01-01 06:00:00",
        120,
        None,
        ["NULL values in amount: 2 rows", "Negative amounts: 1 rows"],
        False,
    )
    return store.read("run_log").select(*RUNS.names)


def rejected_rows(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Rows the load rejects for missing values, also written to a quarantine table."""
    inp, store = open_run(spark, folder, "rejected")
    mark = loads.mark_value(store.read("txn_ledger"))
    commit = store.append(jobs.QUARANTINE, jobs.rejected_with_clock(inp.txn_feed, TRANSACTIONS, mark, as_of))
    return store.read_version_path(commit.path).select("file_name", "line_no", "transaction_id", "missing")


def quarantine_bad_lines(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Bad landed lines with their reason, written to a side table with the clock."""
    from ..operators.landing import quarantine_bad_lines as bad_lines

    inp, store = open_run(spark, folder, "quarantine")
    rows = bad_lines(inp.txn_landing).withColumn("quarantined_at", ts_literal(as_of))
    commit = store.append("txn_landing_quarantine", rows)
    return store.read_version_path(commit.path).select("file_name", "line_no", "reason", "line")


def export_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger as CSV sorted by date and return the records read back from the file."""
    ledger = Inputs(spark, folder).txn_ledger.select(*TRANSACTIONS.names)
    return _exported(ledger, "transactions", ["transaction_date", "transaction_id"])


def export_ledger_with_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger as CSV files of 5,000 rows with a manifest, and return the manifest."""
    ledger = Inputs(spark, folder).txn_ledger.select(*TRANSACTIONS.names)
    return export_with_manifest(ledger, new_run_folder(spark, "handover"), ["transaction_date", "transaction_id"])


def export_accounts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the account master as CSV and return the records read back from the file."""
    return _exported(Inputs(spark, folder).acct_master.select(*ACCOUNTS.names), "accounts", ["account_id"])


def _exported(table: DataFrame, name: str, order: list[str]) -> DataFrame:
    spark = table.sparkSession
    out = f"{new_run_folder(spark, 'export')}/{name}"
    if not csv_export(table, out, order):
        return spark.createDataFrame([], "record_no long, record string")
    return exported_records(spark, out)


def csv_roundtrip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ledger, read it back with the declared schema, and list every
    transaction that came back different, missing or extra (expected: none)."""
    inp = Inputs(spark, folder)
    out = new_run_folder(spark, "roundtrip")
    ledger = inp.txn_ledger.select(*TRANSACTIONS.names)
    csv_export(ledger, f"{out}/transactions", ["transaction_date", "transaction_id"])
    back = csv_read_back(spark, f"{out}/transactions", TRANSACTIONS.struct)
    return compare_tables(ledger, back, TRANSACTIONS.key, TRANSACTIONS.names)


def compare_tables(original: DataFrame, copy: DataFrame, key: str, columns) -> DataFrame:
    """Keys whose row differs between two tables, or that only one holds."""
    a = original.select(*[F.col(c).alias(f"a_{c}") for c in columns], F.lit(True).alias("_a"))
    b = copy.select(*[F.col(c).alias(f"b_{c}") for c in columns], F.lit(True).alias("_b"))
    joined = a.join(b, F.col(f"a_{key}").eqNullSafe(F.col(f"b_{key}")), "full_outer")
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    problem = (
        F.when(F.col("_b").isNull(), F.lit("missing"))
        .when(F.col("_a").isNull(), F.lit("extra"))
        .when(differs, F.lit("changed"))
    )
    return joined.select(F.coalesce(F.col(f"a_{key}"), F.col(f"b_{key}")).alias(key), problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


# --- synthetic test data ----------------------------------------------------------

GENERATOR_SEED = 42


def generate_accounts(spark: SparkSession, folder: str, n: int = 100_000, seed: int = GENERATOR_SEED) -> DataFrame:
    """`n` synthetic accounts over the delivered branch lookup."""
    from ..operators.generate import generate_accounts as gen

    return gen(spark, Inputs(spark, folder).branch_codes, n, seed, RUN_CLOCK)


def generate_transactions(spark: SparkSession, folder: str, months: int = 6, seed: int = GENERATOR_SEED) -> DataFrame:
    """A synthetic history for every account of the delivered master."""
    from ..operators.generate import generate_transactions as gen

    inp = Inputs(spark, folder)
    return gen(inp.acct_master, inp.merchant_profiles, months, seed, RUN_CLOCK)


def generate_test_data(
    spark: SparkSession,
    folder: str,
    n_accounts: int = 500,
    months: int = 6,
    seed: int = GENERATOR_SEED,
) -> DataFrame:
    """Generate accounts and transactions, write them as the two headed CSV
    input files (transactions sorted by date) and return the summary row."""
    from ..operators.generate import generate_accounts as gen_accounts
    from ..operators.generate import generate_transactions as gen_txns
    from ..operators.generate import summary

    inp = Inputs(spark, folder)
    out = new_run_folder(spark, "generated")
    accounts = gen_accounts(spark, inp.branch_codes, n_accounts, seed, RUN_CLOCK)
    txns = gen_txns(accounts, inp.merchant_profiles, months, seed, RUN_CLOCK)
    csv_export(accounts, f"{out}/accounts", ["account_id"])
    csv_export(txns, f"{out}/transactions", ["transaction_date", "transaction_id"])
    return summary(spark.read.options(header="true").csv(f"{out}/accounts"),
                   spark.read.options(header="true", multiLine="true", escape='"').csv(f"{out}/transactions"))


# --- relational target ------------------------------------------------------------


def _embedded_database_url(label: str) -> str:
    """A private in-memory database inside this Spark application (embedded
    Derby); a deployment passes the URL of its own database instead."""
    import uuid

    return f"jdbc:derby:memory:{label}_{uuid.uuid4().hex[:10]};create=true"


def read_mark_jdbc(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """The mark of a relational ledger table, computed by the database."""
    url = url or _embedded_database_url("mark")
    relational.create_table(Inputs(spark, folder).txn_ledger, url, "TXN_LEDGER", TRANSACTIONS)
    return read_mark(spark, url, "TXN_LEDGER")


def write_transactions_jdbc(
    spark: SparkSession, folder: str, url: str | None = None, as_of: str = RUN_CLOCK
) -> DataFrame:
    """Append today's new transactions to a relational ledger table in pages of
    500 rows, with the mark read from the database; returns the table afterwards."""
    inp, url, table = Inputs(spark, folder), url or _embedded_database_url("ledger"), "TXN_LEDGER"
    relational.create_table(inp.txn_ledger, url, table, TRANSACTIONS)
    relational.append_transactions(inp.txn_feed, url, table, as_of)
    out = relational.read_rows(spark, url, table, TRANSACTIONS, split_by="transaction_date")
    return out.select(
        "transaction_id", "account_id", "transaction_date", "amount", "transaction_type", "status", "loaded_at"
    )


def write_accounts_jdbc(spark: SparkSession, folder: str, url: str | None = None, as_of: str = RUN_CLOCK) -> DataFrame:
    """Upsert the accounts file into a relational accounts table in pages of 1,000
    rows; returns the table afterwards."""
    inp, url, table = Inputs(spark, folder), url or _embedded_database_url("accounts"), "ACCOUNTS"
    relational.create_table(inp.acct_master, url, table, ACCOUNTS)
    relational.upsert_accounts(inp.acct_feed, url, table, as_of)
    return relational.read_rows(spark, url, table, ACCOUNTS, split_by="open_date")


def import_from_database(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Copy the tables of a relational installation into a table store; returns every
    copied row as a CSV record.  Without a URL, an embedded database is first filled with
    the folder's tables."""
    tables = {"transactions": (TRANSACTIONS, "transaction_date"), "accounts": (ACCOUNTS, "open_date"), "pipeline_runs": (RUNS, "run_date")}
    if url is None:
        url = _embedded_database_url("installation")
        for table, (spec, _) in tables.items():
            relational.create_table(getattr(Inputs(spark, folder), spec.name), url, table, spec)
    store = TableStore(spark, new_run_folder(spark, "import"))
    relational.copy_tables(store, url, tables)
    copies = [
        store.read(spec.name).select(
            F.lit(table).alias("table_name"),
            F.col(spec.names[0]).cast("string").alias("id"),
            csv_record([(name, spec.type_of(name).simpleString()) for name in spec.names], quote_empty=True).alias("record"),
        )
        for table, (spec, _) in tables.items()
    ]
    return copies[0].unionByName(copies[1]).unionByName(copies[2])


# --- streams ----------------------------------------------------------------------


def stream_quality_totals(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Read the transaction batch as a stream and keep its quality totals,
    exact duplicate ids included, across micro-batches."""
    from ..streaming.feed import parquet_stream, run_quality_stream

    root = new_run_folder(spark, "stream-quality")
    store = TableStore(spark, root)
    stream = parquet_stream(spark, Inputs(spark, folder).path("txn_feed"))
    return run_quality_stream(stream, store, f"{root}/checkpoint", as_of)


def stream_append_idempotent(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Stream the transaction batch into the ledger, then replay the whole
    stream from scratch; returns the rows appended (the replay adds none)."""
    from ..streaming.feed import appended_since, parquet_stream, run_append_stream

    inp, store = open_run(spark, folder, "stream-append")
    start = store.version("txn_ledger")
    path = inp.path("txn_feed")
    run_append_stream(parquet_stream(spark, path), store, f"{store.root}/checkpoint", as_of)
    after_first = store.version("txn_ledger")
    run_append_stream(parquet_stream(spark, path), store, f"{store.root}/checkpoint-replay", as_of)
    if store.version("txn_ledger") != after_first:
        raise RuntimeError("a replayed stream appended rows")
    return appended_since(store, "txn_ledger", start).select(
        "transaction_id", "account_id", "transaction_date", "amount", "transaction_type", "status", "loaded_at"
    )
