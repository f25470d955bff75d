"""Read-only reports over one folder of ingestion tables.

Each function takes a session and the folder holding the tables (acct_feed,
acct_master, txn_feed, txn_ledger, txn_landing, run_log, branch_codes,
merchant_profiles as Parquet) and returns a lazy DataFrame.  The batch is
txn_feed / acct_feed; the targets are txn_ledger / acct_master.  `as_of` is the
clock of the run being checked.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit, balances, checks, generate, landing, loads, quality, reconcile
from ..schema import ACCOUNTS, TRANSACTIONS
from ..tables import Inputs

RUN_CLOCK = "2025-01-01 00:00:00"
TXN_VALUES = [c for c in TRANSACTIONS.file_names]


def _mark(inp: Inputs):
    """The target's mark as a fixed value for the whole report."""
    return loads.mark_value(inp.txn_ledger)


# --- quality profile of the transaction batch ---------------------------------


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_counts(Inputs(spark, folder).txn_feed)


def duplicate_id_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_id_count(Inputs(spark, folder).txn_feed)


def negative_amount_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_amount_count(Inputs(spark, folder).txn_feed)


def invalid_type_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_type_count(Inputs(spark, folder).txn_feed)


def future_dated_count(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    return quality.future_dated_count(Inputs(spark, folder).txn_feed, as_of)


def quality_report(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    return quality.quality_report(Inputs(spark, folder).txn_feed, as_of)


def quality_report_by_file(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    return quality.profile_by_file(Inputs(spark, folder).txn_feed, as_of)


def duplicate_id_detail(spark: SparkSession, folder: str) -> DataFrame:
    feed = Inputs(spark, folder).txn_feed
    return quality.duplicate_id_detail(feed, TXN_VALUES)


def account_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return quality.account_feed_quality(inp.acct_feed, inp.branch_codes, list(ACCOUNTS.required))


def ledger_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Invariants of the loaded ledger: unique ids, required values, widths,
    and no transaction dated after its own load."""
    return quality.ledger_integrity(Inputs(spark, folder).txn_ledger, TRANSACTIONS)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reconcile.row_counts(inp.txn_ledger, inp.acct_master)


# --- the load's decisions, without writing -------------------------------------


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    return loads.high_water_mark(Inputs(spark, folder).txn_ledger)


def filter_after_mark(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return loads.filter_after_mark(inp.txn_feed, _mark(inp)).select(
        "file_name", "line_no", "transaction_id", "transaction_date"
    )


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    feed = Inputs(spark, folder).txn_feed
    return reconcile.enforce_constraints(feed, TRANSACTIONS, loads.violations(TRANSACTIONS))


def dedupe_first_in_file(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    cands = loads.load_candidates(inp.txn_feed, _mark(inp), TRANSACTIONS)
    firsts = loads.first_per_key(cands.select("transaction_id", "file_name", "line_no"), "transaction_id")
    return firsts.select("transaction_id", "file_name", "line_no", F.col("n_rows").cast("long"))


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    feed = inp.txn_feed.select("transaction_id", "file_name", "line_no")
    return loads.insert_if_absent(feed, inp.txn_ledger, "transaction_id").select(
        "transaction_id", "file_name", "line_no"
    )


def incremental_load(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    inp = Inputs(spark, folder)
    return loads.rows_to_append(inp.txn_feed, inp.txn_ledger, TRANSACTIONS, as_of, _mark(inp))


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reconcile.rejected_rows(inp.txn_feed, _mark(inp), TRANSACTIONS)


def collapse_repeated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    feed = Inputs(spark, folder).acct_feed
    return loads.collapse_accounts(feed, ACCOUNTS).withColumn("n_rows", F.col("n_rows").cast("long"))


def upsert_accounts(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    inp = Inputs(spark, folder)
    merged = loads.upsert(inp.acct_master, loads.collapse_accounts(inp.acct_feed, ACCOUNTS), ACCOUNTS, as_of)
    return merged.select(*ACCOUNTS.names)


# --- reconciliation -------------------------------------------------------------


def load_breakdown_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """How today's load treats each batch file's rows."""
    inp = Inputs(spark, folder)
    return reconcile.load_breakdown_by_file(inp.txn_feed, inp.txn_ledger, TRANSACTIONS, _mark(inp))


def late_rows_skipped(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reconcile.late_rows_skipped(inp.txn_feed, inp.txn_ledger, _mark(inp))


def resent_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reconcile.resent_conflicts(inp.txn_feed, inp.txn_ledger, TRANSACTIONS)


def ignored_account_changes(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reconcile.ignored_account_changes(inp.acct_feed, inp.acct_master, ACCOUNTS)


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reconcile.orphan_transactions(inp.txn_feed, inp.acct_master, inp.acct_feed)


def account_identity_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reconcile.account_identity_mismatch(inp.txn_feed, inp.acct_master)


def unknown_branch_codes(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reconcile.unknown_branch_codes(inp.acct_master, inp.acct_feed, inp.txn_feed, inp.branch_codes)


def future_rows_blocking_mark(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    inp = Inputs(spark, folder)
    return reconcile.future_rows_blocking_mark(inp.txn_feed, inp.txn_ledger, TRANSACTIONS, as_of, _mark(inp))


def load_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.load_volume_by_day(Inputs(spark, folder).txn_ledger)


# --- balances -------------------------------------------------------------------


def running_balance(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    out = balances.running_balance(inp.txn_ledger, inp.acct_master)
    return out.select("transaction_id", "account_id", "transaction_date", "running_balance")


def account_closing_balance(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return balances.closing_balances(inp.txn_ledger, inp.acct_master)


# --- run history ----------------------------------------------------------------


def audit_issue_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_issue_lines(Inputs(spark, folder).run_log)


def latest_run_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return audit.latest_run_per_day(Inputs(spark, folder).run_log)


def run_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audit.run_status_summary(Inputs(spark, folder).run_log)


# --- landed files ---------------------------------------------------------------


def source_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files with their arrival, line count and byte size; fails, naming
    the path, when the landed-lines input is missing or empty."""
    from ..sources.files import require_inputs

    inp = Inputs(spark, folder)
    require_inputs(spark, [inp.path("txn_landing")])
    return landing.source_manifest(inp.txn_landing)


def validate_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    return landing.validate_file_headers(Inputs(spark, folder).txn_landing)


def parse_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    parsed = landing.parse_transaction_files(Inputs(spark, folder).txn_landing)
    return parsed.select(
        "file_name",
        "line_no",
        "error",
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount",
        "transaction_type",
        "merchant_state",
        "description",
        "balance_after",
        "status",
    )


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landing.quarantine_bad_lines(Inputs(spark, folder).txn_landing)


def apply_status_default(spark: SparkSession, folder: str) -> DataFrame:
    return landing.apply_status_default(Inputs(spark, folder).txn_landing)


def detect_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing.detect_redelivered_files(Inputs(spark, folder).txn_landing)


def account_balance_drift(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reconcile.account_balance_drift(inp.acct_feed, inp.acct_master, inp.txn_ledger, ACCOUNTS)


def audit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reconcile.audit_reconciliation(inp.run_log, inp.txn_ledger)


def measure_merchant_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Generator parameters per merchant category as the real ledger shows them."""
    return generate.measured_profiles(Inputs(spark, folder).txn_ledger)


INVALID = "Invalid {column} values: {n} rows"
# What a team checks in its deliveries beyond the standard profile.
DELIVERY_CHECKS = (
    (1, "txn_feed", "channel", "coalesce(channel not in ('EFTPOS', 'ATM', 'ONLINE', 'BPAY'), true)", INVALID),
    (2, "txn_feed", "status", "coalesce(status not in ('SETTLED', 'PENDING', 'DECLINED'), true)", INVALID),
    (3, "txn_feed", "amount", "amount < 0.50", "Amounts below 0.50: {n} rows"),
    (4, "acct_feed", "account_type", "coalesce(account_type not in ('SAVINGS', 'TRANSACTION', 'OFFSET'), true)", INVALID),
    (5, "acct_feed", "credit_limit", "credit_limit is not null and account_type is distinct from 'TRANSACTION'", "Unexpected {column} values: {n} rows"),
    (6, "acct_feed", "account_id", "repeated", "Duplicate {column}s: {n}"),
)


def custom_quality_checks(spark: SparkSession, folder: str, definitions: Iterable[tuple] = DELIVERY_CHECKS) -> DataFrame:
    """Profile both delivered files with checks given as data."""
    inp = Inputs(spark, folder)
    return checks.run_checks({"txn_feed": inp.txn_feed, "acct_feed": inp.acct_feed}, definitions)
