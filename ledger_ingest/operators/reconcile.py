"""Reconciliation reports between a batch, the targets and the lookups.

These surface what the warning-only load lets through silently: rows the mark
drops, re-sent transactions with other values, account changes the upsert
ignores, transactions naming unknown accounts or branches, and future-dated rows
that would move the mark past the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import all_present, names_where, ts_literal
from ..schema import MONEY_SUM, TableSpec
from .loads import FILE_ORDER, after_mark, first_per_key, rows_to_append


def late_rows_skipped(batch: DataFrame, target: DataFrame, mark: object, key: str = "transaction_id") -> DataFrame:
    """Per day: batch rows at or before the mark whose id the target never saw
    (or that have no id).  Exact repeats count each time."""
    late = batch.where(~after_mark("transaction_date", mark))
    unseen = late.join(target.select(key), key, "left_anti")
    return unseen.groupBy(F.to_date("transaction_date").alias("txn_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("distinct_ids"),
        F.sum("amount").cast(MONEY_SUM).alias("amount_total"),
    )


def resent_conflicts(batch: DataFrame, target: DataFrame, spec: TableSpec) -> DataFrame:
    """Batch rows re-sending a target transaction with other values, listing the
    differing columns in table order (nulls equal, text exact)."""
    key = spec.key
    values = [c for c in spec.file_names if c != key]
    # The target travels as its key and a 64-bit print per value, never at full width.
    tgt = target.select(key, *[F.xxhash64(c).alias(f"_t_{c}") for c in values])
    joined = batch.where(F.col(key).isNotNull()).join(tgt, key)
    changed = names_where([(c, F.xxhash64(c) != F.col(f"_t_{c}")) for c in values])
    return joined.select("file_name", "line_no", key, changed.alias("changed")).where(F.size("changed") > 0)


def ignored_account_changes(feed: DataFrame, master: DataFrame, spec: TableSpec) -> DataFrame:
    """Accounts whose first complete feed row differs from the master in a
    column the upsert leaves alone."""
    key = spec.key
    compared = ("customer_id", "bsb", "account_number", "account_type", "open_date", "credit_limit")
    firsts = first_per_key(feed.where(all_present(spec.required)), key, FILE_ORDER, count_as=None)
    m = master.select(key, *[F.col(c).alias(f"_m_{c}") for c in compared])
    joined = firsts.join(m, key, "inner")
    changed = names_where([(c, ~F.col(c).eqNullSafe(F.col(f"_m_{c}"))) for c in compared])
    return joined.select(key, changed.alias("changed")).where(F.size("changed") > 0)


def orphan_transactions(batch: DataFrame, master: DataFrame, feed: DataFrame) -> DataFrame:
    """Batch rows naming an account neither the master nor the accounts file knows."""
    known = master.select("account_id").unionByName(feed.select("account_id")).where(
        F.col("account_id").isNotNull()
    ).distinct()
    rows = batch.where(F.col("account_id").isNotNull())
    return rows.join(known, "account_id", "left_anti").select(
        "file_name", "line_no", "transaction_id", "account_id"
    )


def account_identity_mismatch(batch: DataFrame, master: DataFrame) -> DataFrame:
    """Batch rows whose copied bsb or account number differs from their account's master row."""
    m = master.select(
        "account_id",
        F.col("bsb").alias("master_bsb"),
        F.col("account_number").alias("master_account_number"),
    )
    joined = batch.where(F.col("account_id").isNotNull()).join(m, "account_id")
    differs = ~F.col("bsb").eqNullSafe(F.col("master_bsb")) | ~F.col("account_number").eqNullSafe(
        F.col("master_account_number")
    )
    return joined.where(differs).select(
        "file_name", "line_no", "account_id", "bsb", "account_number", "master_bsb", "master_account_number"
    )


def unknown_branch_codes(master: DataFrame, feed: DataFrame, batch: DataFrame, branches: DataFrame) -> DataFrame:
    """Branch codes in use that the lookup lacks, with accounts and transactions using each.

    Every input is reduced to per-code counts first, so only small aggregates meet.
    """
    accounts = (
        master.select("bsb", "account_id")
        .unionByName(feed.select("bsb", "account_id"))
        .where(F.col("bsb").isNotNull())
        .groupBy("bsb")
        .agg(F.count_distinct("account_id").alias("accounts"))
    )
    txns = batch.where(F.col("bsb").isNotNull()).groupBy("bsb").agg(F.count(F.lit(1)).alias("transactions"))
    used = accounts.join(txns, "bsb", "full_outer")
    codes = branches.select("bsb").where(F.col("bsb").isNotNull()).distinct()
    return used.join(codes, "bsb", "left_anti").select(
        "bsb",
        F.coalesce(F.col("accounts"), F.lit(0)).cast("long").alias("accounts"),
        F.coalesce(F.col("transactions"), F.lit(0)).cast("long").alias("transactions"),
    )


def future_rows_blocking_mark(
    batch: DataFrame, target: DataFrame, spec: TableSpec, as_of: object, mark: object
) -> DataFrame:
    """Rows today's load would append that are dated after the clock, with how
    many whole days ahead they are."""
    appended = rows_to_append(batch, target, spec, as_of, mark)
    clock = ts_literal(as_of)
    return appended.where(F.col("transaction_date") > clock).select(
        "transaction_id",
        "transaction_date",
        F.timestamp_diff("DAY", clock, F.col("transaction_date")).cast("int").alias("days_ahead"),
    )


def load_volume_by_day(target: DataFrame) -> DataFrame:
    """What each earlier load appended, per calendar day of loaded_at."""
    return target.groupBy(F.to_date("loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").cast(MONEY_SUM).alias("amount_total"),
        F.min("transaction_date").alias("first_txn"),
        F.max("transaction_date").alias("last_txn"),
        F.count_distinct("account_id").alias("accounts"),
    )


def rejected_rows(batch: DataFrame, mark: object, spec: TableSpec) -> DataFrame:
    """Rows after the mark missing a required value, naming the missing columns."""
    checked = [c for c in spec.required if c != "transaction_date"]
    rows = batch.where(after_mark("transaction_date", mark)).where(~all_present(checked))
    missing = names_where([(c, F.col(c).isNull()) for c in checked])
    return rows.select("file_name", "line_no", spec.key, missing.alias("missing"))


def enforce_constraints(batch: DataFrame, spec: TableSpec, violations_col) -> DataFrame:
    """Rows with at least one violation and the list of them."""
    return batch.select("file_name", "line_no", violations_col.alias("violations")).where(F.size("violations") > 0)


def row_counts(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions, accounts and the floored average per account (null with no accounts)."""
    n_acc = accounts.agg(F.count(F.lit(1))).scalar()
    return txns.agg(F.count(F.lit(1)).alias("transactions")).select(
        F.col("transactions").cast("long"),
        n_acc.cast("long").alias("accounts"),
        F.when(n_acc > 0, F.floor(F.col("transactions") / n_acc)).cast("long").alias("avg_per_account"),
    )


def load_breakdown_by_file(batch: DataFrame, target: DataFrame, spec: TableSpec, mark: object) -> DataFrame:
    """Per batch file: how today's load treats its rows (skipped, rejected,
    conflicting with an earlier batch row or with the target, inserted), so a
    bad delivery can be traced to its file.  The counts of a file add up to its
    rows; a repeated id is charged to the file of the later row.
    """
    key = spec.key
    after = F.coalesce(after_mark("transaction_date", mark), F.lit(False))
    complete = all_present(spec.required)
    stage = F.when(~after, F.lit("skipped")).when(~complete, F.lit("rejected")).otherwise(F.lit("candidate"))
    tagged = batch.select(key, "file_name", "line_no", stage.alias("_stage"))
    # Candidates collapse to one row per (id, position) first: copies share a position.
    positions = (
        tagged.where(F.col("_stage") == "candidate")
        .groupBy(key, "file_name", "line_no")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    firsts = positions.groupBy(key).agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
    known = firsts.select(key).join(target.select(key), key, "left_semi").withColumn("_known", F.lit(True))
    firsts = firsts.join(known, key, "left")
    ranked = positions.join(firsts, key)
    is_first = (F.col("_first.file_name") == F.col("file_name")) & (F.col("_first.line_no") == F.col("line_no"))
    in_target = F.coalesce(F.col("_known"), F.lit(False))
    per_position = ranked.select(
        "file_name",
        F.when(is_first & ~in_target, 1).otherwise(0).alias("inserted"),
        F.when(is_first & in_target, 1).otherwise(0).alias("target_conflicts"),
        (F.col("_copies") - F.when(is_first, 1).otherwise(0)).alias("batch_conflicts"),
    )
    candidate_counts = per_position.groupBy("file_name").agg(
        F.sum("batch_conflicts").cast("long").alias("batch_conflicts"),
        F.sum("target_conflicts").cast("long").alias("target_conflicts"),
        F.sum("inserted").cast("long").alias("inserted"),
    )
    stage_counts = tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col("_stage") == "skipped", 1)).alias("skipped"),
        F.count(F.when(F.col("_stage") == "rejected", 1)).alias("rejected"),
    )
    joined = stage_counts.join(candidate_counts, "file_name", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "file_name",
        "rows_read",
        "skipped",
        "rejected",
        F.coalesce("batch_conflicts", zero).alias("batch_conflicts"),
        F.coalesce("target_conflicts", zero).alias("target_conflicts"),
        F.coalesce("inserted", zero).alias("inserted"),
    )


def account_balance_drift(feed: DataFrame, master: DataFrame, ledger: DataFrame, spec: TableSpec) -> DataFrame:
    """Accounts whose newly delivered balance is not their earlier balance plus their
    ledger transactions (credits add, everything else subtracts)."""
    stated = feed.where(all_present(spec.required)).groupBy("account_id").agg(
        F.max_by("balance", F.struct(*FILE_ORDER)).alias("stated")
    )
    credit = F.upper(F.trim("transaction_type")) == "CREDIT"
    signed = F.when(F.coalesce(credit, F.lit(False)), F.col("amount")).otherwise(-F.col("amount"))
    moved = ledger.groupBy("account_id").agg(F.sum(signed).alias("moved"))
    expected = (F.col("balance") + F.coalesce("moved", F.lit(0).cast(MONEY_SUM))).cast(MONEY_SUM)
    joined = stated.join(master.select("account_id", "balance"), "account_id").join(moved, "account_id", "left")
    return (
        joined.select("account_id", "stated", expected.alias("expected"))
        .withColumn("drift", (F.col("stated") - F.col("expected")).cast(MONEY_SUM))
        .where("drift != 0")
    )


def audit_reconciliation(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per calendar day, also days without runs: logged runs and rows against the rows
    the ledger received."""
    finished = F.col("status").isin("SUCCESS", "SUCCESS_WITH_WARNINGS")
    logged = runs.groupBy(F.col("run_date").alias("day")).agg(
        F.count("*").alias("runs"), F.count_if(finished).alias("finished"), F.sum("rows_ingested").alias("logged")
    )
    loaded = ledger.groupBy(F.to_date("loaded_at").alias("day")).agg(F.count("*").alias("loaded"))
    known = logged.select("day").unionByName(loaded.select("day"))
    days = known.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    met = days.join(logged, "day", "left").join(loaded, "day", "left")
    return met.select(
        "day", count("runs").alias("runs"), count("finished").alias("finished"), (count("finished") == 0).alias("missed"),
        count("logged").alias("logged"), count("loaded").alias("loaded"), (count("loaded") - count("logged")).alias("gap"),
    )
