"""Operators on small hand-built tables, including odd rows (nulls, repeats,
case and spacing variants, a dominant key).  All values are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from decimal import Decimal

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledger_ingest.functions.csv_text import csv_fields
from ledger_ingest.operators import joins, loads, quality
from ledger_ingest.operators.generate import generate_accounts
from ledger_ingest.plans import jobs
from ledger_ingest.schema import ACCOUNTS, TRANSACTIONS
from ledger_ingest.sources.files import number_rows, text_lines
from ledger_ingest.sources.store import TableStore

from .conftest import data_dir

TXN_DDL = ", ".join(f"{n} {t.simpleString()}" for n, t in TRANSACTIONS.columns if n != "loaded_at")
FEED_DDL = TXN_DDL + ", file_name string, line_no bigint"
TS = dt.datetime


def txn(tid, acct="ACC1", date=TS(2024, 12, 21), amount="10.00", ttype="DEBIT", file="f1.csv", line=2, **kw):
    row = {
        "transaction_id": tid,
        "account_id": acct,
        "bsb": kw.get("bsb", "062-001"),
        "account_number": kw.get("account_number", "0012345678"),
        "transaction_date": date,
        "amount": None if amount is None else Decimal(amount),
        "transaction_type": ttype,
        "merchant_name": kw.get("merchant_name", "Shop"),
        "merchant_category": "Retail",
        "merchant_state": "NSW",
        "description": kw.get("description", "Shop - EFTPOS"),
        "balance_after": Decimal("100.00"),
        "channel": "EFTPOS",
        "status": kw.get("status", "SETTLED"),
        "file_name": file,
        "line_no": line,
    }
    return row


def feed_df(spark, rows):
    cols = [c.split(" ")[0] for c in FEED_DDL.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], FEED_DDL)


def ledger_df(spark, rows, loaded=TS(2024, 12, 20, 6)):
    feed = feed_df(spark, rows).drop("file_name", "line_no")
    return feed.withColumn("loaded_at", F.lit(loaded.isoformat(sep=" ")).cast("timestamp_ntz"))


# --- CSV text -------------------------------------------------------------------

field_text = st.text(alphabet=st.sampled_from(list('ab ,"xé\t1')), max_size=8)


@settings(max_examples=60, deadline=None)
@given(st.lists(field_text, min_size=1, max_size=6))
def test_csv_fields_read_what_a_csv_writer_wrote(spark, fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    line = buf.getvalue()
    got = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line")).alias("f")).first()["f"]
    assert got == [f if f != "" else None for f in fields]


def test_text_lines_numbers_every_line_across_splits(spark, scratch_dir):
    path = os.path.join(scratch_dir, "landing")
    os.makedirs(path)
    expected = {}
    for name, n in (("big.csv", 5000), ("small.csv", 3), ("header_only.csv", 1)):
        lines = [f"{name}-line-{i},é,\"q\"" for i in range(1, n + 1)]
        with open(os.path.join(path, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\r\n".join(lines) + "\r\n")
        expected.update({(name, i + 1): line for i, line in enumerate(lines)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = {(r.file_name, r.line_no): r.line for r in text_lines(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


# --- ordering and running sums ----------------------------------------------------


def balance_rows(spark, count, start=0):
    """Made-up transactions of which two fifths belong to one account."""
    rows = []
    for i in range(start, start + count):
        acct = "HOT" if i % 5 < 2 else f"A{i % 37}"
        rows.append((f"t{i:05d}", acct, TS(2024, 1, 1) + dt.timedelta(hours=(i * 7919) % 9000), Decimal(i % 13), ("CREDIT", " credit ", "DEBIT")[i % 3]))
    return rows, spark.createDataFrame(rows, "transaction_id string, account_id string, transaction_date timestamp_ntz, amount decimal(12,2), transaction_type string")


OPENINGS = {"HOT": 1000, "A3": -50}


def test_running_balance_matches_brute_force_with_a_dominant_key(spark, capsys):
    from ledger_ingest.operators.balances import running_balance

    rows, txns = balance_rows(spark, 3000)
    accounts = spark.createDataFrame([(k, Decimal(v)) for k, v in OPENINGS.items()], "account_id string, balance decimal(12,2)")
    balances, want = dict(OPENINGS), {}
    for i, acct, _, amount, kind in sorted(rows, key=lambda r: (r[2], r[0])):
        balances[acct] = want[i] = balances.get(acct, 0) + (amount if kind.strip().upper() == "CREDIT" else -amount)
    found = running_balance(txns, accounts)
    found.explain("formatted")
    plan = capsys.readouterr().out
    assert {r.transaction_id: r.running_balance for r in found.collect()} == want
    exchanges = [block for block in plan.split("\n\n") if ") Exchange\n" in block and "transaction_id" in block]
    assert len(exchanges) == 1


def test_refreshed_month_ends_equal_a_computation_from_scratch(spark):
    from ledger_ingest.operators.balances import monthly_balances, refreshed_balances

    (_, old), (_, new) = balance_rows(spark, 500), balance_rows(spark, 25, start=7000)
    new = new.where("account_id <> 'A5'")
    accounts = spark.createDataFrame([(k, Decimal(v)) for k, v in OPENINGS.items()], "account_id string, balance decimal(12,2)")

    def as_dict(df):
        return {(r.account_id, r.month): (r.transactions, r.closing) for r in df.collect()}

    stored, changed = as_dict(monthly_balances(old, accounts)), as_dict(refreshed_balances(monthly_balances(old, accounts), new, accounts))
    assert stored | changed == as_dict(monthly_balances(old.union(new), accounts))
    first = {r.account_id: r.first for r in new.groupBy("account_id").agg(F.trunc(F.min("transaction_date").cast("date"), "month").alias("first")).collect()}
    assert all(month >= first[account] for account, month in changed)


def test_number_rows_gives_a_gapless_total_order(spark):
    df = spark.range(2500).select(((F.col("id") * 7) % 2500).alias("x"), F.lit("r").alias("y"))
    out = number_rows(df, ["x"], start=2, name="n").select("x", "n").collect()
    assert sorted((r.x + 2, r.n) for r in out) == [(i + 2, i + 2) for i in range(2500)]


# --- first row wins, insert if absent ----------------------------------------------


def test_first_per_key_follows_file_order_not_dates(spark):
    rows = [
        txn("T1", date=TS(2024, 12, 22), file="a.csv", line=5),
        txn("T1", date=TS(2024, 12, 21), file="a.csv", line=9),  # later line, earlier date
        txn("T1", date=TS(2024, 12, 23), file="b.csv", line=2),
        txn("T2", file="a.csv", line=3),
        txn("T2", file="a.csv", line=3),  # exact repeat
        txn("t2 ", file="a.csv", line=4),  # another key: ids compare exactly
    ]
    out = loads.first_per_key(feed_df(spark, rows), "transaction_id").collect()
    got = {r.transaction_id: (r.file_name, r.line_no, r.n_rows) for r in out}
    assert got == {"T1": ("a.csv", 5, 3), "T2": ("a.csv", 3, 2), "t2 ": ("a.csv", 4, 1)}


def test_insert_if_absent_never_touches_known_keys(spark):
    ledger = ledger_df(spark, [txn("T1", amount="1.00")])
    feed = feed_df(spark, [txn("T1", amount="9.99"), txn("T3", line=3), txn(None, line=4)])
    got = {r.transaction_id for r in loads.insert_if_absent(feed, ledger, "transaction_id").collect()}
    assert got == {"T3"}


# --- the transaction load on a store ----------------------------------------------


def _store(spark, scratch_dir, ledger_rows):
    from ledger_ingest.plans.jobs import bootstrap_store

    path = os.path.join(scratch_dir, "ledger0")
    ledger_df(spark, ledger_rows).write.parquet(path)
    return bootstrap_store(spark, os.path.join(scratch_dir, "store"), {"txn_ledger": path})


def test_load_counts_add_up_and_a_rerun_inserts_nothing(spark, scratch_dir):
    from ledger_ingest.plans.jobs import load_transactions

    ledger = [txn("L1", date=TS(2024, 12, 20, 12)), txn("L2", date=TS(2024, 12, 19))]
    mark = TS(2024, 12, 20, 12)
    feed = [
        txn("N1", date=mark + dt.timedelta(seconds=1), line=2),
        txn("N1", date=mark + dt.timedelta(hours=1), line=3),  # batch conflict
        txn("L2", date=mark + dt.timedelta(hours=2), line=4),  # target conflict with a later date
        txn("N2", date=mark, line=5),  # equal to the mark: skipped
        txn("N3", date=None, line=6),  # undated: skipped
        txn("N4", date=TS(2024, 12, 1), line=7),  # late: skipped
        txn("N5", amount=None, date=mark + dt.timedelta(hours=3), line=8),  # rejected
        txn(None, date=mark + dt.timedelta(hours=3), line=9),  # rejected
        txn("N6", amount="-5.00", ttype="debit ", date=TS(2031, 1, 1), line=10),  # loaded as is
        txn("N7", date=mark + dt.timedelta(days=1), line=11),
        txn("N7", date=mark + dt.timedelta(days=1), line=11),  # exact repeat: a batch conflict
        txn("N8", amount="0.00", date=mark + dt.timedelta(days=2), line=12),
    ]
    store = _store(spark, scratch_dir, ledger)
    batch = feed_df(spark, feed)
    res = load_transactions(store, batch, "2025-01-01 00:00:00")
    assert (res.rows_read, res.skipped, res.rejected, res.batch_conflicts, res.target_conflicts, res.inserted) == (
        12, 3, 2, 2, 1, 4
    )
    assert res.new_mark == TS(2031, 1, 1)
    table = store.read("txn_ledger")
    assert {r.transaction_id for r in table.collect()} == {"L1", "L2", "N1", "N6", "N7", "N8"}
    n1 = table.where("transaction_id = 'N1'").first()
    assert n1.transaction_date == mark + dt.timedelta(seconds=1)
    assert n1.loaded_at == TS(2025, 1, 1)
    again = load_transactions(store, batch, "2025-01-01 00:00:00")
    assert again.inserted == 0 and again.version_path is None
    assert store.read("txn_ledger").count() == 6


def test_a_future_row_moves_the_mark_and_blocks_later_real_rows(spark, scratch_dir):
    from ledger_ingest.plans.jobs import load_transactions

    store = _store(spark, scratch_dir, [txn("L1", date=TS(2024, 12, 20))])
    first = feed_df(spark, [txn("F1", date=TS(2030, 1, 1)), txn("R1", date=TS(2024, 12, 21), line=3)])
    assert load_transactions(store, first, "2025-01-01 00:00:00").inserted == 2
    later = feed_df(spark, [txn("R2", date=TS(2024, 12, 22))])
    res = load_transactions(store, later, "2025-01-01 00:00:00")
    assert res.mark == TS(2030, 1, 1) and res.inserted == 0 and res.skipped == 1


def test_an_over_long_value_fails_the_load_without_writing(spark, scratch_dir):
    from ledger_ingest.plans.jobs import LoadError, load_transactions

    store = _store(spark, scratch_dir, [txn("L1", date=TS(2024, 12, 20))])
    batch = feed_df(spark, [txn("X1", merchant_name="M" * 101), txn("X2", line=3)])
    with pytest.raises(LoadError):
        load_transactions(store, batch, "2025-01-01 00:00:00")
    assert store.read("txn_ledger").count() == 1


def test_account_load_and_stream_append_refuse_over_long_text(spark, scratch_dir):
    from ledger_ingest.plans.jobs import LoadError, load_accounts
    from ledger_ingest.streaming.feed import append_batch

    store = _store(spark, scratch_dir, [txn("L1", date=TS(2024, 12, 20))])
    accounts = spark.read.parquet(os.path.join(data_dir("sf0.001"), "acct_feed.parquet"))
    with pytest.raises(LoadError):
        load_accounts(store, accounts.withColumn("account_id", F.rpad("account_id", 60, "x")), "2025-01-01 00:00:00")
    with pytest.raises(LoadError):
        append_batch(store, feed_df(spark, [txn("T" * 60)]), 0, "2025-01-01 00:00:00")


def test_a_missing_input_leaves_one_failed_audit_row(spark, scratch_dir):
    from ledger_ingest.__main__ import main

    store = os.path.join(scratch_dir, "store")
    missing = os.path.join(scratch_dir, "nothing")
    with pytest.raises(Exception, match="nothing"):
        main(["daily", "--transactions", missing, "--accounts", missing, "--store", store, "--as-of", "2025-01-01 00:00:00"])
    assert [r.status for r in TableStore(spark, store).read("run_log").collect()] == ["FAILED"]


@pytest.mark.parametrize("bad", [("2024-12-21 10:00:00", "21/12/2024 10:00"), (",10.00,", ",99999999999999.00,")])
def test_a_csv_value_that_does_not_convert_fails_the_run_before_any_load(spark, scratch_dir, bad):
    """The second file row is broken on purpose."""
    from ledger_ingest.__main__ import main
    from ledger_ingest.sources.files import csv_export

    rows = feed_df(spark, [txn("A1", date=TS(2024, 12, 21, 10)), txn("A2", date=TS(2024, 12, 22, 10))])
    folder, store = os.path.join(scratch_dir, "txns"), os.path.join(scratch_dir, "store")
    csv_export(rows.select(*TRANSACTIONS.file_names), folder, ["transaction_id"])
    accounts = spark.read.parquet(os.path.join(data_dir("sf0.001"), "acct_master.parquet")).select(*ACCOUNTS.file_names)
    csv_export(accounts, os.path.join(scratch_dir, "accts"), ["account_id"])
    changed = 0
    for name in os.listdir(folder):
        path = os.path.join(folder, name)
        if name.startswith("part-"):
            with open(path, encoding="utf-8", newline="") as file:
                text = file.read()
            changed += bad[0] in text
            os.makedirs(os.path.join(scratch_dir, "broken"), exist_ok=True)
            with open(os.path.join(scratch_dir, "broken", f"{name}.csv"), "w", encoding="utf-8", newline="") as file:
                file.write(text.replace(*bad, 1))
    assert changed
    with pytest.raises(Exception, match="cannot hold"):
        main(["daily", "--transactions", os.path.join(scratch_dir, "broken"), "--accounts", os.path.join(scratch_dir, "accts"),
              "--store", store, "--as-of", "2025-01-01 00:00:00"])
    tables = TableStore(spark, store)
    assert [r.status for r in tables.read("run_log").collect()] == ["FAILED"]
    assert tables.read("txn_ledger").count() == 0


def test_a_cluster_session_must_name_its_shared_folder():
    from types import SimpleNamespace

    from ledger_ingest.tables import shared_folder

    session = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_a_write_that_is_never_published_stays_invisible(spark, scratch_dir):
    store = _store(spark, scratch_dir, [txn("L1", date=TS(2024, 12, 20))])
    staged = store.stage("txn_ledger", ledger_df(spark, [txn("CRASH")]))
    assert os.path.isdir(staged)
    assert [r.transaction_id for r in store.read("txn_ledger").collect()] == ["L1"]


# --- upsert -------------------------------------------------------------------------


def test_upsert_inserts_new_refreshes_known_and_keeps_the_rest(spark):
    acct_ddl = ", ".join(f"{n} {t.simpleString()}" for n, t in ACCOUNTS.columns)
    master = spark.createDataFrame(
        [
            ("A1", "C1", "062-001", "0000000001", "SAVINGS", dt.date(2020, 1, 1), Decimal("10.00"), None, TS(2024, 1, 1)),
            ("A2", "C2", "062-002", "0000000002", "TRANSACTION", dt.date(2020, 1, 2), Decimal("20.00"),
             Decimal("2000.00"), TS(2024, 1, 1)),
        ],
        acct_ddl,
    )
    feed_ddl = ", ".join(f"{n} {t.simpleString()}" for n, t in ACCOUNTS.columns if n != "loaded_at")
    feed = spark.createDataFrame(
        [
            ("A1", "C9", "999-999", "0000000009", "OFFSET", dt.date(2021, 1, 1), Decimal("11.00"), Decimal("5.00"),
             "f.csv", 2),
            ("A3", "C3", "062-003", "0000000003", "savings ", dt.date(2020, 1, 3), Decimal("30.00"), None, "f.csv", 3),
            ("A3", "C3", "062-003", "0000000003", "OFFSET", dt.date(2020, 1, 3), Decimal("33.00"), None, "f.csv", 4),
            ("A4", None, "062-004", "0000000004", "SAVINGS", dt.date(2020, 1, 4), Decimal("40.00"), None, "f.csv", 5),
        ],
        feed_ddl + ", file_name string, line_no bigint",
    )
    merged = loads.upsert(master, loads.collapse_accounts(feed, ACCOUNTS), ACCOUNTS, "2025-01-01 00:00:00")
    got = {r.account_id: r for r in merged.collect()}
    assert set(got) == {"A1", "A2", "A3"}
    assert got["A1"].customer_id == "C1" and got["A1"].balance == Decimal("11.00")
    assert got["A1"].credit_limit is None and got["A1"].loaded_at == TS(2025, 1, 1)
    assert got["A2"].loaded_at == TS(2024, 1, 1) and got["A2"].balance == Decimal("20.00")
    assert got["A3"].account_type == "savings " and got["A3"].balance == Decimal("33.00")
    counts = loads.upsert_counts(merged).first()
    assert (counts.keys_inserted, counts.keys_updated, counts.keys_kept, counts.master_rows) == (1, 1, 1, 3)


# --- joins, quality, generator --------------------------------------------------------


def test_keys_absent_from_the_target_are_the_same_at_every_size(spark):
    batch = spark.createDataFrame([(f"K{i}", i) for i in range(20)], "k string, v long")
    target = spark.createDataFrame([(f"K{i}",) for i in range(0, 40, 2)], "k string")
    for rows in (None, 20, joins.BROADCAST_ROWS + 1):
        assert {r.v for r in joins.absent_from_target(batch, target, "k", rows).collect()} == set(range(1, 20, 2))


def test_quality_report_messages_and_order(spark):
    rows = [
        txn("T1", ttype="debit"),
        txn("T1", line=3, amount="-1.00"),
        txn(None, line=4, ttype=None),
        txn(None, line=5, date=TS(2025, 1, 1, 0, 0, 1)),
        txn("T2", line=6, ttype="CREDIT "),
    ]
    report = quality.quality_report(feed_df(spark, rows), "2025-01-01 00:00:00").orderBy("ordinal").collect()
    assert [r.message for r in report] == [
        "NULL values in transaction_id: 2 rows",
        "NULL values in transaction_type: 1 rows",
        "Duplicate transaction_ids: 2",
        "Negative amounts: 1 rows",
        "Invalid transaction_type values: 3 rows",
        "Future-dated transactions: 1 rows",
    ]


def test_generated_accounts_do_not_depend_on_partitioning(spark):
    branches = spark.read.parquet(os.path.join(data_dir("sf0.001"), "branch_codes.parquet"))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = generate_accounts(spark, branches.repartition(5), 2000, 7, "2025-01-01 00:00:00").collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = generate_accounts(spark, branches.coalesce(1), 2000, 7, "2025-01-01 00:00:00").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(a) == sorted(b)
    assert len({r.account_id for r in a}) == 2000
    codes = {r.bsb for r in branches.collect()}
    assert all(r.bsb in codes for r in a)
    assert all((r.credit_limit is not None) == (r.account_type == "TRANSACTION") for r in a)


# --- files: scan, export, round trip ------------------------------------------------


def test_conform_defaults_and_constraints(spark):
    from ledger_ingest.operators.conform import apply_defaults, conform, enforce_constraints, unconvertible

    text = spark.createDataFrame(
        [
            ("T1", "A1", "062-001", "0012345678", "2024-12-21 10:00:00", "1.005", "DEBIT", "f.csv", 2),
            ("T2", "A1", "062-001", "0012345678", "2024-02-30 10:00:00", "abc", "DEBIT", "f.csv", 3),
            ("T3", None, "062-0011", "0012345678", "2024-12-21 10:00:00", "2", "DEBIT", "f.csv", 4),
        ],
        "transaction_id string, account_id string, bsb string, account_number string, transaction_date string, "
        "amount string, transaction_type string, file_name string, line_no bigint",
    )
    assert {r.transaction_id for r in unconvertible(text, TRANSACTIONS).collect()} == {"T2"}
    typed = apply_defaults(conform(text, TRANSACTIONS), TRANSACTIONS, "2025-01-01 00:00:00")
    rows = {r.transaction_id: r for r in typed.collect()}
    assert rows["T1"].amount == Decimal("1.01") and rows["T1"].status == "SETTLED"
    assert rows["T1"].account_number == "0012345678"
    assert rows["T1"].loaded_at == TS(2025, 1, 1)
    assert rows["T2"].transaction_date is None and rows["T2"].amount is None
    valid, broken = enforce_constraints(typed, TRANSACTIONS)
    assert {r.transaction_id for r in valid.collect()} == {"T1"}
    assert {r.transaction_id: r.violations for r in broken.collect()} == {
        "T2": ["transaction_date:null", "amount:null"],
        "T3": ["account_id:null", "bsb:length"],
    }


def test_csv_export_reads_back_unchanged(spark, scratch_dir):
    from ledger_ingest.plans.runs import compare_tables
    from ledger_ingest.sources.files import csv_export, csv_read_back

    rows = [
        txn("Q1", description='He said "hi", then left', merchant_name="Café Zoë"),
        txn("Q2", description="two\r\nlines", account_number="0000000001"),
        txn("Q3", description=None, amount="-0.50", status=None),
        txn("Q4", description="", merchant_name=" padded "),
    ]
    table = ledger_df(spark, rows)
    out = os.path.join(scratch_dir, "export")
    assert csv_export(table, out, ["transaction_date", "transaction_id"])
    back = csv_read_back(spark, out, TRANSACTIONS.struct)
    diff = {r.transaction_id: r.problem for r in compare_tables(table, back, "transaction_id", TRANSACTIONS.names).collect()}
    # An empty text field reads back as missing: the dialect has one empty value.
    assert diff == {"Q4": "changed"}
    q4 = back.where("transaction_id = 'Q4'").first()
    assert q4.description is None and q4.merchant_name == " padded "
    assert not csv_export(table.limit(0), os.path.join(scratch_dir, "empty"))
    assert not os.path.exists(os.path.join(scratch_dir, "empty"))


def test_csv_scan_refuses_a_reordered_header_and_reads_a_declared_one(spark, scratch_dir):
    from ledger_ingest.sources.files import csv_scan

    good = os.path.join(scratch_dir, "good")
    os.makedirs(good)
    header = ",".join(TRANSACTIONS.file_names)
    line = 'T1,A1,062-001,0012345678,2024-12-21 10:00:00,12.5,DEBIT,"Shop, Inc",Retail,NSW,"say ""hi""",1.00,EFTPOS,'
    with open(os.path.join(good, "a.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(header + "\r\n" + line + "\r\n")
    with open(os.path.join(good, "b.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(header + "\r\n" + line.replace("T1", "T2") + "\r\n" + line.replace('"say ""hi"""', '"two\nlines"') + "\r\n")
    rows = csv_scan(spark, good, TRANSACTIONS).collect()
    assert sorted((r.file_name, r.line_no, r.transaction_id) for r in rows) == [
        ("a.csv", 2, "T1"), ("b.csv", 2, "T2"), ("b.csv", 3, "T1")
    ]
    assert [r.description for r in rows if r.line_no == 3] == ["two\nlines"]
    row = [r for r in rows if r.file_name == "a.csv"][0]
    assert row.merchant_name == "Shop, Inc" and row.description == 'say "hi"'
    assert row.account_number == "0012345678" and row.status is None and row.amount == Decimal("12.50")

    bad = os.path.join(scratch_dir, "bad")
    os.makedirs(bad)
    names = TRANSACTIONS.file_names
    with open(os.path.join(bad, "b.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join([names[1], names[0]] + names[2:]) + "\r\n" + line + "\r\n")
    with pytest.raises(Exception):
        csv_scan(spark, bad, TRANSACTIONS).collect()


def test_generated_transactions_keep_the_generator_laws(spark):
    from ledger_ingest.operators.generate import generate_transactions

    folder = data_dir("sf0.001")
    branches = spark.read.parquet(os.path.join(folder, "branch_codes.parquet"))
    profiles = spark.read.parquet(os.path.join(folder, "merchant_profiles.parquet"))
    accounts = generate_accounts(spark, branches, 600, 11, "2025-01-01 00:00:00")
    txns = generate_transactions(accounts, profiles, 6, 11, "2025-01-01 00:00:00").persist()
    n = txns.count()
    assert 600 * 77 <= n <= 600 * 309
    assert txns.select("transaction_id").distinct().count() == n
    stats = txns.agg(
        F.min("amount").alias("lo"),
        F.min("transaction_date").alias("first"),
        F.max("transaction_date").alias("last"),
        F.count(F.when((F.col("transaction_type") == "CREDIT") != (F.col("merchant_category") == "Salary"), 1)).alias(
            "bad_type"
        ),
    ).first()
    assert stats.lo >= Decimal("0.50") and stats.bad_type == 0
    assert stats.first >= TS(2024, 7, 5) and stats.last < TS(2025, 1, 1)
    weights = {r.merchant_category: r.weight for r in profiles.collect()}
    shares = {r.merchant_category: r["count"] / n for r in txns.groupBy("merchant_category").count().collect()}
    assert all(abs(shares.get(c, 0) - w) <= 0.01 for c, w in weights.items())
    status = {r.status: r["count"] / n for r in txns.groupBy("status").count().collect()}
    assert abs(status["SETTLED"] - 0.97) <= 0.01 and abs(status["PENDING"] - 0.02) <= 0.01
    acct = accounts.select("account_id", F.col("bsb").alias("a_bsb"), F.col("account_number").alias("a_number"))
    joined = txns.join(acct, "account_id").where(
        (F.col("bsb") != F.col("a_bsb")) | (F.col("account_number") != F.col("a_number"))
    )
    assert joined.count() == 0
    again = generate_transactions(accounts, profiles, 6, 11, "2025-01-01 00:00:00")
    assert again.exceptAll(txns).count() == 0
    txns.unpersist()


def test_a_crashed_write_then_a_retry_leaves_the_clean_result(spark, scratch_dir):
    from ledger_ingest.plans.jobs import load_transactions

    ledger = [txn("L1", date=TS(2024, 12, 20))]
    feed = feed_df(spark, [txn("N1", line=2), txn("N2", line=3), txn("N2", line=4)])
    clean = _store(spark, os.path.join(scratch_dir, "clean"), ledger)
    load_transactions(clean, feed, "2025-01-01 00:00:00")

    crashed = _store(spark, os.path.join(scratch_dir, "crashed"), ledger)
    # The first attempt dies after writing its rows and before publishing them.
    crashed.stage("txn_ledger", ledger_df(spark, [txn("N1"), txn("N2")], loaded=TS(2025, 1, 1)))
    load_transactions(crashed, feed, "2025-01-01 00:00:00")
    assert sorted(map(tuple, crashed.read("txn_ledger").collect())) == sorted(map(tuple, clean.read("txn_ledger").collect()))


@pytest.mark.parametrize("name", ["quality_report", "incremental_load", "running_balance", "duplicate_id_detail"])
def test_results_do_not_depend_on_the_partition_count(spark, name):
    from ledger_ingest.plans import reports

    folder = data_dir("odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = getattr(reports, name)(spark, folder).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = getattr(reports, name)(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(a, key=repr) == sorted(b, key=repr)


# --- audit and the daily run ------------------------------------------------------------


def test_audit_run_appends_the_next_row_and_keeps_the_rest(spark):
    from ledger_ingest.plans import runs

    folder = data_dir("sf0.001")
    before = spark.read.parquet(os.path.join(folder, "run_log.parquet"))
    after = runs.audit_run(spark, folder)
    top = before.agg(F.max("run_id")).first()[0]
    assert after.count() == before.count() + 1
    assert after.where(f"run_id <= {top}").exceptAll(before).count() == 0
    new = after.where(f"run_id = {top + 1}").first()
    assert new.status == "SUCCESS_WITH_WARNINGS" and new.rows_ingested == 120 and new.rows_rejected == 0
    assert new.quality_issues == "NULL values in amount: 2 rows\nNegative amounts: 1 rows"
    assert new.started_at == TS(2025, 1, 1, 6) and new.completed_at is not None


def test_a_failed_daily_run_is_audited_and_keeps_the_account_update(spark, scratch_dir):
    from ledger_ingest.plans.jobs import bootstrap_store, daily_ingest

    folder = data_dir("sf0.001")
    store = bootstrap_store(
        spark,
        os.path.join(scratch_dir, "store"),
        {t: os.path.join(folder, f"{t}.parquet") for t in ("txn_ledger", "acct_master", "run_log")},
    )
    feed = feed_df(spark, [txn("X1", date=TS(2030, 1, 1))])
    feed = feed.withColumn("merchant_state", F.lit("TOOLONG"))
    accounts = spark.read.parquet(os.path.join(folder, "acct_feed.parquet"))
    run = daily_ingest(store, feed, accounts, "2025-01-01 00:00:00", "ledger_daily_ingest", raise_on_failure=False)
    row = run.audit.first()
    assert row.status == "FAILED" and row.rows_ingested == 0
    assert run.accounts is not None and store.version("acct_master") == 2
    assert store.read("txn_ledger").count() == spark.read.parquet(os.path.join(folder, "txn_ledger.parquet")).count()
    with pytest.raises(Exception):
        daily_ingest(store, feed, accounts, "2025-01-01 00:00:00", "ledger_daily_ingest")
    assert store.read("run_log").where("status = 'FAILED'").count() >= 2


def test_a_failed_account_step_still_counts_the_rejected_transactions(spark, scratch_dir):
    """The account file holds an over-long customer id, made up for the test."""
    path = data_dir("sf0.001")
    tables = {name: os.path.join(path, f"{name}.parquet") for name in ("txn_ledger", "acct_master", "run_log")}
    batch, feed = (spark.read.parquet(os.path.join(path, f"{name}.parquet")) for name in ("txn_feed", "acct_feed"))
    broken = feed.withColumn("customer_id", F.repeat(F.lit("C"), F.lit(99)))
    audits = [
        jobs.daily_ingest(jobs.bootstrap_store(spark, os.path.join(scratch_dir, name), tables), batch, accounts, "2025-01-01 00:00:00", "d", raise_on_failure=False).audit.first()
        for name, accounts in (("good", feed), ("broken", broken))
    ]
    assert [row.status == "FAILED" for row in audits] == [False, True]
    assert audits[0].rows_rejected == audits[1].rows_rejected > 0


def test_compaction_keeps_every_row_in_one_folder(spark, scratch_dir):
    store = _store(spark, scratch_dir, [txn("L1")])
    for i in range(3):
        store.append("txn_ledger", ledger_df(spark, [txn(f"A{i}"), txn(f"B{i}")]))
    before = sorted(map(tuple, store.read("txn_ledger").collect()))
    assert len(store.current_paths("txn_ledger")) == 4
    store.compact("txn_ledger")
    assert len(store.current_paths("txn_ledger")) == 1
    assert sorted(map(tuple, store.read("txn_ledger").collect())) == before


def test_missing_or_empty_inputs_fail_naming_the_path(spark, scratch_dir):
    from ledger_ingest.sources.files import require_inputs

    missing = os.path.join(scratch_dir, "nowhere.csv")
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        require_inputs(spark, [missing])
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    open(os.path.join(empty, "a.csv"), "w").close()
    with pytest.raises(FileNotFoundError, match="empty"):
        require_inputs(spark, [empty])
    require_inputs(spark, [os.path.join(data_dir("sf0.001"), "txn_feed.parquet")])


def test_csv_scan_by_name_binds_reordered_files_and_refuses_broken_ones(spark, scratch_dir):
    from ledger_ingest.sources.files import csv_scan

    names = TRANSACTIONS.file_names
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    values = {
        "transaction_id": "T1", "account_id": "A1", "bsb": "062-001", "account_number": "0012345678",
        "transaction_date": "2024-12-21 10:00:00", "amount": "12.5", "transaction_type": "DEBIT",
        "merchant_name": '"Shop, Inc"', "merchant_category": "Retail", "merchant_state": "NSW",
        "description": "d", "balance_after": "1.00", "channel": "EFTPOS", "status": "PENDING",
    }
    reordered = list(reversed([n for n in names if n != "status"]))
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(names) + "\r\n" + ",".join(values[n] for n in names) + "\r\n")
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8", newline="") as fh:
        row = dict(values, transaction_id="T2")
        fh.write(",".join(reordered) + "\r\n" + ",".join(row[n] for n in reordered) + "\r\n")
    got = {r.transaction_id: r for r in csv_scan(spark, folder, TRANSACTIONS, by_name=True).collect()}
    assert set(got) == {"T1", "T2"}
    assert got["T2"].merchant_name == "Shop, Inc" and got["T2"].amount == Decimal("12.50")
    assert got["T1"].status == "PENDING" and got["T2"].status == "SETTLED"
    assert (got["T2"].file_name, got["T2"].line_no) == ("b.csv", 2)

    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(names[1:]) + ",extra\r\n")
    with pytest.raises(ValueError, match="c.csv"):
        csv_scan(spark, folder, TRANSACTIONS, by_name=True)


def test_twelve_row_batch_outcomes_and_warnings(spark, scratch_dir):
    from ledger_ingest.plans.jobs import check_quality, load_transactions

    T = TS
    store = _store(spark, scratch_dir, [txn("t1", acct="A1", date=T(2024, 1, 10, 12))])
    rows = [
        txn("t2", acct="A1", date=T(2024, 1, 10, 12), amount="5.00"),
        txn("t3", acct="A1", date=T(2024, 1, 9, 8), amount="5.00"),
        txn("t4", acct="A1", date=T(2024, 1, 12, 9), amount="20.00"),
        txn("t4", acct="A1", date=T(2024, 1, 11, 9), amount="99.00"),
        txn("t1", acct="A1", date=T(2024, 1, 13, 9), amount="7.00", ttype="CREDIT"),
        txn("t5", acct="A1", date=T(2024, 1, 14, 9), amount="-3.00"),
        txn("t6", acct="A1", date=T(2024, 1, 15, 9), amount="0.00", ttype="debit"),
        txn("t7", acct="A1", date=None, amount="1.00"),
        txn("t8", acct="A1", date=T(2024, 1, 16, 9), amount="1.00", ttype=None),
        txn("t9", acct="A1", date=T(2030, 1, 1), amount="1.00", ttype="CREDIT"),
        txn(None, acct="A1", date=T(2024, 1, 17, 9), amount="1.00"),
        txn(None, acct=None, date=T(2024, 1, 18, 9), amount=None),
    ]
    batch = feed_df(spark, [dict(r, line_no=i + 2) for i, r in enumerate(rows)])
    issues = check_quality(batch, "2024-02-01 00:00:00").issues
    assert issues == [
        "NULL values in transaction_id: 2 rows",
        "NULL values in account_id: 1 rows",
        "NULL values in transaction_date: 1 rows",
        "NULL values in amount: 1 rows",
        "NULL values in transaction_type: 1 rows",
        "Duplicate transaction_ids: 2",
        "Negative amounts: 1 rows",
        "Invalid transaction_type values: 2 rows",
        "Future-dated transactions: 1 rows",
    ]
    res = load_transactions(store, batch, "2024-02-01 00:00:00")
    assert (res.inserted, res.skipped, res.rejected, res.batch_conflicts + res.target_conflicts) == (4, 3, 3, 2)
    assert res.rows_read == res.skipped + res.rejected + res.batch_conflicts + res.target_conflicts + res.inserted
    loaded = {r.transaction_id: r for r in store.read("txn_ledger").collect()}
    assert set(loaded) == {"t1", "t4", "t5", "t6", "t9"}
    assert loaded["t4"].amount == Decimal("20.00") and loaded["t1"].amount == Decimal("10.00")
    assert load_transactions(store, batch, "2024-02-01 00:00:00").inserted == 0
    assert store.latest("txn_ledger", "transaction_date") == T(2030, 1, 1)


def test_empty_target_mark_and_a_header_only_batch(spark, scratch_dir):
    from ledger_ingest.plans.jobs import load_transactions

    store = _store(spark, scratch_dir, [])
    epoch = feed_df(spark, [txn("e1", date=TS(1970, 1, 1)), txn("e2", date=TS(1970, 1, 1, 0, 0, 1), line=3)])
    res = load_transactions(store, epoch, "2025-01-01 00:00:00")
    assert res.mark == TS(1970, 1, 1) and res.inserted == 1 and res.skipped == 1
    empty = load_transactions(store, feed_df(spark, []), "2025-01-01 00:00:00")
    assert (empty.rows_read, empty.inserted, empty.version_path) == (0, 0, None)


def test_rounding_and_zone_free_times_survive_typing(spark):
    from ledger_ingest.functions.csv_text import parse_decimal, parse_timestamp

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        df = spark.createDataFrame([("1.005", "2024-10-06 02:30:00"), ("-1.005", "2024-10-06 02:30:00")], "a string, t string")
        got = df.select(parse_decimal(F.col("a")).alias("a"), parse_timestamp(F.col("t")).alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.a for r in got] == [Decimal("1.01"), Decimal("-1.01")]
    assert all(r.t == TS(2024, 10, 6, 2, 30) for r in got)


def test_the_daily_run_sets_rejected_rows_aside(spark, scratch_dir):
    from ledger_ingest.plans.jobs import QUARANTINE, bootstrap_store, daily_ingest

    folder = data_dir("sf0.001")
    store = bootstrap_store(
        spark,
        os.path.join(scratch_dir, "store"),
        {t: os.path.join(folder, f"{t}.parquet") for t in ("txn_ledger", "acct_master", "run_log")},
    )
    feed = spark.read.parquet(os.path.join(folder, "txn_feed.parquet"))
    run = daily_ingest(store, feed, spark.read.parquet(os.path.join(folder, "acct_feed.parquet")),
                       "2025-01-01 00:00:00", "ledger_daily_ingest")
    assert run.audit.first().rows_rejected == run.transactions.rejected
    if run.transactions.rejected:
        set_aside = store.read(QUARANTINE)
        assert set_aside.count() == run.transactions.rejected
        assert set_aside.where("size(missing) = 0").count() == 0


def test_generated_transactions_are_made_by_many_tasks_and_not_shuffled(spark):
    from ledger_ingest.operators.generate import generate_transactions

    profiles = spark.read.parquet(os.path.join(data_dir("sf0.001"), "merchant_profiles.parquet"))
    accounts = spark.range(40).selectExpr(
        "concat('ACC', id) account_id", "'062-001' bsb", "'0012345678' account_number", "cast(100 as decimal(12,2)) balance"
    ).coalesce(1)
    made = generate_transactions(accounts, profiles, 6, 11, "2025-01-01 00:00:00")
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(account_id" not in plan[: plan.index("Generate explode")]
    assert made.select(F.spark_partition_id()).distinct().count() > 4


def test_generated_files_ingest_cleanly_through_the_command_line(spark, scratch_dir, capsys):
    from ledger_ingest.__main__ import main

    folder = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "generated")
    store = os.path.join(scratch_dir, "store")
    main(["generate", "--out", out, "--branches", os.path.join(folder, "branch_codes.parquet"),
          "--profiles", os.path.join(folder, "merchant_profiles.parquet"), "--accounts", "40",
          "--as-of", "2025-01-01 00:00:00"])
    main(["daily", "--transactions", os.path.join(out, "transactions"), "--accounts", os.path.join(out, "accounts"),
          "--store", store, "--as-of", "2025-01-01 00:00:00"])
    tables = TableStore(spark, store)
    runs_logged = tables.read("run_log").collect()
    assert len(runs_logged) == 1 and runs_logged[0].status == "SUCCESS"
    written = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(
        os.path.join(out, "transactions"))
    assert runs_logged[0].rows_ingested == written.count() == tables.read("txn_ledger").count()
    assert tables.read("acct_master").count() == 40
    main(["daily", "--transactions", os.path.join(out, "transactions"), "--accounts", os.path.join(out, "accounts"),
          "--store", store, "--as-of", "2025-01-01 00:00:00"])
    assert TableStore(spark, store).read("run_log").where("rows_ingested = 0").count() == 1


def test_running_balance_takes_dates_of_any_year(spark):
    from ledger_ingest.operators.balances import running_balance

    txns = spark.sql(
        "SELECT * FROM VALUES ('A', 'T1', TIMESTAMP_NTZ '1500-01-01 00:00:00', 5.00, 'CREDIT'), "
        "('A', 'T2', TIMESTAMP_NTZ '9999-12-31 23:59:59', 2.00, 'DEBIT'), (NULL, 'T3', TIMESTAMP_NTZ '2024-01-01 00:00:00', 1.00, 'DEBIT') "
        "AS t(account_id, transaction_id, transaction_date, amount, transaction_type)"
    )
    accounts = spark.sql("SELECT 'A' AS account_id, CAST(10 AS DECIMAL(12,2)) AS balance")
    got = {r.transaction_id: float(r.running_balance) for r in running_balance(txns, accounts).select("transaction_id", "running_balance").collect()}
    assert got == {"T1": 15.0, "T2": 13.0, "T3": -1.0}
