"""Corrections of a loaded ledger, account versions, account files and hand-over files."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import re
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pandas as pd
import pytest

from ledger_ingest.operators.loads import LoadError
from ledger_ingest.plans import corrections, deliveries, jobs, runs
from ledger_ingest.plans.account_versions import account_versions, record_versions
from ledger_ingest.schema import ACCOUNTS, TRANSACTIONS
from ledger_ingest.sources.handover import export_with_manifest
from ledger_ingest.sources.parts import split_by_key

from .conftest import data_dir

CLOCK = "2025-01-01 00:00:00"
ORDER = "file_name string, line_no long"


def transaction(key, status="SETTLED", account="A1", day=1, number="0000000017", amount="5.00"):
    money = None if amount is None else Decimal(amount)
    return key, account, "012-345", number, dt.datetime(2024, 1, day), money, "DEBIT", None, None, None, None, None, None, status


def store_with(spark, scratch_dir, ledger):
    """A store whose ledger holds one load per list of made-up transactions."""
    store = runs.TableStore(spark, f"{scratch_dir}/store")
    for i, load in enumerate(ledger):
        stamp = dt.datetime(2024, 2, 1 + i)
        store.append("txn_ledger", spark.createDataFrame([(*row, stamp) for row in load], TRANSACTIONS.struct))
    return store


def batch_of(spark, rows):
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTIONS.file_struct)
    return spark.createDataFrame([(*row, "f", i) for i, row in enumerate(rows)], f"{columns}, {ORDER}")


def test_resent_versions_rewrite_only_their_load_and_keep_the_old_ones(spark, scratch_dir):
    store = store_with(spark, scratch_dir, [[transaction("T1"), transaction("T2", "PENDING")], [transaction("T3", "PENDING")]])
    before = store.current_paths("txn_ledger")
    batch = batch_of(spark, [
        transaction("T2", "DECLINED"), transaction("T2", None, day=9), transaction("T2", "OTHER", amount=None), transaction("T1"), transaction("T9"),
    ])
    assert [corrections.apply_resent_versions(store, batch, CLOCK) for _ in range(2)] == [1, 0]
    after = store.current_paths("txn_ledger")
    assert after[1] == before[1] and after[0] != before[0]
    rows = {r.transaction_id: (r.status, r.transaction_date.day, r.loaded_at) for r in store.read("txn_ledger").collect()}
    assert rows == {
        "T1": ("SETTLED", 1, dt.datetime(2024, 2, 1)), "T2": (None, 9, dt.datetime(2025, 1, 1)), "T3": ("PENDING", 1, dt.datetime(2024, 2, 2)),
    }
    old = store.read(corrections.REPLACED).collect()
    assert [(r.transaction_id, r.status, r.loaded_at) for r in old] == [("T2", "PENDING", dt.datetime(2024, 2, 1))]
    assert store.latest("txn_ledger", "transaction_date") == dt.datetime(2024, 1, 9)


def test_an_overlong_resent_value_changes_nothing(spark, scratch_dir):
    store = store_with(spark, scratch_dir, [[transaction("T1"), transaction("T2")]])
    before = store.current_paths("txn_ledger")
    with pytest.raises(LoadError):
        corrections.apply_resent_versions(store, batch_of(spark, [transaction("T1", "PENDING"), transaction("T2", "S" * 21)]), CLOCK)
    assert store.current_paths("txn_ledger") == before and not store.exists(corrections.REPLACED)


def test_recovered_rows_leave_the_quarantine_and_load_once(spark, scratch_dir):
    store = store_with(spark, scratch_dir, [[transaction("T0", day=5)]])
    accounts = [(key, "C", "012-345", number, "SAVINGS", dt.date(2020, 1, 1), Decimal(1), None, dt.datetime(2024, 1, 1))
                for key, number in (("A1", "0000000017"), ("A2", "0000000018"), ("A3", "0000000018"))]
    store.replace("acct_master", spark.createDataFrame(accounts, ACCOUNTS.struct))
    batch = batch_of(spark, [
        transaction("T1", account=None), transaction("T1", account=None), transaction("T2", account=None, number="0000000018"),
        transaction("T0", account=None), transaction("T3", amount=None), transaction("T4", account=None, amount=None), transaction(None, account=None),
    ])
    store.append(jobs.QUARANTINE, jobs.rejected_with_clock(batch, TRANSACTIONS, None, CLOCK))
    got = {r.line_no: (r.found_account, r.outcome) for r in corrections.recover_rejected(store, CLOCK).collect()}
    assert got == {
        0: ("A1", "loaded"), 1: ("A1", "duplicate"), 2: (None, "incomplete"), 3: ("A1", "duplicate"),
        4: (None, "incomplete"), 5: ("A1", "incomplete"), 6: ("A1", "incomplete"),
    }
    assert sorted(r.line_no for r in store.read(jobs.QUARANTINE).collect()) == [2, 4, 5, 6]
    again = corrections.recover_rejected(store, CLOCK)
    assert again.count() == 4 and again.where("outcome <> 'incomplete'").isEmpty()
    assert sorted((r.transaction_id, r.account_id) for r in store.read("txn_ledger").collect()) == [("T0", "A1"), ("T1", "A1")]


def test_versions_follow_each_other_and_an_equal_feed_adds_none(spark):
    inp, store = runs.open_run(spark, data_dir("sf0.001"), "versions")
    record_versions(store, inp.acct_feed, CLOCK)
    first = store.version("acct_versions")
    record_versions(store, inp.acct_feed, "2025-01-02 00:00:00")
    assert store.version("acct_versions") == first
    key = inp.acct_feed.where("customer_id is not null and open_date is not null and balance is not null").first().account_id
    one = inp.acct_feed.where(f"account_id = '{key}'")
    record_versions(store, one.selectExpr("* except (balance)", "cast(-1 as decimal(12,2)) as balance"), "2025-01-03 00:00:00")
    versions = account_versions(store).where(f"account_id = '{key}'").orderBy("version").collect()
    assert [v.version for v in versions] == list(range(1, len(versions) + 1))
    assert [v.valid_to for v in versions] == [v.valid_from for v in versions[1:]] + [None]
    assert (versions[-1].balance, versions[-1].valid_from) == (Decimal(-1), dt.datetime(2025, 1, 3))


def test_an_upsert_rewrites_only_the_parts_it_touches(spark):
    """A master in parts ends up as one upserted whole, with the same counts."""
    results = []
    for count in (None, 16):
        inp, store = runs.open_run(spark, data_dir("sf0.001"), "parts")
        if count:
            split_by_key(store, jobs.MASTER, "account_id", count)
        before = set(store.current_paths(jobs.MASTER))
        known = inp.acct_master.agg({"account_id": "min"}).first()[0]
        row = inp.acct_master.where(f"account_id = '{known}'").selectExpr("* except (loaded_at, balance)", "cast(7 as decimal(12,2)) as balance")
        one = row.selectExpr("*", "'f' as file_name", "cast(1 as long) as line_no")
        counts = [jobs.load_accounts(store, one, CLOCK)]
        if count:
            assert len(before - set(store.current_paths(jobs.MASTER))) == 1
        counts += [jobs.load_accounts(store, feed, "2025-01-02 00:00:00") for feed in (inp.acct_feed.limit(0), inp.acct_feed)]
        results.append((counts, sorted(map(repr, store.read(jobs.MASTER).select(*ACCOUNTS.names).collect()))))
    assert results[0] == results[1]


def python_master(folder: str) -> tuple[dict, set]:
    """The master after all account files, record by record, and the records set aside."""
    names, required = ACCOUNTS.file_names, ACCOUNTS.required
    master = {r[0]: list(r) for r in pd.read_parquet(f"{folder}/acct_master.parquet").astype(object).itertuples(index=False)}
    master = {k: [None if pd.isna(v) else v for v in row] for k, row in master.items()}
    known, aside = set(master), set()
    files = pd.read_parquet(f"{folder}/csv_files.parquet").query("feed == 'accounts'").sort_values(["arrived_at", "file_name"])
    for file_name, content in zip(files["file_name"], files["content"], strict=True):
        records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        for number, record in enumerate(records[1:], start=2):
            row, good = dict.fromkeys(names), True
            row.update({n: v or None for n, v in zip(records[0], record, strict=False)})
            for name in ("balance", "credit_limit"):
                if row[name] is not None:
                    good &= re.fullmatch(r"-?\d+(\.\d+)?", row[name]) is not None
                    row[name] = Decimal(row[name]).quantize(Decimal("0.01"), ROUND_HALF_UP) if good else None
                    good &= row[name] is None or abs(row[name]) < 10**10
            try:
                row["open_date"] = row["open_date"] and dt.datetime.strptime(row["open_date"], "%Y-%m-%d").date()
            except ValueError:
                good = False
            good &= all(row[name] is not None for name in required)
            if not good or any(len(row[name]) > width for name, width in ACCOUNTS.max_lengths.items()):
                aside.add((file_name, number))
                continue
            held = master.setdefault(row["account_id"], [row[name] for name in names] + [None])
            held[names.index("balance")], held[-1] = row["balance"], dt.datetime(2025, 1, 1)
    assert known <= set(master)
    return {k: tuple(row) for k, row in master.items()}, aside


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_account_files_load_like_a_record_by_record_replay(spark, folder):
    path = data_dir(folder)
    want, aside = python_master(path)
    got = {r.account_id: tuple(r) for r in deliveries.load_account_files(spark, path).collect()}
    assert got == want and aside


def test_account_files_loaded_again_change_nothing(spark):
    inp, store = runs.open_run(spark, data_dir("odd"), "account-files")
    seen = []
    for _ in range(2):
        deliveries.load_account_records(store, inp.csv_files.where("feed = 'accounts'"), CLOCK)
        seen.append([sorted(map(repr, store.read(t).collect())) for t in (jobs.MASTER, deliveries.ACCOUNTS_ASIDE)])
    assert seen[0] == seen[1]
    assert all(r.reasons for r in store.read(deliveries.ACCOUNTS_ASIDE).collect())


def test_handed_over_files_match_their_manifest(spark, scratch_dir):
    # Made-up rows, one with a line break.
    texts = ["a,b", "x\r\ny", None, "plain", "é", "", "last"]
    table = spark.createDataFrame([(i, t, Decimal(i)) for i, t in enumerate(texts)], "id int, t string, amount decimal(12,2)").repartition(3)
    manifest = export_with_manifest(table, f"{scratch_dir}/out", ["id"], file_records=3).orderBy("file_no").collect()
    assert [(m.file_no, m.first_record, m.records, m.amount_total) for m in manifest] == [(1, 1, 3, 3), (2, 4, 3, 12), (3, 7, 1, 6)]
    ids = []
    for m in manifest:
        (file,) = Path(scratch_dir, "out", "files", f"file_no={m.file_no}").glob("part-*")
        data = file.read_bytes()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (m.bytes, m.sha256)
        rows = list(csv.reader(io.StringIO(data.decode(), newline="")))
        assert rows[0] == ["id", "t", "amount"] and data.endswith(b"\r\n")
        ids += [(int(r[0]), r[1] or None) for r in rows[1:]]
    assert ids == [(i, t or None) for i, t in enumerate(texts)]
    assert export_with_manifest(table.where("id < 0"), f"{scratch_dir}/none", ["id"]).isEmpty() and not Path(scratch_dir, "none").exists()
