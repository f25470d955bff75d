"""Loads into a relational database (embedded Derby), the SQL they send, and reloads of the ledger."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pandas as pd
import pytest

from ledger_ingest.operators.loads import LoadError
from ledger_ingest.plans import jobs
from ledger_ingest.plans.reload import reload_loads
from ledger_ingest.schema import TRANSACTIONS
from ledger_ingest.sources.store import TableStore

from .conftest import data_dir

ACCOUNT = "account_id string, customer_id string, bsb string, account_number string, account_type string, open_date date, balance decimal(12,2), credit_limit decimal(12,2)"


def database() -> str:
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex[:10]};create=true"


def account(key, balance, kind="SAVINGS", limit=None):
    money = [None if value is None else Decimal(value) for value in (balance, limit)]
    return key, "C1", "012-345", "0000000017", kind, dt.date(2020, 1, 2), *money


def frame(spark, rows, extra):
    return spark.createDataFrame(rows, f"{ACCOUNT}, {extra}")


def replay(ledger: pd.DataFrame, feed: pd.DataFrame, from_day: str, clock: str) -> set:
    """The ledger's (id, amount, load time) after a reload, row by row."""
    stay = ledger[ledger["loaded_at"] < pd.Timestamp(from_day)]
    mark = stay["transaction_date"].max() if len(stay) else pd.Timestamp("1970-01-01")
    out = {(r.transaction_id, r.amount, r.loaded_at) for r in stay.itertuples()}
    known = set(stay["transaction_id"])
    for r in feed.sort_values(["file_name", "line_no"], kind="stable").itertuples():
        values = [getattr(r, name) for name in TRANSACTIONS.required]
        if not any(pd.isna(v) for v in values) and r.transaction_date > mark and r.transaction_id not in known:
            known.add(r.transaction_id)
            out.add((r.transaction_id, r.amount, pd.Timestamp(clock)))
    return out


@pytest.mark.parametrize("from_day", ["2024-12-15", "2024-09-01", "2000-01-01", "2030-01-01"])
def test_a_reload_equals_a_replay_and_keeps_untouched_folders(spark, scratch_dir, from_day):
    path = data_dir("sf0.001")
    ledger, feed = (pd.read_parquet(f"{path}/{name}.parquet") for name in ("txn_ledger", "txn_feed"))
    store = jobs.bootstrap_store(spark, scratch_dir, {"txn_ledger": f"{path}/txn_ledger.parquet"})
    batch = spark.read.parquet(f"{path}/txn_feed.parquet")

    def rows(current):
        return {(r.transaction_id, r.amount, pd.Timestamp(r.loaded_at)) for r in current.read("txn_ledger").select("transaction_id", "amount", "loaded_at").collect()}

    reload_loads(store, batch, from_day, "2025-01-01 00:00:00")
    once = replay(ledger, feed, from_day, "2025-01-01")
    assert rows(store) == once and store.read("txn_ledger").count() == len(once)
    assert store.latest("txn_ledger", "transaction_date") == store.read("txn_ledger").agg({"transaction_date": "max"}).first()[0]
    before = store.current_paths("txn_ledger")
    # The second reload takes the first one's load out again, whole, and rewrites nothing.
    reload_loads(store, batch, "2025-01-01", "2025-01-02 00:00:00")
    assert {(i, a) for i, a, _ in rows(TableStore(spark, scratch_dir))} == {(i, a) for i, a, _ in once}
    kept = [p for p in store.current_paths("txn_ledger") if p in before]
    assert len(kept) >= len(before) - 1


def test_a_failed_reload_leaves_the_ledger_as_it_was(spark, scratch_dir):
    path = data_dir("sf0.001")
    store = jobs.bootstrap_store(spark, scratch_dir, {"txn_ledger": f"{path}/txn_ledger.parquet"})
    batch = spark.read.parquet(f"{path}/txn_feed.parquet").selectExpr("* except (bsb)", "'far too long' bsb")
    with pytest.raises(LoadError):
        reload_loads(store, batch, "2024-12-15", "2025-01-01 00:00:00")
    assert store.current_paths("txn_ledger") == [f"{path}/txn_ledger.parquet"]
