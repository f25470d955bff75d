"""Jobs that publish tables return what their reference SQL states."""

from __future__ import annotations

import pytest

from ledger_ingest.plans import runs
from ledger_ingest.plans.reference_sql import all_reference_sql

from .conftest import data_dir
from .oracle import assert_same

JOBS = sorted(n for n in all_reference_sql() if hasattr(runs, n) and callable(getattr(runs, n)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(runs, name)(spark, path)
    assert_same(df, path, all_reference_sql()[name])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_ingest_audits_what_the_load_and_the_profile_found(spark, folder):
    from .oracle import sql_rows

    path = data_dir(folder)
    row = runs.daily_ingest(spark, path).first()
    load = dict(zip(
        ["inserted", "rejected"],
        sql_rows(path, all_reference_sql()["load_transactions_job"], ["inserted", "rejected"])[0],
    ))
    issues = sql_rows(path, all_reference_sql()["quality_check_job"], ["issues"])[0][0]
    runs_before = sql_rows(path, "SELECT max(run_id) AS m FROM run_log", ["m"])[0][0]
    assert row.run_id == runs_before + 1
    assert row.dag_id == "ledger_daily_ingest"
    assert str(row.run_date) == "2025-01-01"
    assert row.quality_issues == issues
    if row.status == "FAILED":
        assert row.rows_ingested == 0
    else:
        assert (row.rows_ingested, row.rows_rejected) == (load["inserted"], load["rejected"])
        assert row.status == ("SUCCESS" if issues is None else "SUCCESS_WITH_WARNINGS")


def test_catch_up_runs_match_a_brute_force_replay(spark):
    import datetime as dt

    import pandas as pd

    path = data_dir("sf0.001")
    feed = pd.read_parquet(f"{path}/txn_feed.parquet").sort_values(["file_name", "line_no"], kind="stable")
    ledger = pd.read_parquet(f"{path}/txn_ledger.parquet")
    required = ["transaction_id", "account_id", "bsb", "account_number", "transaction_date", "amount",
                "transaction_type"]
    known = set(ledger["transaction_id"])
    latest = ledger["transaction_date"].max()
    want = []
    day = dt.date(2024, 12, 20)
    while day <= dt.date(2024, 12, 31):
        cutoff = pd.Timestamp(day + dt.timedelta(days=1))
        batch = feed[feed["transaction_date"] < cutoff]
        cand = batch[(batch["transaction_date"] > latest) & batch[required].notna().all(axis=1)]
        firsts = cand.drop_duplicates("transaction_id", keep="first")
        new = firsts[~firsts["transaction_id"].isin(known)]
        want.append((day, latest.to_pydatetime(), len(new)))
        known |= set(new["transaction_id"])
        if len(new):
            latest = max(latest, new["transaction_date"].max())
        day += dt.timedelta(days=1)
    got = [(r.run_day, r.mark, r.inserted) for r in runs.catch_up_daily_runs(spark, path).orderBy("run_day").collect()]
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_per_file_breakdown_adds_up_to_the_load(spark, folder):
    from ledger_ingest.plans import reports

    path = data_dir(folder)
    cols = ["rows_read", "skipped", "rejected", "batch_conflicts", "target_conflicts", "inserted"]
    per_file = reports.load_breakdown_by_file(spark, path).groupBy().sum(*cols).first()
    total = runs.load_transactions_job(spark, path).first()
    assert [per_file[f"sum({c})"] for c in cols] == [total[c] for c in cols]
