"""Streams: results independent of how rows are split into micro-batches,
restarts from the checkpoint, and replayed micro-batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledger_ingest.operators import quality
from ledger_ingest.plans.jobs import bootstrap_store
from ledger_ingest.sources.store import TableStore
from ledger_ingest.streaming.feed import (
    append_batch,
    appended_since,
    parquet_stream,
    run_append_stream,
    run_quality_stream,
)
from ledger_ingest.streaming.landing import run_landing_stream

from .conftest import data_dir

CLOCK = "2025-01-01 00:00:00"


def _split_feed(spark, folder, target, parts):
    """Write the feed as `parts` Parquet files, in file order, into target."""
    feed = spark.read.parquet(os.path.join(data_dir(folder), "txn_feed.parquet"))
    ordered = feed.withColumn("_part", F.abs(F.xxhash64("file_name", "line_no")) % parts)
    for p in range(parts):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(target, f"p{p}"))
    return feed


def test_stream_totals_equal_the_batch_profile_and_survive_a_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "feed")
    feed = _split_feed(spark, "odd", src, 4)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    schema = feed.schema
    checkpoint = os.path.join(scratch_dir, "checkpoint")

    def deliver(p):
        os.rename(os.path.join(src, f"p{p}"), os.path.join(landing, f"p{p}"))

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", "true"
        ).parquet(landing)

    deliver(0)
    deliver(1)
    run_quality_stream(stream(), store, checkpoint, CLOCK)
    deliver(2)
    deliver(3)
    restarted = TableStore(spark, store.root)
    got = run_quality_stream(stream(), restarted, checkpoint, CLOCK).first().asDict()
    want = quality.batch_profile(feed, CLOCK).first().asDict()
    assert got == want
    assert restarted.read("stream_quality_batches").count() >= 2


def test_replayed_micro_batch_appends_nothing(spark, scratch_dir):
    folder = data_dir("sf0.001")
    store = bootstrap_store(
        spark, os.path.join(scratch_dir, "store"), {"txn_ledger": os.path.join(folder, "txn_ledger.parquet")}
    )
    feed = spark.read.parquet(os.path.join(folder, "txn_feed.parquet"))
    first = append_batch(store, feed, 0, CLOCK)
    assert first > 0
    assert append_batch(store, feed, 0, CLOCK) == 0
    assert store.read("txn_ledger").groupBy("transaction_id").count().where("count > 1").count() == 0


def test_append_stream_matches_one_batch_load(spark, scratch_dir):
    folder = data_dir("sf0.001")
    store = bootstrap_store(
        spark, os.path.join(scratch_dir, "store"), {"txn_ledger": os.path.join(folder, "txn_ledger.parquet")}
    )
    path = os.path.join(folder, "txn_feed.parquet")
    run_append_stream(parquet_stream(spark, path), store, os.path.join(scratch_dir, "ck"), CLOCK)
    got = appended_since(store, "txn_ledger", 1)
    from ledger_ingest.operators.loads import rows_to_append
    from ledger_ingest.schema import TRANSACTIONS

    want = rows_to_append(spark.read.parquet(path), spark.read.parquet(os.path.join(folder, "txn_ledger.parquet")),
                          TRANSACTIONS, CLOCK, None)
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.count() == got.count()


def test_landing_stream_runs_once_per_file_and_resumes(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    header = "transaction_id,account_id,bsb,account_number,transaction_date,amount,transaction_type,merchant_name," \
             "merchant_category,merchant_state,description,balance_after,channel,status"
    reordered = "amount,transaction_id,account_id,bsb,account_number,transaction_date,transaction_type," \
                "merchant_name,merchant_category,merchant_state,description,balance_after,channel"
    # Made-up files: one clean, one with reordered columns and no status, one with a bad date and a short line.
    files = {
        "a.csv": [header, "A1,ACC1,062-001,0000000001,2030-01-02 10:00:00,5.00,DEBIT,Shop,Retail,NSW,\"x, y\",1.00,EFTPOS,"],
        "b.csv": [reordered, "7.25,B1,ACC1,062-001,0000000001,2030-01-03 10:00:00,CREDIT,Pay,Salary,VIC,Pay,2.00,ONLINE"],
        "c.csv": [header, "C1,ACC1,062-001,0000000001,2030-13-01 10:00:00,1.00,DEBIT,S,R,NSW,d,1.00,ATM,SETTLED",
                  "C2,ACC1"],
    }
    for i, (name, lines) in enumerate(files.items()):
        path = os.path.join(landing, name)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\r\n".join(lines) + "\r\n")
        stamp = 1_800_000_000 + i * 3600
        os.utime(path, (stamp, stamp))
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    store.register_many({
        "txn_ledger": os.path.join(data_dir("sf0.001"), "txn_ledger.parquet"),
        "run_log": os.path.join(data_dir("sf0.001"), "run_log.parquet"),
    })
    ck = os.path.join(scratch_dir, "ck")
    runs = run_landing_stream(spark, landing, store, ck).orderBy("started_at").collect()
    assert [r.rows_ingested for r in runs] == [1, 1, 0]
    b1 = store.read("txn_ledger").where("transaction_id = 'B1'").first()
    assert b1.amount == 7.25 and b1.status == "SETTLED" and b1.transaction_type == "CREDIT"
    bad = {(r.file_name, r.line_no): r.reason for r in store.read("txn_landing_quarantine").collect()}
    assert bad == {("c.csv", 2): "unparseable:transaction_date", ("c.csv", 3): "field_count"}
    again = run_landing_stream(spark, landing, TableStore(spark, store.root), ck)
    assert again.count() == 3


def _ledger_store(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    folder = data_dir("sf0.001")
    store.register_many({name: os.path.join(folder, f"{name}.parquet") for name in ("txn_ledger", "run_log")})
    return store


def test_landed_files_of_one_moment_are_each_audited_and_lose_no_row(spark, scratch_dir):
    """Made-up files that arrive together; one holds an over-long merchant name and a short line."""
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    header = "transaction_id,account_id,bsb,account_number,transaction_date,amount,transaction_type,merchant_name," \
             "merchant_category,merchant_state,description,balance_after,channel,status"
    row = "{},ACC1,062-001,0000000001,2030-01-0{} 10:00:00,5.00,DEBIT,{},Retail,NSW,d,1.00,ATM,SETTLED"
    files = {"a.csv": [header, row.format("A1", 2, "Shop")],
             "b.csv": [header, row.format("B1", 3, "M" * 300), row.format("B2", 4, "Shop"), "B3,ACC1"]}
    for name, lines in files.items():
        with open(os.path.join(landing, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\r\n".join(lines) + "\r\n")
        os.utime(os.path.join(landing, name), (1_800_000_000, 1_800_000_000))
    store = _ledger_store(spark, scratch_dir)
    runs = run_landing_stream(spark, landing, store, os.path.join(scratch_dir, "ck"))
    assert sorted(r.rows_ingested for r in runs.collect()) == [1, 1]
    assert store.read("txn_ledger").where("transaction_id in ('A1', 'B2')").count() == 2
    # A lost checkpoint replays both files: nothing is loaded, set aside or audited again.
    again = run_landing_stream(spark, landing, store, os.path.join(scratch_dir, "ck2"))
    assert again.count() == 2
    bad = sorted((r.file_name, r.line_no, r.reason) for r in store.read("txn_landing_quarantine").collect())
    assert bad == [("b.csv", 2, "too_long"), ("b.csv", 4, "field_count")]


def test_waiting_files_load_in_one_micro_batch_with_the_outcome_of_one_each(spark, scratch_dir, monkeypatch):
    """Made-up files; the third one's rows are late after the second, the last repeats an id."""
    from ledger_ingest.streaming import backlog

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    header = "transaction_id,account_id,bsb,account_number,transaction_date,amount,transaction_type,merchant_name," \
             "merchant_category,merchant_state,description,balance_after,channel,status"
    row = "{},ACC1,062-001,0000000001,2030-01-0{} 10:00:00,5.00,DEBIT,Shop,Retail,NSW,d,1.00,ATM,SETTLED"
    for i, rows in enumerate([[("A", 2)], [("B", 5), ("C", 6)], [("D", 4)], [("B", 7), ("E", 8)]]):
        path = os.path.join(landing, f"{9 - i}.csv")
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\r\n".join([header, *(row.format(*r) for r in rows)]) + "\r\n")
        os.utime(path, (1_800_000_000 + i, 1_800_000_000 + i))

    def outcome(name, **options):
        store, checkpoint = _ledger_store(spark, os.path.join(scratch_dir, name)), os.path.join(scratch_dir, name, "ck")
        runs = run_landing_stream(spark, landing, store, checkpoint, **options).drop("completed_at").orderBy("run_id").collect()
        ledger = store.read("txn_ledger").where("transaction_date > '2030-01-01'").select("transaction_id", "loaded_at")
        batches = [f for f in os.listdir(os.path.join(checkpoint, "commits")) if f.isdigit()]
        return len(batches), runs, sorted(ledger.collect())

    together, one_each = outcome("together"), outcome("each", files_per_batch=1)
    assert (together[0], one_each[0]) == (1, 4)
    assert [r.rows_ingested for r in together[1]] == [1, 2, 0, 1]
    assert together[1:] == one_each[1:]
    # Where loading them together fails, they are loaded one by one.
    monkeypatch.setattr(backlog, "load_backlog", lambda *args: 1 / 0)
    assert outcome("fallback")[1:] == one_each[1:]


def test_values_with_line_breaks_land_whole_and_a_crash_before_the_audit_keeps_the_count(spark, scratch_dir, monkeypatch):
    """A made-up file whose run ends between the append and the audit row."""
    from ledger_ingest.plans import jobs

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    header = "transaction_id,account_id,bsb,account_number,transaction_date,amount,transaction_type,merchant_name," \
             "merchant_category,merchant_state,description,balance_after,channel,status"
    row = '{},ACC1,062-001,0000000001,2030-01-0{} 10:00:00,5.00,DEBIT,Shop,Retail,NSW,"{}",1.00,ATM,SETTLED'
    lines = [header, row.format("A1", 2, 'one\r\ntwo, ""three""\n'), row.format("A2", 3, "d"), "A3,ACC1", row.format("A4", 4, "\n\n")]
    with open(os.path.join(landing, "a.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join(lines) + "\r\n")
    store, checkpoint = _ledger_store(spark, scratch_dir), os.path.join(scratch_dir, "ck")
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "write_audit", lambda *args: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            run_landing_stream(spark, landing, store, checkpoint)
    restarted = TableStore(spark, store.root)
    assert [r.rows_ingested for r in run_landing_stream(spark, landing, restarted, checkpoint).collect()] == [3]
    rows = restarted.read("txn_ledger").where("transaction_id in ('A1', 'A2', 'A4')").collect()
    assert {r.transaction_id: r.description for r in rows} == {"A1": 'one\r\ntwo, "three"\n', "A2": "d", "A4": "\n\n"}
    assert [(r.line_no, r.reason) for r in restarted.read("txn_landing_quarantine").collect()] == [(6, "field_count")]


def test_append_stream_follows_file_names_not_modification_times(spark, scratch_dir):
    feed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "txn_feed.parquet"))
    row = feed.where("transaction_id is not null").limit(1).withColumn("transaction_id", F.lit("NEW"))
    row = row.fillna({"account_id": "ACC1", "transaction_type": "DEBIT"}).withColumn("amount", F.lit("1").cast("decimal(12,2)"))
    row = row.withColumn("transaction_date", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    folder = os.path.join(scratch_dir, "feed")
    for i, name in enumerate(("f2", "f1")):
        row.withColumn("file_name", F.lit(name)).withColumn("description", F.lit(name)).coalesce(1).write.mode("append").parquet(folder)
        for file in os.listdir(folder):
            if os.stat(os.path.join(folder, file)).st_mtime > 1_800_000_100:
                continue
            os.utime(os.path.join(folder, file), (1_800_000_200 + i, 1_800_000_200 + i))
    store = _ledger_store(spark, scratch_dir)
    run_append_stream(parquet_stream(spark, folder), store, os.path.join(scratch_dir, "ck"), CLOCK)
    assert [r.description for r in store.read("txn_ledger").where("transaction_id = 'NEW'").collect()] == ["f1"]
