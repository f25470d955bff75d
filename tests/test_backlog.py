"""A backlog of landed files has the outcome of loading them one by one.  All files are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from ledger_ingest.sources.store import TableStore
from ledger_ingest.streaming.backlog import load_backlog
from ledger_ingest.streaming.landing import run_landing_stream

from .conftest import data_dir

HEADER = "transaction_id,account_id,bsb,account_number,transaction_date,amount,transaction_type,merchant_name," \
         "merchant_category,merchant_state,description,balance_after,channel,status"
ROW = "{id},{account},062-001,0000000001,{date},5.00,DEBIT,{shop},Retail,NSW,d,1.00,ATM,SETTLED"
START = dt.datetime(2030, 1, 1)
LINES = "file_name string, arrived_at timestamp_ntz, line_no long, line string"


def open_store(spark, folder):
    store = TableStore(spark, folder)
    store.register_many({name: os.path.join(data_dir("sf0.001"), f"{name}.parquet") for name in ("txn_ledger", "run_log")})
    return store


def landed(files):
    return [
        (name, START + dt.timedelta(days=100 + i), n, line)
        for i, (name, rows) in enumerate(files.items()) for n, line in enumerate([HEADER, *rows], 1)
    ]


def test_backlog_equals_a_replay_of_the_files_in_order(spark, scratch_dir):
    """Ids repeat within and across files, many rows are late, some lack their account."""
    draw = random.Random(5)
    files, ledger, audits, mark = {}, {}, [], START - dt.timedelta(days=1)
    first = {"id": "first", "account": "A", "date": START, "shop": "S"}
    for i in range(25):
        rows = [
            {"id": f"T{draw.randrange(60)}", "account": draw.choice(["A", "A", "A", ""]), "date": START + dt.timedelta(hours=draw.randrange(6 * i, 6 * i + 60)), "shop": "S"}
            for _ in range(draw.randrange(7))
        ]
        rows = [first, *rows] if i == 0 else rows
        files[f"f{99 - i}.csv"] = [ROW.format(**row) for row in rows]
        after = [row for row in rows if row["date"] > mark]
        added = {}
        for row in after:
            if row["account"] and row["id"] not in ledger:
                added.setdefault(row["id"], (row["date"], START + dt.timedelta(days=100 + i)))
        ledger |= added
        mark = max([mark, *(date for date, _ in added.values())])
        audits.append((len(added), sum(not row["account"] for row in after)))
    store = open_store(spark, os.path.join(scratch_dir, "store"))
    runs = load_backlog(store, spark.createDataFrame(landed(files), LINES)).orderBy("run_id").collect()
    assert [(r.rows_ingested, r.rows_rejected) for r in runs] == audits
    rows = store.read("txn_ledger").where(F.col("transaction_date") >= F.lit(str(START)).cast("timestamp_ntz")).collect()
    assert len(rows) == len(ledger) and {r.transaction_id: (r.transaction_date, r.loaded_at) for r in rows} == ledger


def test_backlog_equals_the_stream_and_runs_once(spark, scratch_dir):
    def row(name, day, account="A", shop="S"):
        return ROW.format(id=name, account=account, date=START + dt.timedelta(days=day), shop=shop)

    files = {
        "a.csv": [row("A1", 3), row("A1", 4), row("A2", 3, account="")],
        "b.csv": [row("B1", 2), row("B2", 5), row("A1", 6), "B3,A"],
        "c.csv": [row("B1", 9), row("C1", 7, shop="M" * 300), row("C2", 400)],
        "d.csv": [],
    }
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    lines = landed(files)
    for i, (name, rows) in enumerate(files.items()):
        with open(os.path.join(landing, name), "w", encoding="utf-8", newline="") as file:
            file.write("\r\n".join([HEADER, *rows]) + "\r\n")
        os.utime(os.path.join(landing, name), (1_800_000_000 + i, 1_800_000_000 + i))
    delivered = spark.createDataFrame(lines, LINES)
    one, all_at_once = open_store(spark, os.path.join(scratch_dir, "one")), open_store(spark, os.path.join(scratch_dir, "all"))
    arrivals = delivered.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    expected = run_landing_stream(spark, landing, one, os.path.join(scratch_dir, "ck"), arrivals=arrivals, files_per_batch=1)
    # Half the files first: a later run goes on with the others.
    load_backlog(all_at_once, delivered.where("file_name < 'c'"))
    load_backlog(TableStore(spark, all_at_once.root), delivered)
    store = TableStore(spark, all_at_once.root)
    before = store.version("txn_ledger")
    found = load_backlog(store, delivered)
    assert store.version("txn_ledger") == before

    def plain(rows):
        return sorted(map(repr, rows.drop("completed_at", "quarantined_at").collect()))

    assert plain(found) == plain(expected)
    for table in ("txn_ledger", "txn_landing_quarantine", "txn_landing_finished", "txn_landing_loaded"):
        columns = one.read(table).columns
        assert plain(store.read(table).select(columns)) == plain(one.read(table))


def test_a_backlog_names_its_finished_files_in_one_part_file(spark, scratch_dir):
    files = {f"f{i}.csv": [ROW.format(id=f"N{i}", account="A", date=START + dt.timedelta(days=i), shop="S")] for i in range(20)}
    store = open_store(spark, os.path.join(scratch_dir, "store"))
    runs = load_backlog(store, spark.createDataFrame(landed(files), LINES))
    assert runs.count() == 20 and len(store.read("txn_landing_finished").inputFiles()) == 1
