"""Whole CSV files: reading, typing, loading; table setup; exports that keep every character."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io

import pandas as pd
import pytest

from ledger_ingest.plans import deliveries
from ledger_ingest.schema import ACCOUNTS, TRANSACTIONS
from ledger_ingest.sources.files import csv_export, csv_read_back, exported_records, file_records
from ledger_ingest.operators.conform import conform_records

from .conftest import data_dir

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def python_records(folder: str) -> dict[tuple[str, int], list[str | None]]:
    files = pd.read_parquet(f"{data_dir(folder)}/csv_files.parquet")
    records = {}
    for file_name, content in zip(files["file_name"], files["content"], strict=True):
        rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        for i, row in enumerate(rows, start=1):
            records[file_name, i] = [v or None for v in row]
    return records


@pytest.mark.parametrize("folder", FOLDERS)
def test_scanned_records_are_those_of_a_csv_reader(spark, folder):
    got = {(r.file_name, r.record_no): r.fields for r in deliveries.csv_scan(spark, data_dir(folder)).collect()}
    assert got == python_records(folder)


def test_records_keep_quoted_line_breaks_and_skip_empty_lines(spark):
    # Made-up file contents.
    contents = ['a,b\r\n"x\r\ny","say ""hi"""\n\r\n,""\n"open,1\nlone\rcr, z ', "", "only,header\r\n"]
    files = spark.createDataFrame([(str(i), c) for i, c in enumerate(contents)], "file_name string, content string")
    got = {(r.file_name, r.record_no): r.record for r in file_records(files).collect()}
    assert got == {
        ("0", 1): "a,b", ("0", 2): '"x\r\ny","say ""hi"""', ("0", 3): ',""', ("0", 4): '"open,1', ("0", 5): "lone\rcr, z ",
        ("2", 1): "only,header",
    }


def test_conformed_records_name_what_does_not_convert(spark):
    rows = [
        ("f", 1, ["balance", "open_date", "account_id", "credit_limit"]),
        ("f", 2, ["-1.005", "2024-02-29", "007", None]),
        ("f", 3, ["1,000.00", "2024-02-30", None, "99999999999"]),
        ("f", 4, ["5"]),
    ]
    records = spark.createDataFrame(rows, "file_name string, record_no long, fields array<string>")
    got = {r.record_no: r for r in conform_records(records, ACCOUNTS).collect()}
    assert (got[2].balance, got[2].open_date, got[2].account_id) == (decimal.Decimal("-1.01"), dt.date(2024, 2, 29), "007")
    assert got[2].unconvertible == [] and got[4].unconvertible == [] and got[4].open_date is None
    assert got[3].unconvertible == ["open_date", "balance", "credit_limit"] and got[3].balance is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_refused_files_load_nothing_and_all_others_add_up(spark, folder):
    path = data_dir(folder)
    sizes: dict[str, int] = {}
    for file_name, _ in python_records(folder):
        sizes[file_name] = sizes.get(file_name, -1) + 1
    rows = deliveries.load_csv_files(spark, path).collect()
    files = pd.read_parquet(f"{path}/csv_files.parquet").query("feed == 'transactions'")
    assert sorted(r.file_name for r in rows) == sorted(files["file_name"])
    for r in rows:
        counted = r.skipped + r.rejected + r.batch_conflicts + r.target_conflicts + r.inserted
        assert r.records == sizes.get(r.file_name, 0)
        assert counted == (0 if r.error else r.records)


def test_each_fault_refuses_its_file(spark, scratch_dir):
    # Made-up deliveries: one good file and one with each fault.
    names = TRANSACTIONS.file_names
    good = dict.fromkeys(names, "x") | {"transaction_id": "T1", "transaction_date": "2030-01-01 00:00:00", "amount": "1.00", "balance_after": ""}
    good["bsb"] = good["merchant_state"] = "1"

    def text(row, header=names):
        return ",".join(header) + "\r\n" + ",".join(row[c] for c in names if c in row) + "\r\n"

    no_status = [c for c in names if c != "status"]
    contents = {
        "good": text(good),
        "defaulted": text({c: good[c] for c in no_status} | {"transaction_id": "T2"}, no_status),
        "header": text(good, ["memo", *names[1:]]),
        "field_count": text(good).rstrip() + ",more\r\n",
        "unparseable": text(good | {"amount": "1O"}),
        "length": text(good | {"bsb": "12345678"}),
        "empty": "",
    }
    rows = [("transactions", name, content) for name, content in contents.items()]
    spark.createDataFrame(rows, "feed string, file_name string, content string").write.parquet(f"{scratch_dir}/csv_files.parquet")
    for table in ("txn_ledger", "acct_master", "run_log"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").write.parquet(f"{scratch_dir}/{table}.parquet")
    got = {r.file_name: (r.error, r.inserted) for r in deliveries.load_csv_files(spark, scratch_dir).collect()}
    faults = ("header", "field_count", "unparseable", "length")
    assert got == {"good": (None, 1), "defaulted": (None, 1), "empty": ("header", 0)} | {f: (f, 0) for f in faults}


@pytest.mark.parametrize("folder", FOLDERS[:2])
def test_created_tables_hold_the_delivered_rows(spark, folder):
    path = data_dir(folder)
    got = {(r.table_name, r.column_name): r for r in deliveries.create_tables(spark, path).collect()}
    assert len(got) == 33
    for table, name in (("transactions", "txn_ledger"), ("accounts", "acct_master"), ("pipeline_runs", "run_log")):
        held = pd.read_parquet(f"{path}/{name}.parquet")
        assert {c: got[table, c].filled for c in held.columns} == held.notna().sum().to_dict()
    amount = got["transactions", "amount"]
    assert (amount.position, amount.data_type, amount.required, amount.max_length) == (6, "decimal(12,2)", True, None)
    assert got["transactions", "bsb"].max_length == 7


def test_an_export_keeps_every_line_break(spark, scratch_dir):
    texts = ["a\nb", "a\r\nb", 'q"q', " pad ", None, "lone\rcr"]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, t string").repartition(3)
    assert csv_export(table, f"{scratch_dir}/out", ["id"])
    records = [r.record for r in exported_records(spark, f"{scratch_dir}/out").orderBy("record_no").collect()]
    assert records == ["id,t", '0,"a\nb"', '1,"a\r\nb"', '2,"q""q"', "3, pad ", "4,", '5,"lone\rcr"']
    assert [r.t for r in csv_read_back(spark, f"{scratch_dir}/out", table.schema).orderBy("id").collect()] == texts


def test_files_read_by_many_tasks_give_the_records_of_whole_files(spark, scratch_dir):
    """Values with line breaks cross the splits, which are far smaller than the files."""
    import os

    from ledger_ingest.sources.files import file_records, text_records_of

    files = spark.read.parquet(os.path.join(data_dir("sf0.001"), "csv_files.parquet"))
    made_up = [("z.csv", 'a,b\r\n1,"x\r\n\r\ny ""q"" z\n"\r\n2,"' + "long line\r\n" * 500 + '"\r\n3,"' + "w" * 3000 + '\n"\n4,""\n')]
    files = files.select("file_name", "content").union(spark.createDataFrame(made_up, "file_name string, content string"))
    for row in files.collect():
        with open(os.path.join(scratch_dir, row.file_name), "w", encoding="utf-8", newline="") as file:
            file.write(row.content)
    whole = {}
    for row in file_records(files).orderBy("file_name", "record_no").collect():
        whole.setdefault(row.file_name, []).append(row.record)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        rows = text_records_of(spark, scratch_dir).where("line <> ''").orderBy("file_name", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    split = {}
    for row in rows:
        split.setdefault(row.file_name, []).append(row.line)
    assert split == whole
    assert [r.line_no for r in rows if r.file_name == "z.csv"] == [1, 2, 6, 507, 509]
