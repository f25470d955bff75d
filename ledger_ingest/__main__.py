"""Command line for the jobs, for spark-submit or `python -m ledger_ingest`.

    daily     run the daily ingest of a transactions batch and an accounts batch
    generate  write synthetic accounts and transactions CSV files
    compact   rewrite a table's appended folders as one folder

The session comes from SparkSession.builder.getOrCreate(), so cluster settings
are whatever spark-submit or the environment provides.
"""

from __future__ import annotations

import argparse
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from .plans import jobs
from .schema import ACCOUNTS, TRANSACTIONS, TableSpec
from .sources.files import csv_export, csv_scan
from .sources.store import TableStore


def _read_batch(spark: SparkSession, path: str, fmt: str, spec: TableSpec, by_name: bool) -> DataFrame:
    if fmt == "csv":
        return csv_scan(spark, path, spec, by_name=by_name, strict=True)
    return spark.read.parquet(path)


def _open_store(spark: SparkSession, args: argparse.Namespace) -> TableStore:
    store = TableStore(spark, args.store)
    existing = {
        name: path
        for name, path in (("txn_ledger", args.ledger), ("acct_master", args.master), ("run_log", args.runs))
        if path and not store.exists(name)
    }
    if existing:
        store.register_many(existing)
    jobs.create_tables(store)
    return store


def daily(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _open_store(spark, args)
    as_of = args.as_of or _dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")
    run = jobs.daily_ingest(
        store,
        lambda: _read_batch(spark, args.transactions, args.format, TRANSACTIONS, args.by_name),
        lambda: _read_batch(spark, args.accounts, args.format, ACCOUNTS, args.by_name),
        as_of,
        args.dag_id,
        input_paths=[args.transactions, args.accounts],
    )
    run.audit.show(truncate=False)


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    from .operators.generate import generate_accounts, generate_transactions, summary

    as_of = args.as_of or _dt.date.today().isoformat() + " 00:00:00"
    accounts = generate_accounts(spark, spark.read.parquet(args.branches), args.accounts, args.seed, as_of)
    txns = generate_transactions(accounts, spark.read.parquet(args.profiles), args.months, args.seed, as_of)
    csv_export(accounts, f"{args.out}/accounts", ["account_id"])
    csv_export(txns, f"{args.out}/transactions", ["transaction_date", "transaction_id"])
    summary(accounts, txns).show()


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    TableStore(spark, args.store).compact(args.table)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledger_ingest")
    sub = parser.add_subparsers(dest="command", required=True)

    d = sub.add_parser("daily", help="ingest one day's transactions and accounts")
    d.add_argument("--transactions", required=True)
    d.add_argument("--accounts", required=True)
    d.add_argument("--store", required=True, help="root folder of the target tables")
    d.add_argument("--format", choices=("csv", "parquet"), default="csv")
    d.add_argument("--by-name", action="store_true", help="bind CSV columns by header name")
    d.add_argument("--as-of", help="run clock, 'yyyy-MM-dd HH:mm:ss' (default: now)")
    d.add_argument("--dag-id", default="ledger_daily_ingest")
    d.add_argument("--ledger", help="existing ledger to start from (first run only)")
    d.add_argument("--master", help="existing account master to start from (first run only)")
    d.add_argument("--runs", help="existing run log to start from (first run only)")
    d.set_defaults(func=daily)

    g = sub.add_parser("generate", help="write synthetic input files")
    g.add_argument("--out", required=True)
    g.add_argument("--branches", required=True, help="branch lookup (Parquet)")
    g.add_argument("--profiles", required=True, help="merchant profiles (Parquet)")
    g.add_argument("--accounts", type=int, default=500)
    g.add_argument("--months", type=int, default=6)
    g.add_argument("--seed", type=int, default=42)
    g.add_argument("--as-of")
    g.set_defaults(func=generate)

    c = sub.add_parser("compact", help="rewrite a table's appended folders as one")
    c.add_argument("--store", required=True)
    c.add_argument("--table", required=True)
    c.set_defaults(func=compact)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledger_ingest {args.command}").getOrCreate()
    args.func(spark, args)


if __name__ == "__main__":
    main()
