"""Ledger ingestion on Spark.

Typed ingestion of account and transaction files, warning-only data-quality
profiles, keyed incremental loads behind a high-water mark, an account upsert,
a run audit log, running balances and reproducible synthetic test data, all as
DataFrame jobs that partition and scale with the data.

Packages:
    functions  column expressions (CSV text, literals, null and length checks)
    operators  DataFrame -> DataFrame building blocks (quality, loads, joins, ...)
    sources    reading and writing files and relational tables
    plans      jobs and reports composed from the operators
    streaming  Structured Streaming versions of the load and the quality profile
"""

from .schema import ACCOUNTS, RUNS, TRANSACTIONS, TableSpec

__all__ = ["ACCOUNTS", "RUNS", "TRANSACTIONS", "TableSpec"]
