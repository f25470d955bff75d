"""Declared table layouts for the ingestion targets.

Each target table is described once by a :class:`TableSpec`: its columns and
Spark types, its key, the columns a load requires, the maximum text lengths the
target enforces, and column defaults.  Every operator takes a spec rather than
hard-coding column names, so the same code loads any table shaped like these.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
# Sums of money over many rows; wide enough for any realistic ledger.
MONEY_SUM = DecimalType(22, 2)


@dataclass(frozen=True)
class TableSpec:
    """Layout of one target table."""

    name: str
    columns: tuple[tuple[str, DataType], ...]
    key: str | None
    required: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    # Columns stamped by the loader rather than read from the file.
    load_columns: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def file_names(self) -> list[str]:
        """Columns a source file carries (the table minus loader columns)."""
        return [n for n, _ in self.columns if n not in self.load_columns]

    def type_of(self, name: str) -> DataType:
        return dict(self.columns)[name]

    @property
    def struct(self) -> StructType:
        return StructType([StructField(n, t, True) for n, t in self.columns])

    @property
    def file_struct(self) -> StructType:
        return StructType([StructField(n, t, True) for n, t in self.columns if n not in self.load_columns])


# Transactions: the append-only fact table, keyed by transaction_id.
TRANSACTIONS = TableSpec(
    name="txn_ledger",
    columns=(
        ("transaction_id", StringType()),
        ("account_id", StringType()),
        ("bsb", StringType()),
        ("account_number", StringType()),
        ("transaction_date", TimestampNTZType()),
        ("amount", MONEY),
        ("transaction_type", StringType()),
        ("merchant_name", StringType()),
        ("merchant_category", StringType()),
        ("merchant_state", StringType()),
        ("description", StringType()),
        ("balance_after", MONEY),
        ("channel", StringType()),
        ("status", StringType()),
        ("loaded_at", TimestampNTZType()),
    ),
    key="transaction_id",
    required=(
        "transaction_id",
        "account_id",
        "bsb",
        "account_number",
        "transaction_date",
        "amount",
        "transaction_type",
    ),
    # Declared VARCHAR widths of the target table, in characters.
    max_lengths={
        "transaction_id": 36,
        "account_id": 20,
        "bsb": 7,
        "account_number": 10,
        "transaction_type": 20,
        "merchant_name": 100,
        "merchant_category": 50,
        "merchant_state": 3,
        "channel": 20,
        "status": 20,
    },
    defaults={"status": "SETTLED"},
    load_columns=("loaded_at",),
)

# Accounts: the master table, upserted by account_id.
ACCOUNTS = TableSpec(
    name="acct_master",
    columns=(
        ("account_id", StringType()),
        ("customer_id", StringType()),
        ("bsb", StringType()),
        ("account_number", StringType()),
        ("account_type", StringType()),
        ("open_date", DateType()),
        ("balance", MONEY),
        ("credit_limit", MONEY),
        ("loaded_at", TimestampNTZType()),
    ),
    key="account_id",
    required=(
        "account_id",
        "customer_id",
        "bsb",
        "account_number",
        "account_type",
        "open_date",
        "balance",
    ),
    max_lengths={
        "account_id": 20,
        "customer_id": 20,
        "bsb": 7,
        "account_number": 10,
        "account_type": 30,
    },
    load_columns=("loaded_at",),
)

# Audit rows, one per pipeline run.  The status column has no length limit:
# 'SUCCESS_WITH_WARNINGS' must always fit.
RUNS = TableSpec(
    name="run_log",
    columns=(
        ("run_id", IntegerType()),
        ("dag_id", StringType()),
        ("run_date", DateType()),
        ("rows_ingested", LongType()),
        ("rows_rejected", LongType()),
        ("status", StringType()),
        ("started_at", TimestampNTZType()),
        ("completed_at", TimestampNTZType()),
        ("quality_issues", StringType()),
    ),
    key="run_id",
    required=("run_id", "run_date"),
    max_lengths={"dag_id": 100},
)

# Account codes the source system issues.
ACCOUNT_TYPES = ("SAVINGS", "TRANSACTION", "OFFSET")
# Transaction types a load accepts without warning.
TRANSACTION_TYPES = ("DEBIT", "CREDIT")
# Status values and the text format of timestamps in transaction files.
RUN_SUCCESS = "SUCCESS"
RUN_WARNINGS = "SUCCESS_WITH_WARNINGS"
RUN_FAILED = "FAILED"
FILE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
EPOCH = "1970-01-01 00:00:00"
