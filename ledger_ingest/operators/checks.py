"""Data-quality checks stated as data.

A check names a table, a column, the rows it counts and a message.  All checks of a table
are aggregates of one pass over it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quality import duplicate_count

# The rule that counts the rows of a column beyond its distinct values.
REPEATED = "repeated"


class Check(NamedTuple):
    """rule is `repeated`, or an SQL condition that holds for the rows to count.  In the
    message, {n} stands for their number and {column} for the column."""

    ordinal: int
    table: str
    column: str
    rule: str
    message: str


def run_checks(tables: Mapping[str, DataFrame], checks: Iterable[Check | tuple]) -> DataFrame:
    """One row per check that finds rows: ordinal, table_name, column_name, n, message.

    Checks may be tuples or rows of a table with the fields of Check in order.  One that
    names an unknown table or column is refused before any table is read.
    """
    by_table: dict[str, list[Check]] = {}
    for check in (Check(*row) for row in checks):
        if check.table not in tables:
            raise ValueError(f"check {check.ordinal} names an unknown table: {check.table}")
        if check.column not in tables[check.table].columns:
            raise ValueError(f"check {check.ordinal} names an unknown column of {check.table}: {check.column}")
        by_table.setdefault(check.table, []).append(check)
    if not by_table:
        raise ValueError("no checks given")
    return reduce(DataFrame.unionAll, (_found(tables[name], own) for name, own in by_table.items()))


def _found(table: DataFrame, checks: list[Check]) -> DataFrame:
    counts = table.agg(*(_count(check).alias(f"n{i}") for i, check in enumerate(checks)))
    rows = [
        F.struct(
            F.lit(check.ordinal).cast("int").alias("ordinal"), F.lit(check.table).alias("table_name"),
            F.lit(check.column).alias("column_name"), F.col(f"n{i}").alias("n"),
            F.replace(F.lit(check.message.replace("{column}", check.column)), F.lit("{n}"), F.col(f"n{i}").cast("string")).alias("message"),
        )
        for i, check in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*rows))).where("n > 0")


def _count(check: Check) -> Column:
    return duplicate_count(check.column) if check.rule == REPEATED else F.count_if(F.expr(check.rule))


def transaction_checks(as_of: str, table: str = "txn_feed") -> list[Check]:
    """The nine checks of every transaction batch."""
    required = ("transaction_id", "account_id", "transaction_date", "amount", "transaction_type")
    nulls = [Check(i, table, name, f"{name} is null", "NULL values in {column}: {n} rows") for i, name in enumerate(required, 1)]
    return [
        *nulls,
        Check(6, table, "transaction_id", REPEATED, "Duplicate {column}s: {n}"),
        Check(7, table, "amount", "amount < 0", "Negative amounts: {n} rows"),
        Check(8, table, "transaction_type", "coalesce(transaction_type not in ('DEBIT', 'CREDIT'), true)", "Invalid {column} values: {n} rows"),
        Check(9, table, "transaction_date", f"transaction_date > timestamp_ntz '{as_of}'", "Future-dated transactions: {n} rows"),
    ]
