"""Account balances: after each transaction, at each month's end, and at the end.

A busy account may hold a large share of all transactions, so none of these puts an
account's rows in one task.  Transactions are first summed per account and month, combined
inside each task.  These few sums, added up over an account's months, give the balance with
which every month starts; the rows of a month then need nothing from outside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import MONEY, MONEY_SUM


def signed_amount(amount: str = "amount", type_col: str = "transaction_type") -> Column:
    """+amount for a CREDIT (trimmed, any case), -amount for anything else."""
    is_credit = F.coalesce(F.upper(F.trim(F.col(type_col))) == "CREDIT", F.lit(False))
    return F.when(is_credit, F.col(amount)).otherwise(-F.col(amount))


def _month(date: str = "transaction_date") -> Column:
    return F.trunc(F.col(date).cast("date"), "month")


def monthly_changes(txns: DataFrame) -> DataFrame:
    """Per account and month with transactions: their number and the sum of their signed amounts."""
    return txns.groupBy("account_id", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(signed_amount()).cast(MONEY_SUM).alias("change")
    )


def _months(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    changes = monthly_changes(txns).join(accounts.select("account_id", F.col("balance").alias("_opening")), "account_id", "left")
    so_far = F.sum("change").over(Window.partitionBy("account_id").orderBy("month"))
    return changes.withColumn("closing", (F.coalesce("_opening", F.lit(0)) + so_far).cast(MONEY_SUM)).drop("_opening")


def monthly_balances(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and month with transactions: their number and the balance at the month's end.

    The balance is the account's opening balance (0 when unknown) plus its signed amounts
    up to then.
    """
    return _months(txns, accounts).drop("change")


def refreshed_balances(stored: DataFrame, added: DataFrame, accounts: DataFrame) -> DataFrame:
    """The monthly balances that added transactions change, from the stored ones.

    Only stored months of accounts with new transactions are read, and only those from an
    account's first new transaction on come out, in the layout of monthly_balances.
    """
    changes = monthly_changes(added).withColumnRenamed("transactions", "_added")
    touched = changes.select("account_id").distinct()
    known = stored.join(touched, "account_id", "left_semi")
    opening = accounts.join(touched, "account_id", "left_semi").select("account_id", F.col("balance").alias("_opening"))
    months = known.join(changes, ["account_id", "month"], "full_outer").join(opening, "account_id", "left")
    up_to = Window.partitionBy("account_id").orderBy("month")
    # A month that had no transactions starts from the last stored month before it.
    before = F.coalesce(F.last("closing", ignorenulls=True).over(up_to), F.col("_opening"), F.lit(0))
    return months.select(
        "account_id", "month", (F.coalesce("transactions", F.lit(0)) + F.coalesce("_added", F.lit(0))).alias("transactions"),
        (before + F.sum("change").over(up_to)).cast(MONEY_SUM).alias("closing"),
    ).where("closing is not null")


def running_balance(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each transaction's account balance after it: the account's opening balance (0 when
    unknown) plus its signed amounts up to and including it, by date and id.

    Every month starts with one more row that holds the balance before it.  The
    transactions are shuffled once, by account and month.
    """
    starts = _months(txns, accounts).select("account_id", "month", F.lit(0).alias("_kind"), (F.col("closing") - F.col("change")).alias("_value"))
    rows = txns.select("account_id", _month().alias("month"), F.lit(1).alias("_kind"), signed_amount().cast(MONEY_SUM).alias("_value"), "transaction_id", "transaction_date")
    so_far = Window.partitionBy("account_id", "month").orderBy("_kind", "transaction_date", "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    run = rows.unionByName(starts, allowMissingColumns=True).withColumn("running_balance", F.sum("_value").over(so_far).cast(MONEY))
    return run.where("_kind = 1").select("transaction_id", "account_id", "transaction_date", "running_balance")


def closing_balances(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account in either table: opening, transaction count, credits, debits
    and closing = opening + credits - debits.

    Transactions are aggregated per account first (combined map-side, so a busy
    account costs no more than any other), then joined to the accounts one row
    per key on each side.
    """
    is_credit = F.coalesce(F.upper(F.trim(F.col("transaction_type"))) == "CREDIT", F.lit(False))
    per_acct = txns.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(is_credit, F.col("amount"))).alias("credits"),
        F.sum(F.when(~is_credit, F.col("amount"))).alias("debits"),
    )
    opening = accounts.select("account_id", F.col("balance").alias("opening"))
    joined = opening.join(per_acct, "account_id", "full_outer")
    zero = F.lit(0).cast(MONEY_SUM)
    o = F.coalesce(F.col("opening").cast(MONEY_SUM), zero)
    c = F.coalesce(F.col("credits").cast(MONEY_SUM), zero)
    d = F.coalesce(F.col("debits").cast(MONEY_SUM), zero)
    return joined.select(
        "account_id",
        o.alias("opening"),
        F.coalesce(F.col("transactions"), F.lit(0)).cast("long").alias("transactions"),
        c.alias("credits"),
        d.alias("debits"),
        (o + c - d).cast(MONEY_SUM).alias("closing"),
    )
