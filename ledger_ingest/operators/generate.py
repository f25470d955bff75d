"""Reproducible synthetic accounts and transactions, generated on the cluster.

Every random draw is a pure function of (seed, purpose, row key): the first 32
bits of an MD5 digest scaled into (0, 1).  No draw depends on partitioning, task
order or a random-number generator's state, so the same parameters give the
same rows on any cluster size, and rows are generated in parallel with no
driver-side loop.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import ts_literal
from ..schema import MONEY, TRANSACTIONS

# Account types and their shares.
ACCOUNT_TYPE_SHARES = (("SAVINGS", 0.4), ("TRANSACTION", 0.5), ("OFFSET", 0.1))
# Uniform ranges: opening balance, credit limit (TRANSACTION accounts only).
BALANCE_RANGE = (500.00, 80000.00)
CREDIT_LIMIT_RANGE = (2000.00, 20000.00)
# Account open dates run from this many days before the clock ...
OPEN_DATE_OLDEST_DAYS = 5 * 365
# ... to this many days before it.
OPEN_DATE_NEWEST_DAYS = 182
# Transactions per account: floor(months * WEEKS_PER_MONTH * k), k uniform on 3..12.
WEEKS_PER_MONTH = 4.3
PER_WEEK_RANGE = (3, 12)
DAYS_PER_MONTH = 30
# Transaction statuses and their shares.
STATUS_SHARES = (("SETTLED", 0.97), ("PENDING", 0.02), ("DECLINED", 0.01))
# The eight states a merchant can be in.
MERCHANT_STATES = ("NSW", "VIC", "QLD", "WA", "SA", "TAS", "ACT", "NT")
# The only category whose transactions are credits.
CREDIT_CATEGORY = "Salary"
MIN_AMOUNT = 0.50
# Transactions that one task makes, at most about so many.
ROWS_PER_TASK = 1_000_000


def draw(seed: int, purpose: str, key: Column) -> Column:
    """A uniform draw in (0, 1) from (seed, purpose, key)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key.cast("string")))
    as_int = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (as_int + F.lit(0.5)) / F.lit(float(2**32))


def pick_index(u: Column, n: Column | int) -> Column:
    """0-based uniform index into n choices."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.least(F.floor(u * n_col), n_col - 1).cast("int")


def weighted_choice(u: Column, shares) -> Column:
    """The value whose cumulative share interval holds u."""
    out = F.lit(shares[-1][0])
    bound = sum(s for _, s in shares[:-1])
    for value, share in reversed(shares[:-1]):
        out = F.when(u < F.lit(bound), F.lit(value)).otherwise(out)
        bound -= share
    return out


def uniform_money(u: Column, lo: float, hi: float) -> Column:
    return F.round(F.lit(lo) + u * F.lit(hi - lo), 2).cast(MONEY)


def uuid_shape(digest: Column) -> Column:
    """UUID-shaped text (8-4-4-4-12 hex) of a 32-digit digest."""
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def _midnight(as_of: object) -> _dt.datetime:
    text = str(as_of)[:10]
    return _dt.datetime.fromisoformat(text)


def generate_accounts(spark: SparkSession, branches: DataFrame, n: int, seed: int, as_of: object) -> DataFrame:
    """`n` accounts: uniform state, a uniform branch of that state, weighted type,
    uniform balance and open date, and a credit limit for TRANSACTION accounts."""
    by_state = branches.groupBy("state").agg(F.array_sort(F.collect_list("bsb")).alias("codes"))
    by_state = by_state.withColumn("state_idx", F.row_number().over(Window.orderBy("state")) - 1)
    n_states = branches.select("state").distinct().count()

    width = max(7, len(str(n)))
    rows = spark.range(n).withColumnRenamed("id", "_i")
    key = F.col("_i")
    rows = rows.withColumn("state_idx", pick_index(draw(seed, "state", key), n_states))
    rows = rows.join(by_state, "state_idx")
    clock = _midnight(as_of).date()
    oldest = clock - _dt.timedelta(days=OPEN_DATE_OLDEST_DAYS)
    span = OPEN_DATE_OLDEST_DAYS - OPEN_DATE_NEWEST_DAYS
    acct_type = weighted_choice(draw(seed, "type", key), ACCOUNT_TYPE_SHARES)
    number = F.format_string(
        "%05d%05d",
        pick_index(draw(seed, "number-hi", key), 100000),
        pick_index(draw(seed, "number-lo", key), 100000),
    )
    out = rows.select(
        F.concat(F.lit("ACC"), F.lpad((key + 1).cast("string"), width, "0")).alias("account_id"),
        F.concat(F.lit("CUS"), F.lpad(pick_index(draw(seed, "customer", key), 10**8).cast("string"), 8, "0")).alias(
            "customer_id"
        ),
        F.element_at("codes", pick_index(draw(seed, "branch", key), F.size("codes")) + 1).alias("bsb"),
        number.alias("account_number"),
        acct_type.alias("account_type"),
        F.date_add(F.lit(oldest.isoformat()).cast("date"), pick_index(draw(seed, "opened", key), span + 1)).alias(
            "open_date"
        ),
        uniform_money(draw(seed, "balance", key), *BALANCE_RANGE).alias("balance"),
        F.when(acct_type == "TRANSACTION", uniform_money(draw(seed, "limit", key), *CREDIT_LIMIT_RANGE))
        .cast(MONEY)
        .alias("credit_limit"),
    )
    return out


def _category_bounds(profiles: DataFrame) -> list[float]:
    """Cumulative upper share bounds of the categories in name order (one value
    per category, a short list)."""
    rows = profiles.select("merchant_category", "weight").orderBy("merchant_category").collect()
    total = sum(r["weight"] for r in rows)
    bounds, acc = [], 0.0
    for r in rows:
        acc += r["weight"] / total
        bounds.append(acc)
    return bounds


def generate_transactions(
    accounts: DataFrame, profiles: DataFrame, months: int, seed: int, as_of: object
) -> DataFrame:
    """Fan each account out to floor(months * 4.3 * k) transactions and draw
    their category, merchant, channel, state, status, time and amount, with a
    running balance in generation order.

    The fan-out per account is bounded by the parameters (at most
    months * 4.3 * 12 rows), so the per-account running balance is a window over
    a bounded group.  Accounts are dealt out before the fan-out, so that the rows made
    from them are never shuffled, and only what the balance needs is sorted.
    """
    bounds = _category_bounds(profiles)
    # One row per category; every transaction looks its own up where it was made.
    cats = profiles.withColumn("cat_idx", F.row_number().over(Window.orderBy("merchant_category")) - 1).select(
        "cat_idx", "merchant_category", "mean_amount", "sd_amount", "merchants", "channels"
    )
    acct_key = F.col("account_id")
    k = F.lit(PER_WEEK_RANGE[0]) + pick_index(draw(seed, "per-week", acct_key), PER_WEEK_RANGE[1] - PER_WEEK_RANGE[0] + 1)
    n_rows = F.floor(F.lit(float(months)) * F.lit(WEEKS_PER_MONTH) * k).cast("int")
    most = math.floor(months * WEEKS_PER_MONTH * PER_WEEK_RANGE[1])
    parts = max(
        int(accounts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(accounts.count() * most / ROWS_PER_TASK),
    )
    dealt = accounts.select("account_id", "bsb", "account_number", "balance").repartition(parts, "account_id")
    fan = dealt.withColumn("_n", n_rows).where(F.col("_n") >= 1)
    fan = fan.select("*", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_seq")).drop("_n")

    row_key = F.concat_ws(":", F.col("account_id"), F.col("_seq").cast("string"))
    # Draws that several comparisons or columns use are columns of their own, so each is made once per row.
    fan = fan.withColumn("_category", draw(seed, "category", row_key))
    cat_idx = sum((F.when(F.col("_category") >= bound, 1).otherwise(0) for bound in bounds[:-1]), F.lit(0))
    fan = fan.withColumn("cat_idx", cat_idx).drop("_category").join(F.broadcast(cats), "cat_idx")

    u1 = draw(seed, "amount-1", row_key)
    u2 = draw(seed, "amount-2", row_key)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    raw_amount = F.greatest(F.lit(MIN_AMOUNT), F.abs(F.col("mean_amount") + F.col("sd_amount") * z))
    amount = (F.floor(raw_amount * 100 + F.lit(0.5)).cast("decimal(14,0)") / F.lit(100)).cast(MONEY)
    fan = fan.withColumn("amount", amount).drop("mean_amount", "sd_amount")
    is_credit = F.col("merchant_category") == F.lit(CREDIT_CATEGORY)
    signed = F.when(is_credit, F.col("amount")).otherwise(-F.col("amount"))
    so_far = Window.partitionBy("account_id").orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    rows = fan.drop("merchants", "channels").withColumn("balance_after", (F.col("balance") + F.sum(signed).over(so_far)).cast(MONEY))
    rows = rows.join(F.broadcast(cats.select("cat_idx", "merchants", "channels")), "cat_idx")

    days = DAYS_PER_MONTH * months
    midnight = _midnight(as_of)
    start = midnight - _dt.timedelta(days=days)
    seconds = pick_index(draw(seed, "time", row_key), days * 86400)
    when = F.timestamp_add("SECOND", seconds, ts_literal(start))
    rows = rows.withColumns(
        {
            "_id": F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("txn"), row_key)),
            "merchant_name": F.element_at("merchants", pick_index(draw(seed, "merchant", row_key), F.size("merchants")) + 1),
            "channel": F.element_at("channels", pick_index(draw(seed, "channel", row_key), F.size("channels")) + 1),
            "_status": draw(seed, "status", row_key),
        }
    )
    return rows.select(
        uuid_shape(F.col("_id")).alias("transaction_id"),
        "account_id",
        "bsb",
        "account_number",
        when.alias("transaction_date"),
        "amount",
        F.when(is_credit, F.lit("CREDIT")).otherwise(F.lit("DEBIT")).alias("transaction_type"),
        "merchant_name",
        "merchant_category",
        F.element_at(
            F.array(*[F.lit(s) for s in MERCHANT_STATES]),
            pick_index(draw(seed, "state", row_key), len(MERCHANT_STATES)) + 1,
        ).alias("merchant_state"),
        F.concat_ws(" - ", "merchant_name", "channel").alias("description"),
        "balance_after",
        "channel",
        weighted_choice(F.col("_status"), STATUS_SHARES).alias("status"),
    ).select(*TRANSACTIONS.file_names)


def summary(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """accounts, transactions and floor(transactions / accounts)."""
    n_acc = accounts.agg(F.count(F.lit(1))).scalar()
    return transactions.agg(F.count(F.lit(1)).alias("transactions")).select(
        n_acc.cast("long").alias("accounts"),
        F.col("transactions").cast("long"),
        F.when(n_acc > 0, F.floor(F.col("transactions") / n_acc)).cast("long").alias("avg_per_account"),
    )


def measured_profiles(ledger: DataFrame) -> DataFrame:
    """The generator's parameters per merchant category, measured in a ledger.

    Same layout as the merchant profiles: the category's share of all categorised
    rows, mean and population deviation of the amount, and its sorted merchants and
    channels.  The lists grow with the distinct names, not with the rows.
    """
    amount = F.col("amount").cast("double")
    per_category = ledger.where("merchant_category is not null").groupBy("merchant_category").agg(
        F.count("*").alias("n"),
        (F.sum("amount").cast("double") / F.count("amount")).alias("mean_amount"),
        F.stddev_pop(amount).alias("sd_amount"),
        F.array_sort(F.collect_set("merchant_name")).alias("merchants"),
        F.array_sort(F.collect_set("channel")).alias("channels"),
    )
    total = F.sum("n").over(Window.partitionBy())
    return per_category.select(
        "merchant_category", (F.col("n") / total).alias("weight"), "mean_amount", "sd_amount", "merchants", "channels"
    )
