"""Warning-only data-quality profiles of transaction and account batches.

Every check is an aggregate expression; a profile evaluates all of them in one
pass over the batch.  The exact duplicate count is the only distinct aggregate,
so Spark plans the pass as one partial aggregation keyed by transaction id
followed by one shuffle, whatever the batch size.  Checks never filter rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import count_where, ts_literal
from ..schema import ACCOUNT_TYPES, TRANSACTION_TYPES

# The five transaction columns checked for missing values, in report order,
# with the short names used in per-file and streaming profiles.
NULL_CHECKED = (
    ("transaction_id", "null_ids"),
    ("account_id", "null_accounts"),
    ("transaction_date", "null_dates"),
    ("amount", "null_amounts"),
    ("transaction_type", "null_types"),
)

PROFILE_COLUMNS = (
    "rows",
    "null_ids",
    "null_accounts",
    "null_dates",
    "null_amounts",
    "null_types",
    "duplicate_ids",
    "negative",
    "invalid_types",
    "future",
)


def invalid_type(col: Column) -> Column:
    """Not exactly one of the allowed codes; a missing type is invalid too."""
    return ~F.coalesce(col.isin(*TRANSACTION_TYPES), F.lit(False))


def duplicate_count(key: str) -> Column:
    """Rows minus distinct keys, with null counted as one key.

    Wrapping the key in a struct makes a null id a value of its own.
    """
    return F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(key)))


def defect_aggregates(as_of: object, key: str = "transaction_id", duplicates: bool = True) -> list[Column]:
    """The batch profile as named aggregate columns (see PROFILE_COLUMNS).

    Without `duplicates` the distinct count is left out, for callers that track
    distinct ids themselves (across stream micro-batches)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [count_where(F.col(c).isNull()).alias(short) for c, short in NULL_CHECKED]
    if duplicates:
        aggs.append(duplicate_count(key).alias("duplicate_ids"))
    aggs += [
        count_where(F.col("amount") < 0).alias("negative"),
        count_where(invalid_type(F.col("transaction_type"))).alias("invalid_types"),
        count_where(F.col("transaction_date") > ts_literal(as_of)).alias("future"),
    ]
    return aggs


def batch_profile(batch: DataFrame, as_of: object) -> DataFrame:
    """One row of defect counts over the whole batch."""
    return batch.agg(*defect_aggregates(as_of))


def profile_by_file(batch: DataFrame, as_of: object) -> DataFrame:
    """Defect counts per batch file; files without defects still get a row."""
    return batch.groupBy("file_name").agg(*defect_aggregates(as_of))


# (ordinal, check, column, profile column, message template) in report order.
REPORT_CHECKS = (
    (1, "null", "transaction_id", "null_ids", "NULL values in transaction_id: %d rows"),
    (2, "null", "account_id", "null_accounts", "NULL values in account_id: %d rows"),
    (3, "null", "transaction_date", "null_dates", "NULL values in transaction_date: %d rows"),
    (4, "null", "amount", "null_amounts", "NULL values in amount: %d rows"),
    (5, "null", "transaction_type", "null_types", "NULL values in transaction_type: %d rows"),
    (6, "duplicate", "transaction_id", "duplicate_ids", "Duplicate transaction_ids: %d"),
    (7, "negative", "amount", "negative", "Negative amounts: %d rows"),
    (8, "invalid", "transaction_type", "invalid_types", "Invalid transaction_type values: %d rows"),
    (9, "future", "transaction_date", "future", "Future-dated transactions: %d rows"),
)


def report_from_profile(profile: DataFrame) -> DataFrame:
    """Turn a one-row profile into ordered message rows, one per non-zero check."""
    rows = F.array(
        *[
            F.struct(
                F.lit(o).cast("int").alias("ordinal"),
                F.lit(check).alias("check"),
                F.lit(column).alias("column_name"),
                F.col(src).cast("long").alias("n"),
                F.format_string(template, F.col(src)).alias("message"),
            )
            for o, check, column, src, template in REPORT_CHECKS
        ]
    )
    return profile.select(F.inline(rows)).where(F.col("n") > 0)


def quality_report(batch: DataFrame, as_of: object) -> DataFrame:
    """The batch's warnings: (ordinal, check, column_name, n, message)."""
    return report_from_profile(batch_profile(batch, as_of))


def issues_from_profile(profile: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per row of the profile: the columns to keep, total_rows, issue_count and the issue lines joined by a line feed."""
    lines = F.filter(
        F.array(*[F.when(F.col(src) > 0, F.format_string(t, F.col(src))) for _, _, _, src, t in REPORT_CHECKS]),
        lambda x: x.isNotNull(),
    )
    return profile.select(
        *keep,
        F.col("rows").cast("long").alias("total_rows"),
        F.size(lines).cast("int").alias("issue_count"),
        F.when(F.size(lines) > 0, F.array_join(lines, "\n")).alias("issues"),
    )


def null_counts(batch: DataFrame) -> DataFrame:
    """Missing values per checked column; always five rows."""
    prof = batch.agg(*[count_where(F.col(c).isNull()).alias(c) for c, _ in NULL_CHECKED])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c, _ in NULL_CHECKED])
    return prof.select(F.inline(rows))


def duplicate_id_count(batch: DataFrame, key: str = "transaction_id") -> DataFrame:
    return batch.agg(duplicate_count(key).alias("n"))


def negative_amount_count(batch: DataFrame) -> DataFrame:
    return batch.agg(count_where(F.col("amount") < 0).alias("n"))


def invalid_type_count(batch: DataFrame) -> DataFrame:
    return batch.agg(count_where(invalid_type(F.col("transaction_type"))).alias("n"))


def future_dated_count(batch: DataFrame, as_of: object) -> DataFrame:
    return batch.agg(count_where(F.col("transaction_date") > ts_literal(as_of)).alias("n"))


def duplicate_id_detail(batch: DataFrame, value_columns: list[str]) -> DataFrame:
    """Every non-null id on two or more rows: count, first position, versions.

    Rows are first reduced to distinct versions per id (a partial aggregate, so a
    hot id is combined before it is shuffled), then versions are rolled up per id.
    """
    versions = (
        batch.where(F.col("transaction_id").isNotNull())
        .groupBy(*value_columns)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min(F.struct("file_name", "line_no")).alias("_first"),
        )
    )
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.min("_first").alias("_first"),
        F.count(F.lit(1)).cast("long").alias("distinct_versions"),
    )
    return per_id.where(F.col("n_rows") > 1).select(
        "transaction_id",
        "n_rows",
        F.col("_first.file_name").alias("first_file"),
        F.col("_first.line_no").alias("first_line"),
        "distinct_versions",
        (F.col("distinct_versions") > 1).alias("conflicting"),
    )


def account_feed_quality(accounts: DataFrame, branches: DataFrame, required: list[str]) -> DataFrame:
    """One row profiling an accounts file.

    The branch lookup is reduced to its distinct codes and joined with a
    joined as adaptive execution sees fit.
    """
    codes = branches.select("bsb").where(F.col("bsb").isNotNull()).distinct().withColumn("_known", F.lit(True))
    flagged = accounts.join(codes, "bsb", "left")
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(missing).alias("missing_required"),
        duplicate_count("account_id").alias("duplicate_ids"),
        count_where(~F.coalesce(F.col("account_type").isin(*ACCOUNT_TYPES), F.lit(False))).alias("invalid_types"),
        count_where(F.col("_known").isNull()).alias("unknown_bsb"),
        count_where(
            F.col("credit_limit").isNotNull() & ~F.coalesce(F.col("account_type") == "TRANSACTION", F.lit(False))
        ).alias("limit_without_transaction"),
    )


def ledger_integrity(ledger: DataFrame, spec) -> DataFrame:
    """One row of invariants a loaded ledger must keep: rows, repeated ids,
    rows missing a required value, text over its declared width, and rows
    dated after the time they were loaded."""
    from .loads import too_long

    missing = F.lit(False)
    for c in spec.required:
        missing = missing | F.col(c).isNull()
    return ledger.agg(
        F.count(F.lit(1)).alias("rows"),
        duplicate_count(spec.key).alias("duplicate_ids"),
        count_where(missing).alias("missing_required"),
        count_where(too_long(spec)).alias("over_length"),
        count_where(F.col("transaction_date") > F.col("loaded_at")).alias("dated_after_load"),
    )
