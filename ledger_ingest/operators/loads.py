"""Keyed incremental loads: the high-water mark, first-row-wins deduplication,
insert-if-absent and the account upsert.

First-row-wins is an aggregate, not a window: the minimum of a struct that
starts with the file position picks the first row of each key.  Spark combines
it map-side, so a key repeated across a third of the batch is reduced inside
each task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import all_present, epoch, names_where, ts_literal
from ..schema import TableSpec
from .joins import absent_from_target

FILE_ORDER = ("file_name", "line_no")


class LoadError(RuntimeError):
    """A batch that must not be loaded at all (nothing was written)."""


def high_water_mark(target: DataFrame, ts_col: str = "transaction_date") -> DataFrame:
    """One row, `mark`: the latest time in the whole target, epoch when empty."""
    return target.agg(F.coalesce(F.max(ts_col), epoch()).alias("mark"))


def mark_value(target: DataFrame, ts_col: str = "transaction_date") -> _dt.datetime:
    """The mark as a value, so a run filters against a fixed literal that
    reaches the scan and cannot move while the run appends."""
    return high_water_mark(target, ts_col).first()["mark"]


def after_mark(ts_col: str, mark: object) -> Column:
    mark_col = mark if isinstance(mark, Column) else ts_literal(mark)
    return F.col(ts_col) > mark_col


def filter_after_mark(batch: DataFrame, mark: object, ts_col: str = "transaction_date") -> DataFrame:
    """Rows strictly after the mark; equal, older and undated rows drop out."""
    return batch.where(after_mark(ts_col, mark))


def complete_rows(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows with every required value present."""
    return batch.where(all_present(spec.required))


def violations(spec: TableSpec, present: Sequence[str] | None = None) -> Column:
    """Per row: 'COLUMN:null' for missing required values and 'COLUMN:length'
    for text over its declared length, in table column order.  With `present`,
    only those columns are checked."""
    checks = []
    for name in spec.names:
        if present is not None and name not in present:
            continue
        if name in spec.required:
            checks.append((f"{name}:null", F.col(name).isNull()))
        if name in spec.max_lengths:
            checks.append((f"{name}:length", F.char_length(F.col(name)) > spec.max_lengths[name]))
    return names_where(checks)


def too_long(spec: TableSpec, columns: Sequence[str] | None = None) -> Column:
    """True when any text value is longer than its declared length."""
    cond = F.lit(False)
    for name, limit in spec.max_lengths.items():
        if columns is None or name in columns:
            cond = cond | F.coalesce(F.char_length(F.col(name)) > limit, F.lit(False))
    return cond


def first_per_key(
    batch: DataFrame,
    key: str,
    order: Sequence[str] = FILE_ORDER,
    count_as: str | None = "n_rows",
) -> DataFrame:
    """One row per key: the row that comes first in `order`, plus a row count.

    Rows tied on the whole order are copies of one another, so the pick among
    them does not matter.
    """
    rest = [c for c in batch.columns if c != key and c not in order]
    aggs = [F.min(F.struct(*order, *rest)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = batch.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_first.{c}").alias(c) for c in [*order, *rest]]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def insert_if_absent(batch: DataFrame, target: DataFrame, key: str, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """First row per non-null key of the batch, kept only if the target lacks the key."""
    firsts = first_per_key(batch.where(F.col(key).isNotNull()), key, order, count_as=None)
    return absent_from_target(firsts, target, key)


def load_candidates(batch: DataFrame, mark: object, spec: TableSpec, ts_col: str = "transaction_date") -> DataFrame:
    """Rows a load considers: after the mark and with all required values."""
    return complete_rows(filter_after_mark(batch, mark, ts_col), spec)


def rows_to_append(
    batch: DataFrame,
    target: DataFrame,
    spec: TableSpec,
    as_of: object,
    mark: object | None,
    order: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """The rows an incremental load appends, in the target's layout.

    After the mark (skipped when `mark` is None, as in a backfill), complete,
    first per key in file order, and absent from the target; stamped with
    loaded_at = as_of and otherwise unchanged.
    """
    rows = batch if mark is None else filter_after_mark(batch, mark)
    rows = complete_rows(rows, spec)
    new = insert_if_absent(rows, target, spec.key, order)
    return new.select(*spec.file_names).withColumn("loaded_at", ts_literal(as_of))


def collapse_accounts(feed: DataFrame, spec: TableSpec, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """One row per account: attributes of its first complete row in file order,
    balance of its last, and the number of rows."""
    key = spec.key
    attrs = [c for c in spec.file_names if c not in (key, "balance")]
    rows = complete_rows(feed, spec)
    out = rows.groupBy(key).agg(
        F.min(F.struct(*order, *attrs)).alias("_first"),
        F.max(F.struct(*order, "balance")).alias("_last"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    cols = [F.col(key)] + [F.col(f"_first.{c}").alias(c) for c in attrs] + [F.col("_last.balance").alias("balance")]
    return out.select(*cols, "n_rows").select(*spec.file_names, "n_rows")


def upsert(
    master: DataFrame,
    collapsed: DataFrame,
    spec: TableSpec,
    as_of: object,
    update_cols: Sequence[str] = ("balance",),
) -> DataFrame:
    """The master after merging collapsed feed rows into it.

    New keys are inserted whole; for known keys only `update_cols` and loaded_at
    change (loaded_at even when nothing changed); master-only keys stay as they
    are.  Sides are chosen by presence flags, so a null in the feed overwrites
    nothing it should not and a null update value is kept as null.
    """
    key = spec.key
    m = master.select(*[F.col(c).alias(f"m_{c}") for c in spec.names], F.lit(True).alias("_in_m"))
    f = collapsed.select(*[F.col(c).alias(f"f_{c}") for c in spec.file_names], F.lit(True).alias("_in_f"))
    joined = m.join(f, F.col(f"m_{key}") == F.col(f"f_{key}"), "full_outer")
    in_m = F.coalesce(F.col("_in_m"), F.lit(False))
    in_f = F.coalesce(F.col("_in_f"), F.lit(False))
    out = []
    for c in spec.names:
        if c == "loaded_at":
            val = F.when(in_f, ts_literal(as_of)).otherwise(F.col("m_loaded_at"))
        elif c in update_cols:
            val = F.when(in_f, F.col(f"f_{c}")).otherwise(F.col(f"m_{c}"))
        else:
            val = F.when(in_m, F.col(f"m_{c}")).otherwise(F.col(f"f_{c}"))
        out.append(val.cast(spec.type_of(c)).alias(c))
    return joined.select(*out, in_m.alias("_in_master"), in_f.alias("_in_feed"))


def upsert_counts(merged: DataFrame) -> DataFrame:
    """Keys inserted, updated and kept by an upsert, and the resulting row count."""
    return merged.agg(*upsert_measures())


def upsert_measures() -> list[Column]:
    """The aggregates of upsert_counts, also usable while the merged rows are written."""
    return [
        F.count(F.when(~F.col("_in_master") & F.col("_in_feed"), 1)).alias("keys_inserted"),
        F.count(F.when(F.col("_in_master") & F.col("_in_feed"), 1)).alias("keys_updated"),
        F.count(F.when(F.col("_in_master") & ~F.col("_in_feed"), 1)).alias("keys_kept"),
        F.count(F.lit(1)).alias("master_rows"),
    ]
