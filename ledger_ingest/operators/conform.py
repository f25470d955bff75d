"""Shaping a batch to a target table: projection and typing, column defaults,
declared constraints and the load time stamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import names_where, ts_literal
from ..functions.csv_text import bind
from ..schema import TableSpec
from .loads import violations

DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
MONEY_TEXT = r"^-?\d+(\.\d+)?\z"


def conform(batch: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Project a batch to the target's file columns, each coerced to its declared
    type with try_cast (money rounds half away from zero to two places; text
    that does not convert becomes null).  Columns the batch lacks stay absent,
    so apply_defaults can tell an omitted column from an empty value."""
    cols = [F.col(c).try_cast(spec.type_of(c)).alias(c) for c in spec.file_names if c in batch.columns]
    cols += [F.col(c) for c in keep if c in batch.columns]
    return batch.select(*cols)


def unconvertible(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows where a value was present as text but does not convert to its type."""
    cond = F.lit(False)
    for c in spec.file_names:
        if c in batch.columns and spec.type_of(c).simpleString() != "string":
            cond = cond | (F.col(c).isNotNull() & F.col(c).try_cast(spec.type_of(c)).isNull())
    return batch.where(cond)


def conform_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Type the data records of CSV files (file_name, record_no, fields) as declared.

    Values bind by header name, in any column order.  Dates must be written
    yyyy-MM-dd and money as plain digits; `unconvertible` names the columns whose
    text does not convert, and their values are null.  No record is dropped.
    """
    names = F.transform("fields", lambda name: F.coalesce(name, F.lit("")))
    heads = records.where("record_no = 1").select("file_name", names.alias("_header"))
    bound = records.where("record_no > 1").join(heads, "file_name")
    text = {c: bind(F.col("fields"), F.col("_header"), c) for c in spec.file_names}
    typed, failed = [], []
    for c in spec.file_names:
        kind = spec.type_of(c).typeName()
        value = text[c]
        if kind != "string":
            pattern = DATE_TEXT if kind == "date" else MONEY_TEXT
            value = F.when(text[c].rlike(pattern), text[c].try_cast(spec.type_of(c)))
            failed.append((c, text[c].isNotNull() & value.isNull()))
        typed.append(value.alias(c))
    return bound.select("file_name", "record_no", *typed, names_where(failed).alias("unconvertible"))


def apply_defaults(batch: DataFrame, spec: TableSpec, as_of: object) -> DataFrame:
    """Fill columns the batch omits entirely: declared defaults, and loaded_at
    with the run's clock.  A present column keeps its nulls."""
    out = batch
    for name, value in spec.defaults.items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(value).cast(spec.type_of(name)))
    if "loaded_at" in spec.names and "loaded_at" not in out.columns:
        out = stamp_loaded_at(out, as_of)
    return out


def enforce_constraints(batch: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows meeting the declared constraints (required values
    present, text within its width) and rows that break them, with the list of
    violations."""
    tagged = batch.withColumn("violations", violations(spec, batch.columns))
    valid = tagged.where(F.size("violations") == 0).drop("violations")
    broken = tagged.where(F.size("violations") > 0)
    return valid, broken


def stamp_loaded_at(batch: DataFrame, as_of: object) -> DataFrame:
    """One load time for the whole batch."""
    return batch.withColumn("loaded_at", ts_literal(as_of))
