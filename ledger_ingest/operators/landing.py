"""Landed transaction files as tables of lines.

A landing folder is read as rows of (file_name, arrived_at, line_no, line)
(see sources.text_lines).  Working on lines lets the loader check each file's
header before binding, bind fields by header name (so reordered files load),
type values strictly, and set aside exactly the lines that cannot be loaded.

Each data line meets its file's header through a keyed lookup of one row per
file, broadcast when the number of files is under the checked bound, so a file
holding most of the lines still spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.csv_text import (
    csv_fields,
    header_missing,
    header_names,
    header_unknown,
    parse_decimal,
    parse_timestamp,
)
from ..schema import TRANSACTIONS, TableSpec

TIMESTAMP_COLUMNS = ("transaction_date",)
DECIMAL_COLUMNS = ("amount", "balance_after")
# The only declared column a file may omit; it then takes its default.
OPTIONAL_COLUMNS = ("status",)


def _declared(spec: TableSpec) -> list[str]:
    return spec.file_names


def file_headers(
    lines: DataFrame, spec: TableSpec = TRANSACTIONS, names: Callable[[Column], Column] = header_names
) -> DataFrame:
    """One row per file: its header names (split by `names`) and the header checks."""
    declared = _declared(spec)
    needed = [c for c in declared if c not in OPTIONAL_COLUMNS]
    header = names(F.col("line"))
    heads = lines.where(F.col("line_no") == 1).select("file_name", header.alias("header")).dropDuplicates(
        ["file_name"]
    )
    return heads.select(
        "file_name",
        "header",
        header_missing(F.col("header"), needed).alias("missing"),
        header_unknown(F.col("header"), declared).alias("unknown"),
        F.array_contains(F.col("header"), "status").alias("has_status"),
    ).withColumn("valid", (F.size("missing") == 0) & (F.size("unknown") == 0))


def validate_file_headers(lines: DataFrame, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    return file_headers(lines, spec).select("file_name", "valid", "missing", "unknown", "has_status")


def _typed(name: str, text: Column) -> Column:
    if name in TIMESTAMP_COLUMNS:
        return parse_timestamp(text)
    if name in DECIMAL_COLUMNS:
        return parse_decimal(text)
    return text


def bind_lines(
    lines: DataFrame,
    spec: TableSpec = TRANSACTIONS,
    names: Callable[[Column], Column] = header_names,
    few_files: bool = False,
) -> DataFrame:
    """Data lines bound to their file's header, with raw texts and typed values.

    Output keeps file_name, line_no, line, the header checks, `count_ok`, the
    text of each declared column as `_t_<name>` and its typed value as `<name>`.
    A missing optional column takes its declared default.  With `few_files` every task gets
    all headers, and the lines are not shuffled.
    """
    declared = _declared(spec)
    # Where each file has the declared columns is looked up once a file, not once a line.
    places = F.array(*(F.array_position("header", name).cast("int") for name in declared))
    heads = file_headers(lines, spec, names).withColumn("_places", places)
    data = lines.where(F.col("line_no") > 1).select("file_name", "line_no", "line")
    bound = data.join(F.broadcast(heads) if few_files else heads, "file_name")
    # Exploding an array of one keeps a later filter from splitting the line anew for each column it uses.
    bound = bound.select("*", F.explode(F.array(csv_fields(F.col("line")))).alias("_fields")).withColumn(
        "count_ok", F.size("_fields") == F.size("header")
    )
    cols = []
    for i, name in enumerate(declared):
        place = F.col("_places")[i]
        text = F.when(F.col("count_ok") & (place > 0), F.try_element_at("_fields", place))
        cols.append(text.alias(f"_t_{name}"))
    bound = bound.select("*", *cols)
    typed = []
    for name in declared:
        value = _typed(name, F.col(f"_t_{name}"))
        if name in spec.defaults and name in OPTIONAL_COLUMNS:
            value = F.when(
                F.col("count_ok"),
                F.when(F.col("has_status"), value).otherwise(F.lit(spec.defaults[name])),
            )
        typed.append(value.cast(spec.type_of(name)).alias(name))
    return bound.select("*", *typed).drop("_fields", "_places")


def _bad_text(name: str) -> Column:
    return F.col(f"_t_{name}").isNotNull() & F.col(name).isNull()


def first_unparseable_in_header_order() -> Column:
    cands = F.array(
        *[
            F.when(_bad_text(c), F.struct(F.array_position(F.col("header"), c).alias("pos"), F.lit(c).alias("name")))
            for c in (*TIMESTAMP_COLUMNS, *DECIMAL_COLUMNS)
        ]
    )
    return F.array_min(F.filter(cands, lambda x: x.isNotNull()))["name"]


def first_unparseable_in_declared_order() -> Column:
    out = F.lit(None).cast("string")
    for c in reversed((*TIMESTAMP_COLUMNS, *DECIMAL_COLUMNS)):
        out = F.when(_bad_text(c), F.lit(c)).otherwise(out)
    return out


def parse_transaction_files(lines: DataFrame, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    """Typed rows of files with a valid header, one per data line, with its outcome:
    'field_count', 'unparseable:COLUMN' (first in header order) or null."""
    bound = bind_lines(lines, spec).where(F.col("valid"))
    bad = first_unparseable_in_header_order()
    error = F.when(~F.col("count_ok"), F.lit("field_count")).when(
        bad.isNotNull(), F.concat(F.lit("unparseable:"), bad)
    )
    return bound.select("file_name", "line_no", error.alias("error"), *spec.file_names)


def judge_lines(lines: DataFrame, spec: TableSpec = TRANSACTIONS, few_files: bool = False) -> DataFrame:
    """Every data line with its typed values and what is to become of it.

    `reason` is the first that keeps it from being loaded: header, field_count,
    unparseable:COLUMN or missing:COLUMN.  `loadable` says whether it passes the header,
    field-count and parse checks (required values may still be missing; the load rejects those).
    Persist this where both are needed, so that each line is split and typed once.
    """
    bound = bind_lines(lines, spec, few_files=few_files).withColumn("_bad", first_unparseable_in_declared_order())
    missing = F.lit(None).cast("string")
    for c in reversed(spec.required):
        missing = F.when(F.col(c).isNull(), F.lit(c)).otherwise(missing)
    reason = (
        F.when(~F.col("valid"), F.lit("header"))
        .when(~F.col("count_ok"), F.lit("field_count"))
        .when(F.col("_bad").isNotNull(), F.concat(F.lit("unparseable:"), "_bad"))
        .when(missing.isNotNull(), F.concat(F.lit("missing:"), missing))
    )
    loadable = F.col("valid") & F.col("count_ok") & F.col("_bad").isNull()
    return bound.select(*spec.file_names, "file_name", "line_no", "line", reason.alias("reason"), loadable.alias("loadable"))


def quarantine_bad_lines(lines: DataFrame, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    """Data lines that cannot be loaded, with the first reason that applies."""
    return judge_lines(lines, spec).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def loadable_rows(lines: DataFrame, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    """Typed rows of data lines that pass header, field-count and parse checks."""
    return judge_lines(lines, spec).where("loadable").select(*spec.file_names, "file_name", "line_no")


def apply_status_default(lines: DataFrame, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    """Status of each data line whose field count matches its header: the
    written value, or the default when the file omits the column."""
    bound = bind_lines(lines, spec)
    return bound.where(F.col("count_ok")).select("file_name", "line_no", "status")


def source_manifest(lines: DataFrame) -> DataFrame:
    """One row per landed file: arrival time, line count and size in bytes
    (UTF-8 bytes of every line plus a CRLF line end)."""
    return lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 2).cast("long").alias("bytes"),
    )


def detect_redelivered_files(lines: DataFrame) -> DataFrame:
    """Files that repeat an earlier file line for line, with the earliest such file.

    Files are first grouped by a fingerprint (line count and two independent
    64-bit hashes of every (line_no, line), combined order-free with XOR), so no
    pairs are formed.  Each file is then compared line by line with the earliest
    file of its group, joined on (file, line_no), so the check is exact.
    """
    fp = lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64(F.lit("a"), F.col("line_no"), F.col("line"))).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("b"), F.col("line_no"), F.col("line"))).alias("h2"),
    )
    group = ["n_lines", "h1", "h2"]
    first = fp.groupBy(*group).agg(F.min(F.struct("arrived_at", "file_name")).alias("_first"))
    cands = fp.join(first, group, "inner").where(F.col("file_name") != F.col("_first.file_name")).select(
        "file_name", F.col("_first.file_name").alias("same_as"), "n_lines"
    )
    mine = lines.select("file_name", "line_no", "line").join(cands, "file_name")
    # Only the files that others may repeat are read as the comparison side.
    originals = cands.select(F.col("same_as").alias("file_name")).distinct()
    theirs = lines.join(originals, "file_name", "left_semi").select(
        F.col("file_name").alias("same_as"), "line_no", F.col("line").alias("_their_line")
    )
    compared = mine.join(theirs, ["same_as", "line_no"], "inner")
    checked = compared.groupBy("file_name", "same_as", "n_lines").agg(
        F.count(F.lit(1)).alias("_matched"),
        F.count(F.when(~F.col("line").eqNullSafe(F.col("_their_line")), 1)).alias("_diff"),
    )
    return checked.where((F.col("_diff") == 0) & (F.col("_matched") == F.col("n_lines"))).select(
        "file_name", "same_as"
    )
