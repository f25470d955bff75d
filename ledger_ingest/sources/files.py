"""Files in and out: input checks, CSV scans, landed lines and CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.csv_text import bind, csv_fields, csv_record, quoted_header_names, text_records
from ..schema import TableSpec
from ..tables import checkpointed

def input_manifest(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(path, bytes) of every non-empty file under the given paths.

    Only file listings and sizes are read, never file contents.
    """
    frames = [
        spark.read.format("binaryFile").load(p).select("path", F.col("length").alias("bytes")) for p in paths
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("bytes") > 0)


def require_inputs(spark: SparkSession, paths: Sequence[str]) -> None:
    """Fail, naming the path, when a required input is missing or empty."""
    for p in paths:
        try:
            found = input_manifest(spark, [p]).limit(1).count()
        except Exception as exc:
            raise FileNotFoundError(f"required input is missing: {p}") from exc
        if found == 0:
            raise FileNotFoundError(f"required input is empty: {p}")


def csv_scan(spark: SparkSession, path: str, spec: TableSpec, by_name: bool = False, strict: bool = False) -> DataFrame:
    """Read headed CSV files with the declared columns, typed, never inferred.

    By default every file's header must list the declared columns in declared order.
    With `by_name` columns are bound by name: reordered files load, and an omitted column
    with a declared default takes it.  A file with any other header is refused, naming it,
    before a row is read.

    Values are read as text.  One that does not convert becomes null, or with `strict`
    fails the read, naming its file, column and text.  Quoted fields may hold line breaks,
    and a large file is still read by many tasks.  The output carries file_name and
    line_no, the line on which the record starts.
    """
    declared = spec.file_names
    records = text_records_of(spark, path).where(F.col("line") != "")
    heads = records.where("line_no = 1").select("file_name", quoted_header_names(F.col("line")).alias("_header"))
    for file in heads.collect():
        names = file["_header"]
        unknown = [name for i, name in enumerate(names) if name not in declared or names.index(name) != i]
        missing = [name for name in declared if name not in names and not (by_name and name in spec.defaults)]
        if unknown or missing or not by_name and names != declared:
            raise ValueError(f"{file['file_name']}: header does not match the declared columns "
                             f"(unknown or repeated {unknown}, missing {missing})")
    rows = records.where("line_no > 1").join(heads, "file_name").withColumn("_fields", csv_fields(F.col("line")))
    texts = []
    for name in declared:
        text = bind(F.col("_fields"), F.col("_header"), name)
        if by_name and name in spec.defaults:
            text = F.when(F.array_contains("_header", name), text).otherwise(F.lit(spec.defaults[name]))
        texts.append(text.cast("string").alias(name))
    return rows.select(*texts, "file_name", "line_no").select(*(_typed(c, spec, strict).alias(c) for c in declared), "file_name", "line_no")


def _typed(name: str, spec: TableSpec, strict: bool) -> Column:
    value = F.col(name).try_cast(spec.type_of(name))
    if not strict:
        return value
    message = F.concat(F.col("file_name"), F.lit(f": {name} cannot hold '"), F.col(name), F.lit("'"))
    return F.when(value.isNull() & F.col(name).isNotNull(), F.raise_error(message).cast(spec.type_of(name))).otherwise(value)


def _text_splits(spark: SparkSession, path: str, **options: str) -> DataFrame:
    return spark.read.options(**options).text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files under `path` as (file_name, arrived_at, line_no, line)."""
    return number_split_lines(_text_splits(spark, path))


def text_records_of(spark: SparkSession, path: str) -> DataFrame:
    """Every CSV record of the files under `path` as (file_name, arrived_at, line_no, line)."""
    return number_split_records(_text_splits(spark, path, lineSep="\n"))


def number_split_records(raw: DataFrame) -> DataFrame:
    """Put the lines of text-file splits (file_name, arrived_at, _block, line) together to CSV records.

    Lines have to be split at line feeds alone; a carriage return before a record's end
    is not part of it.  line_no is the line on which the record starts.

    A line break is text while a quoted value is open, which is so after an odd number of
    quotes.  Each split counts its lines with an odd number; the sums over the splits
    before it tell whether it begins inside a value, so a file is never read by one task.
    Only the lines of records with line breaks are then grouped.  A last quote without a
    partner is text.
    """
    odd = (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2 == 1
    raw = raw.withColumn("_pos", F.monotonically_increasing_id()).withColumn("_odd", odd)
    splits = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first_pos"), F.count_if("_odd").alias("_turns")
    )
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in ("_n", "_turns")]
    lines = raw.join(splits.select("file_name", "_block", "_first_pos", *sums), ["file_name", "_block"]).withColumn(
        "line_no", F.col("_n_before") + F.col("_pos") - F.col("_first_pos") + 1
    )
    turn = F.col("_turns_before") + F.row_number().over(Window.partitionBy("file_name", "_block").orderBy("line_no"))
    values = lines.where("_odd").select("file_name", "line_no", F.floor((turn + 1) / 2).alias("_value"))
    spans = values.groupBy("file_name", "_value").agg(F.min("line_no").alias("_start"), F.max("line_no").alias("_end"))
    inside = spans.where("_start < _end").select("file_name", "_start", F.explode(F.sequence("_start", "_end")).alias("line_no"))
    found = lines.join(inside, ["file_name", "line_no"], "left")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = found.where("_start is not null").groupBy("file_name", F.col("_start").alias("line_no")).agg(
        F.min("arrived_at").alias("arrived_at"), F.array_join(F.transform(parts, lambda part: part["line"]), "\n").alias("line")
    )
    columns = ["file_name", "arrived_at", "line_no", "line"]
    records = found.where("_start is null").select(columns).union(joined.select(columns))
    return records.withColumn("line", F.regexp_replace("line", r"\r\z", ""))


def number_split_lines(raw: DataFrame) -> DataFrame:
    """Number the lines of text-file splits (file_name, arrived_at, _block, line).

    Line numbers are computed without a shuffle of the lines: each file split
    is read in order, so a line's number is its split's offset in the file plus
    its position in the split.  Offsets come from a per-split count (one row
    per split), so a file holding a large share of all lines is still read by
    many tasks.
    """
    raw = raw.withColumn("_pos", F.monotonically_increasing_id())
    blocks = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first_pos")
    )
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = raw.join(blocks, ["file_name", "_block"])
    return numbered.select(
        "file_name",
        "arrived_at",
        (F.col("_offset") + F.col("_pos") - F.col("_first_pos") + 1).alias("line_no"),
        "line",
    )


def number_rows(df: DataFrame, order: Sequence[str], start: int = 1, name: str = "row_no") -> DataFrame:
    """Number rows 1..n (from `start`) in a total order without one-task windows.

    Rows are range-partitioned and sorted on `order` and checkpointed, so the
    counts and the rows come from one partitioning; each partition's count,
    cumulated over the partitions (one row each), gives its first number.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    parts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first_pos"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = ranged.join(F.broadcast(parts), "_part", "inner")
    return out.withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first_pos") + start).drop(
        "_part", "_pos", "_first_pos", "_offset"
    )


def file_records(files: DataFrame) -> DataFrame:
    """The CSV records of whole files, given as (file_name, content).

    Returns file_name, record_no (the header is record 1) and record, the record's
    text without its line end.  Quoted fields may hold commas and line breaks.
    """
    return files.select("file_name", F.posexplode(text_records(F.col("content"))).alias("_pos", "record")).select(
        "file_name", (F.col("_pos") + 1).cast("long").alias("record_no"), "record"
    )


def csv_export(df: DataFrame, path: str, order: Sequence[str] | None = None) -> bool:
    """Write a table as headed CSV part files in the loader's dialect.

    Rows are sorted by `order` (range-partitioned, so part files are in order), text
    is written unchanged, line breaks included, and records end with CR LF.  An
    empty table writes nothing.  Returns whether anything was written.
    """
    if df.limit(1).count() == 0:
        return False
    rows = df.orderBy(*order) if order else df
    # A partition's first row carries the header of its part file.
    in_part = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows = rows.select(csv_record(df.dtypes).alias("record"), in_part.alias("_row"))
    head = ",".join(df.columns) + "\r\n"
    rows.select(F.when(F.col("_row") == 0, F.concat(F.lit(head), "record")).otherwise(F.col("record")).alias("value")).write.option(
        "lineSep", "\r\n"
    ).text(path)
    return True


def _part_records(spark: SparkSession, path: str) -> DataFrame:
    parts = spark.read.text(path, wholetext=True)
    return file_records(parts.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")))


def exported_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of an exported table as one file: record_no 1 is the header, the
    rows follow in file order.  Each part file is read by one task."""
    records = _part_records(spark, path)
    sizes = records.groupBy("file_name").agg((F.count("*") - 1).alias("_rows"))
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_name", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        records.join(offsets, "file_name")
        .where("record_no > 1 or _offset = 0")
        .select((F.col("record_no") + F.col("_offset")).alias("record_no"), "record")
    )


def csv_read_back(spark: SparkSession, path: str, spec_struct: StructType) -> DataFrame:
    """The rows of an exported table, typed as declared."""
    fields = csv_fields(F.col("record"))
    rows = _part_records(spark, path).where("record_no > 1").select(fields.alias("_f"))
    return rows.select(*(F.col("_f")[i].cast(c.dataType).alias(c.name) for i, c in enumerate(spec_struct)))
