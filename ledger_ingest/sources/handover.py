"""CSV files of bounded size with a manifest that proves each of them arrived whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.csv_text import csv_record
from .files import number_rows

FILE_RECORDS = 5000
MANIFEST = "file_no long, first_record long, records long, amount_total decimal(22,2), bytes long, sha256 string"


def export_with_manifest(table: DataFrame, path: str, order: Sequence[str], amount: str = "amount", file_records: int = FILE_RECORDS) -> DataFrame:
    """Write a table's rows in `order` as headed CSV files of `file_records` rows each.

    The files lie in <path>/files/file_no=<n>, one each, and <path>/manifest, a CSV file
    written after them, lists them: place of the first record, records, total of the `amount`
    column, size and SHA-256, both taken from the file as it was written.  Returns the
    manifest.  An empty table writes nothing.
    """
    spark = table.sparkSession
    if table.isEmpty():
        return spark.createDataFrame([], MANIFEST)
    rows = number_rows(table, order, name="record_no")
    file_no = F.expr(f"(record_no - 1) div {file_records} + 1").alias("file_no")
    head = F.when((F.col("record_no") - 1) % file_records == 0, ",".join(table.columns) + "\r\n").otherwise("")
    lines = rows.select(file_no, "record_no", F.concat(head, csv_record(table.dtypes)).alias("value"))
    placed = lines.repartition("file_no").sortWithinPartitions("file_no", "record_no").select("file_no", "value")
    placed.write.partitionBy("file_no").option("lineSep", "\r\n").option("maxRecordsPerFile", 0).text(f"{path}/files")
    totals = rows.groupBy(file_no).agg(
        F.min("record_no").alias("first_record"), F.count("*").alias("records"), F.sum(amount).cast("decimal(22,2)").alias("amount_total")
    )
    written = spark.read.format("binaryFile").load(f"{path}/files")
    proofs = written.select(F.col("file_no").cast("long"), F.col("length").alias("bytes"), F.sha2("content", 256).alias("sha256"))
    totals.join(proofs, "file_no").orderBy("file_no").write.option("header", "true").csv(f"{path}/manifest")
    return spark.read.schema(MANIFEST).option("header", "true").csv(f"{path}/manifest")
