"""Jobs on delivered CSV files held whole, one row per file, and first-time table setup.

`<folder>/csv_files.parquet` has feed ('transactions' or 'accounts'), file_name and
content, a file's whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ts_literal
from ..functions.csv_text import csv_fields, quoted_header_names
from ..operators import landing, loads, reconcile
from ..operators.conform import conform_records
from ..schema import ACCOUNTS, RUNS, TRANSACTIONS, TableSpec
from ..sources.files import file_records
from ..sources.store import APPEND, REPLACE, TableStore
from ..tables import Inputs, new_run_folder
from . import jobs
from .runs import RUN_CLOCK, open_run


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every delivered file as its text fields; an empty field is null."""
    return _fields(Inputs(spark, folder).csv_files)


def _fields(files: DataFrame) -> DataFrame:
    return file_records(files).select("file_name", "record_no", csv_fields(F.col("record")).alias("fields"))


def conform(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered account records in the account master's columns and types."""
    files = Inputs(spark, folder).csv_files.where("feed = 'accounts'")
    return conform_records(_fields(files), ACCOUNTS)


def load_csv_files(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Load the delivered transaction files; returns what became of each file.

    A file with a wrong header, a record of another length, a value that does not
    convert or an over-long text is refused whole.  The records of all other files
    are one batch for the incremental load.
    """
    inp, store = open_run(spark, folder, "load-csv-files")
    files = inp.csv_files.where("feed = 'transactions'")
    mark = loads.mark_value(store.read(jobs.LEDGER))
    lines = file_records(files).withColumnsRenamed({"record_no": "line_no", "record": "line"})
    bound = landing.bind_lines(lines, TRANSACTIONS, quoted_header_names)
    late = F.coalesce(loads.after_mark("transaction_date", mark), F.lit(False))
    checked = bound.select(
        "file_name",
        "line_no",
        *TRANSACTIONS.file_names,
        (~F.col("count_ok")).alias("_count"),
        landing.first_unparseable_in_declared_order().isNotNull().alias("_text"),
        (late & loads.too_long(TRANSACTIONS)).alias("_length"),
    )
    # Written once: the checks, the load and the report read the parsed records again.
    parsed = store.read_version_path(store.stage("csv_records", checked))
    faults = parsed.groupBy("file_name").agg(
        F.count("*").alias("records"), *(F.bool_or(c).alias(c) for c in ("_count", "_text", "_length"))
    )
    heads = landing.file_headers(lines, TRANSACTIONS, quoted_header_names).select("file_name", "valid")
    error = (
        F.when(~F.coalesce("valid", F.lit(False)), "header")
        .when(F.col("_count"), "field_count")
        .when(F.col("_text"), "unparseable")
        .when(F.col("_length"), "length")
    )
    judged = files.select("file_name").join(heads, "file_name", "left").join(faults, "file_name", "left")
    judged = judged.select("file_name", F.coalesce("records", F.lit(0)).alias("records"), error.alias("error"))
    batch = parsed.join(judged.where("error is null").select("file_name"), "file_name", "left_semi")
    batch = batch.select(*TRANSACTIONS.file_names, "file_name", "line_no")
    ledger = store.read(jobs.LEDGER)
    jobs.load_transactions(store, batch, as_of)
    outcome = reconcile.load_breakdown_by_file(batch, ledger, TRANSACTIONS, mark).drop("rows_read")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in outcome.columns if c != "file_name"]
    return judged.join(outcome, "file_name", "left").select("file_name", "records", "error", *counts)


ACCOUNTS_ASIDE = "acct_set_aside"


def load_account_files(spark: SparkSession, folder: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Load the delivered account files into the master; returns the master afterwards."""
    inp, store = open_run(spark, folder, "load-account-files")
    load_account_records(store, inp.csv_files.where("feed = 'accounts'"), as_of)
    return store.read(jobs.MASTER).select(*ACCOUNTS.names)


def load_account_records(store: TableStore, files: DataFrame, as_of: object) -> None:
    """Upsert the records of account files (file_name, arrived_at, content) into the master.

    Files count in order of arrival.  A record with a value that does not convert, a missing
    required value or an over-long text is kept in the table `acct_set_aside` with its
    reasons, once however often its file is loaded; all others are loaded by the rules of
    the daily upsert.  Master and set-aside records are published in one step.
    """
    failed = F.transform("unconvertible", lambda name: F.concat(name, F.lit(":unconvertible")))
    empty = F.transform("unconvertible", lambda name: F.concat(name, F.lit(":null")))
    reasons = F.concat(failed, F.array_except(loads.violations(ACCOUNTS, ACCOUNTS.file_names), empty))
    typed = conform_records(_fields(files), ACCOUNTS).withColumn("reasons", reasons).drop("unconvertible")
    typed = typed.join(files.select("file_name", "arrived_at"), "file_name")
    records = store.read_version_path(store.stage("acct_records", typed))
    accepted = loads.collapse_accounts(records.where("size(reasons) = 0"), ACCOUNTS, ("arrived_at", "file_name", "record_no"))
    merged = loads.upsert(store.read(jobs.MASTER), accepted, ACCOUNTS, as_of).select(*ACCOUNTS.names)
    aside = records.where("size(reasons) > 0").withColumn("as_of", ts_literal(as_of))
    if store.exists(ACCOUNTS_ASIDE):
        aside = aside.join(store.read(ACCOUNTS_ASIDE).select("file_name", "record_no"), ["file_name", "record_no"], "left_anti")
    store.publish_together([
        (jobs.MASTER, REPLACE, store.stage(jobs.MASTER, merged), None),
        (ACCOUNTS_ASIDE, APPEND, store.stage(ACCOUNTS_ASIDE, aside), None),
    ])


TABLES = {"transactions": TRANSACTIONS, "accounts": ACCOUNTS, "pipeline_runs": RUNS}


def create_catalog_tables(spark: SparkSession, location: str, prefix: str = "") -> None:
    """Create the schemas raw, staging and marts and the target tables in raw, where absent.

    Columns carry their declared types and text widths, which Spark enforces on
    insert.  `prefix` goes before the schema names.
    """
    for schema in ("raw", "staging", "marts"):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{prefix}{schema}` LOCATION '{location}/{schema}'")
    for name, spec in TABLES.items():
        columns = ", ".join(f"`{c}` {_declared_type(spec, c)}" for c in spec.names)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{prefix}raw`.`{name}` ({columns}) USING parquet")


def _declared_type(spec: TableSpec, column: str) -> str:
    width = spec.max_lengths.get(column)
    kind = f"VARCHAR({width})" if width else spec.type_of(column).simpleString()
    return f"{kind} NOT NULL" if column in spec.required else kind


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Set up the target tables, fill them with the rows held so far, set them up
    again, which changes nothing, and describe every column."""
    location = new_run_folder(spark, "catalog")
    prefix = location.rsplit("/", 1)[-1].replace("-", "_") + "_"
    create_catalog_tables(spark, location, prefix)
    inp = Inputs(spark, folder)
    for name, spec in TABLES.items():
        inp_table = getattr(inp, spec.name).select(*spec.names)
        inp_table.write.insertInto(f"`{prefix}raw`.`{name}`")
    create_catalog_tables(spark, location, prefix)
    described = [_described(spark.table(f"`{prefix}raw`.`{name}`"), name, spec) for name, spec in TABLES.items()]
    return described[0].unionByName(described[1]).unionByName(described[2])


def _described(table: DataFrame, name: str, spec: TableSpec) -> DataFrame:
    rows = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(i).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(kind).alias("data_type"),
            F.lit(c in spec.required).alias("required"),
            F.lit(spec.max_lengths.get(c)).cast("int").alias("max_length"),
            F.count(c).alias("filled"),
        )
        for i, (c, kind) in enumerate(table.dtypes, start=1)
    ]
    return table.agg(F.array(*rows).alias("columns")).select(F.inline("columns"))
