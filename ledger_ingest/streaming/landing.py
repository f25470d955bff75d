"""Ingest transaction files as they land in a folder, one audited run per file.

A Structured Streaming file source watches the landing folder and hands over the new
files.  Each file is one daily-style run: its records are numbered by the line they
start on, its header is checked and its fields bound by name, unloadable records are set
aside, the quality profile is taken, new rows are appended behind the ledger's mark, and
one audit row is written.  The stream's checkpoint records which files were
processed, so a restart continues with the next file and never rereads one.

Files that wait together come in one micro-batch and are loaded by `backlog.load_backlog`,
whose number of Spark jobs does not grow with them; each is still judged against the ledger
as the files before it left it.

A replayed micro-batch does nothing twice.  The rows of a file are published together with
their counts, so a run that ended before its audit row is not loaded again but audited
with the rows it really appended; and its audit row is published together with its name.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import ts_literal
from ..operators import landing, loads
from ..plans import jobs
from ..schema import RUNS, TRANSACTIONS
from ..sources.files import number_split_records
from ..sources.store import TableStore

log = logging.getLogger(__name__)

LANDING_DAG = "ledger_landing_ingest"
QUARANTINE = "txn_landing_quarantine"
# Names of the files whose run has been audited.
FINISHED = "txn_landing_finished"
# Counts of the files whose rows have been loaded.
LOADED = "txn_landing_loaded"


def landing_stream(
    spark: SparkSession, landing_dir: str, file_name: Column | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Lines of newly landed files with file metadata; all waiting files come in one
    micro-batch, or at most `files_per_batch`, oldest first."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.load(landing_dir)
    name = file_name if file_name is not None else F.col("_metadata.file_name")
    return raw.select(
        name.alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def process_files(
    store: TableStore,
    batch: DataFrame,
    dag_id: str = LANDING_DAG,
    arrivals: DataFrame | None = None,
) -> None:
    """One run for each file of a micro-batch, in order of arrival.

    `arrivals` (file_name, arrived_at), when given, holds the arrival times the
    delivery system recorded; otherwise a file's modification time is its
    arrival time."""
    from .backlog import load_backlog

    lines = number_split_records(batch)
    if arrivals is not None:
        lines = lines.drop("arrived_at").join(arrivals, "file_name")
    # Cached rows keep the partitions of their plan: without this, as many as a shuffle has, however few rows there are.
    lines = lines.coalesce(batch.rdd.getNumPartitions()).persist()
    try:
        files = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at")).orderBy("arrived_at", "file_name").collect()
        if len(files) > 1:
            try:
                load_backlog(store, lines, dag_id)
                return
            except Exception as exc:
                # Nothing was published.  One by one, the files before the one at fault
                # still load, and its own run is audited as failed.
                log.warning("Loading %d files together failed, so they are loaded one by one: %s", len(files), exc)
        for name, clock in files:
            process_file(store, lines.where(F.col("file_name") == name), name, clock, dag_id)
    finally:
        lines.unpersist()


def process_file(store: TableStore, lines: DataFrame, name: str, clock: _dt.datetime, dag_id: str) -> None:
    """One run for one file, given its numbered records and its time of arrival."""
    stamp = ts_literal(clock)
    store.ensure(FINISHED, T.StructType.fromDDL("file_name string"))
    store.ensure(LOADED, T.StructType.fromDDL(jobs.RECEIPT))
    already = store.read(FINISHED).where(F.col("file_name") == name).limit(1).count()
    rows = landing.loadable_rows(lines).persist()
    qres = jobs.check_quality(rows, clock)
    error = None
    res = None
    try:
        # A value over its declared length sets its line aside; the others still load.
        long_rows = rows.where(loads.too_long(TRANSACTIONS, TRANSACTIONS.file_names)).select("file_name", "line_no")
        bad, good = landing.quarantine_bad_lines(lines), rows
        if not long_rows.isEmpty():
            long_lines = lines.join(long_rows, ["file_name", "line_no"])
            long_lines = long_lines.select("file_name", "line_no", F.lit("too_long").alias("reason"), "line")
            bad = bad.unionByName(long_lines).dropDuplicates(["file_name", "line_no"])
            good = rows.join(long_rows, ["file_name", "line_no"], "left_anti")
        bad = bad.persist()
        if not bad.isEmpty() and store.exists(QUARANTINE):
            bad = bad.join(store.read(QUARANTINE).select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        if not bad.isEmpty():
            store.append(QUARANTINE, bad.withColumn("quarantined_at", stamp))
        loaded = store.read(LOADED).where(F.col("name") == name).first()
        res = loaded or jobs.load_transactions(store, good, clock, receipt=(LOADED, name))
    except Exception as exc:
        error = exc
    if not already:
        failed = error is not None
        jobs.write_audit(
            store,
            dag_id,
            clock.date(),
            clock,
            0 if failed or res is None else res.inserted,
            None if failed or res is None else res.rejected,
            qres.issues,
            failed,
            None if failed else (FINISHED, store.spark.createDataFrame([(name,)], "file_name string").coalesce(1)),
        )
    rows.unpersist()
    if error is not None:
        raise error


def run_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint: str,
    dag_id: str = LANDING_DAG,
    file_name: Column | None = None,
    arrivals: DataFrame | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every file that landed since the last run, oldest first, then
    stop; returns the audit rows of this pipeline."""
    stream = landing_stream(spark, landing_dir, file_name, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(lambda df, _: process_files(store, df, dag_id, arrivals))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read(jobs.RUN_LOG).where(F.col("dag_id") == dag_id).select(*RUNS.names)
