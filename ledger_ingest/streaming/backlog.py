"""Load a backlog of landed files in one run, with the outcome of loading them one by one.

After an outage, or when a new installation takes over old deliveries, thousands of files
wait.  The stream in `landing` takes several Spark jobs for each.  Here all files are read,
checked and loaded together, yet every file is judged against the ledger as the files before
it left it, and gets its own audit row.

What a file may add depends on the mark that the files before it set, and the mark on what
those could add.  So the marks are guessed and corrected: given the marks, the first file
with an id adds it, and what the files add gives new marks.  The first file's mark is right
from the start, and each pass puts at least the next file's right; as late rows can't raise a
mark, two passes are usual.  The passes move only ids, dates and positions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ts_literal
from ..operators import audit, landing, loads, quality
from ..operators.joins import BROADCAST_ROWS, absent_from_target
from ..plans import jobs
from ..schema import EPOCH, RUN_SUCCESS, RUN_WARNINGS, RUNS, TRANSACTIONS
from ..sources.store import APPEND, TableStore, small_table
from .landing import FINISHED, LANDING_DAG, LOADED, QUARANTINE

_ORDER = ("file_number", "line_no")
# Most files whose headers are broadcast to every task (about a kilobyte each).
HEADERS_AT_HAND = 100_000


def load_backlog(store: TableStore, lines: DataFrame, dag_id: str = LANDING_DAG) -> DataFrame:
    """Load all landed files that have no finished run yet; returns the audit rows of this pipeline.

    lines has file_name, arrived_at, line_no and line (a whole CSV record; the header is
    line 1).  Files count in the order of arrival, then name; each is loaded as of its
    arrival.  Ledger, set-aside lines and audit rows are published in one step, so a run that
    is lost changes nothing, and repeating it adds nothing.
    """
    spark, key = store.spark, TRANSACTIONS.key
    finished = _rows_so_far(store, FINISHED, "file_name string")
    found = lines.groupBy("file_name").agg(F.min("arrived_at").alias("as_of")).join(finished, "file_name", "left_anti")
    # Files whose load was published, but whose run ended before its audit row.
    receipts = _rows_so_far(store, LOADED, jobs.RECEIPT).select(F.col("name").alias("file_name"), F.col("inserted").alias("had"), F.col("rejected").alias("had_rejected"))
    names = found.join(receipts, "file_name", "left").orderBy("as_of", "file_name").collect()
    runs = store.read(jobs.RUN_LOG)
    if names:
        files = _per_file(spark, [(i, *row) for i, row in enumerate(names)], "file_number long, file_name string, as_of timestamp_ntz, had long, had_rejected long")
        waiting = lines.join(files.select("file_name"), "file_name", "left_semi")
        too_long = loads.too_long(TRANSACTIONS, TRANSACTIONS.file_names)
        reason = F.coalesce("reason", F.when(F.col("loadable") & too_long, "too_long"))
        # Both what is loaded and what is set aside come from here, so every line is split and typed once.
        judged = landing.judge_lines(waiting, few_files=len(names) <= HEADERS_AT_HAND).withColumn("reason", reason).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        judged = judged.join(files, "file_name").persist()
        rows = judged.where("loadable").drop("line", "reason", "loadable")
        good = rows.where(~too_long & F.col("had").isNull())

        latest = store.latest(jobs.LEDGER, "transaction_date")
        start = latest if latest is not None else _dt.datetime.fromisoformat(EPOCH)
        candidates = loads.load_candidates(good, start, TRANSACTIONS)
        new = absent_from_target(candidates, store.read(jobs.LEDGER), key, candidates.count()).persist()
        marks, adds = file_marks(new, start, len(names))
        limits = _per_file(spark, list(enumerate(marks)), "file_number long, mark timestamp_ntz")
        added = loads.first_per_key(_after_marks(new, limits), key, _ORDER, count_as=None)

        incomplete = ~loads.all_present(TRANSACTIONS.required) & ~too_long & (F.col("transaction_date") > F.col("mark"))
        profile = rows.join(limits, "file_number").groupBy("file_number").agg(*quality.defect_aggregates(F.col("as_of")), F.count_if(incomplete).alias("rejected"))
        found_in = {row["file_number"]: row for row in quality.issues_from_profile(profile, keep=["file_number", "rejected"]).collect()}
        outcome = []
        for i, (name, as_of, had, had_rejected) in enumerate(names):
            rejected, issues = (found_in[i]["rejected"], found_in[i]["issues"]) if i in found_in else (0, None)
            counts = (adds[i][0] if i in adds else 0, rejected) if had is None else (had, had_rejected)
            outcome.append((i, name, as_of, issues, *counts, had is None))
        outcome = small_table(spark, outcome, "file_number long, file_name string, as_of timestamp_ntz, issues string, inserted long, rejected long, loaded_now boolean")
        last = runs.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]
        audited = outcome.select(
            (F.col("file_number") + last + 1).cast("int").alias("run_id"),
            F.lit(dag_id).alias("dag_id"),
            F.col("as_of").cast("date").alias("run_date"),
            F.col("inserted").alias("rows_ingested"),
            F.col("rejected").alias("rows_rejected"),
            F.when(F.col("issues").isNull(), RUN_SUCCESS).otherwise(RUN_WARNINGS).alias("status"),
            F.col("as_of").alias("started_at"),
            ts_literal(_dt.datetime.now().replace(microsecond=0)).alias("completed_at"),
            F.col("issues").alias("quality_issues"),
        )
        tables = {
            jobs.LEDGER: added.select(*TRANSACTIONS.file_names, F.col("as_of").alias("loaded_at")),
            QUARANTINE: _set_aside(store, judged),
            LOADED: outcome.where("loaded_now").select(F.col("file_name").alias("name"), "inserted", "rejected"),
            FINISHED: outcome.select("file_name"),
            jobs.RUN_LOG: audit.conform_runs(audited),
        }
        newest = max((latest for _, latest in adds.values()), default=None)
        if newest is None:
            del tables[jobs.LEDGER]
        store.publish_together([(name, APPEND, store.stage(name, table), newest if name == jobs.LEDGER else None) for name, table in tables.items()])
        for table in (judged, new):
            table.unpersist()
    return store.read(jobs.RUN_LOG).where(F.col("dag_id") == dag_id).select(*RUNS.names)


def file_marks(
    new: DataFrame, start: _dt.datetime, files: int
) -> tuple[list[_dt.datetime], dict[int, tuple[int, _dt.datetime]]]:
    """The mark each file is loaded behind, given the rows the ledger could take at all, and
    for each file that adds rows their number and latest time."""
    places = new.select(TRANSACTIONS.key, *_ORDER, "transaction_date")
    marks = [start] * files
    while True:
        limits = _per_file(new.sparkSession, list(enumerate(marks)), "file_number long, mark timestamp_ntz")
        added = loads.first_per_key(_after_marks(places, limits), TRANSACTIONS.key, _ORDER, count_as=None)
        adds = {number: (n, latest) for number, n, latest in added.groupBy("file_number").agg(F.count("*"), F.max("transaction_date")).collect()}
        corrected, mark = [], start
        for number in range(files):
            corrected.append(mark)
            mark = max(mark, adds[number][1]) if number in adds else mark
        if corrected == marks:
            return marks, adds
        marks = corrected


def _after_marks(rows: DataFrame, limits: DataFrame) -> DataFrame:
    return rows.join(limits, "file_number").where(F.col("transaction_date") > F.col("mark")).drop("mark")


def _per_file(spark, rows: list[tuple], schema: str) -> DataFrame:
    """A table with one row per file, broadcast unless the files are very many."""
    table = small_table(spark, rows, schema)
    return F.broadcast(table) if len(rows) <= BROADCAST_ROWS else table


def _rows_so_far(store: TableStore, table: str, schema: str) -> DataFrame:
    return store.read(table) if store.exists(table) else store.spark.createDataFrame([], schema)


def _set_aside(store: TableStore, judged: DataFrame) -> DataFrame:
    """Lines that can't be loaded and aren't set aside yet, each with its first reason."""
    place = ["file_name", "line_no"]
    bad = judged.where(F.col("reason").isNotNull()).select(*place, "reason", "line", F.col("as_of").alias("quarantined_at"))
    return bad.join(store.read(QUARANTINE).select(*place), place, "left_anti") if store.exists(QUARANTINE) else bad
