"""The run log: appending audit rows and reading run history back."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import date_literal, ts_literal
from ..schema import RUN_FAILED, RUN_SUCCESS, RUN_WARNINGS, RUNS


def run_status(issue_count: int, failed: bool) -> str:
    if failed:
        return RUN_FAILED
    return RUN_SUCCESS if issue_count == 0 else RUN_WARNINGS


def audit_row(
    spark: SparkSession,
    runs: DataFrame,
    dag_id: str,
    run_date: object,
    started_at: object,
    rows_ingested: int | None,
    rows_rejected: int | None,
    issues: Sequence[str] | None,
    failed: bool,
    completed_at: object | None = None,
) -> DataFrame:
    """The one new audit row: next run id, status from issues and failure,
    issues joined by a line feed (null if none), missing counts written as 0."""
    issues = list(issues or [])
    completed = completed_at if completed_at is not None else _dt.datetime.now().replace(microsecond=0)
    next_id = runs.agg(F.coalesce(F.max("run_id"), F.lit(0)) + 1).scalar()
    one = spark.range(1)
    return one.select(
        next_id.cast("int").alias("run_id"),
        F.lit(dag_id).alias("dag_id"),
        date_literal(run_date).alias("run_date"),
        F.lit(int(rows_ingested or 0)).cast("long").alias("rows_ingested"),
        F.lit(int(rows_rejected or 0)).cast("long").alias("rows_rejected"),
        F.lit(run_status(len(issues), failed)).alias("status"),
        ts_literal(started_at).alias("started_at"),
        ts_literal(completed).alias("completed_at"),
        F.lit("\n".join(issues) if issues else None).cast("string").alias("quality_issues"),
    )


def audit_issue_lines(runs: DataFrame) -> DataFrame:
    """One row per line of each run's stored issue text, numbered from 1."""
    return runs.where(F.col("quality_issues").isNotNull()).select(
        "run_id", F.posexplode(F.split(F.col("quality_issues"), "\n", -1)).alias("pos", "issue")
    ).select("run_id", (F.col("pos") + 1).cast("int").alias("line_no"), "issue")


def latest_run_per_day(runs: DataFrame) -> DataFrame:
    """Per (dag_id, run_date): the latest run (greatest started_at, nulls
    lowest, then greatest run_id) and the number of runs that day."""
    latest = F.max_by(
        F.struct("run_id", "status", "rows_ingested"),
        F.struct(F.col("started_at").isNotNull(), F.col("started_at"), F.col("run_id")),
    )
    return runs.groupBy("dag_id", "run_date").agg(latest.alias("_l"), F.count(F.lit(1)).alias("runs")).select(
        "dag_id",
        "run_date",
        F.col("_l.run_id").alias("run_id"),
        F.col("_l.status").alias("status"),
        F.col("_l.rows_ingested").alias("rows_ingested"),
        "runs",
    )


def run_status_summary(runs: DataFrame) -> DataFrame:
    """Runs, rows ingested and unfinished runs per pipeline, month and status."""
    return runs.groupBy("dag_id", F.trunc("run_date", "month").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("rows_ingested"), F.lit(0)).cast("long").alias("rows_ingested"),
        F.count(F.when(F.col("completed_at").isNull(), 1)).alias("open_runs"),
    )


def conform_runs(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in RUNS.columns])
