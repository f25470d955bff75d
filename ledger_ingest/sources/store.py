"""Parquet tables published atomically through a commit log.

Plain Parquet has no transactions: overwriting a folder that a plan still reads
loses data, and a crashed append leaves half a batch visible.  Each table here
is therefore a list of immutable data folders.  A write goes to a fresh,
uniquely named folder; only after Spark has committed the whole job is one small
entry added to the table's commit log.  Readers see exactly the folders that the
log names: an append adds a folder, a replace starts a new list.  A crash before
the log entry leaves an unreferenced folder that no reader ever sees, and a
retry writes a new folder of its own.

Assumes one writer per table at a time.  A folder already holding a table (for
example a delivered Parquet file) can be registered as its first version
without copying it.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

LOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("version", IntegerType(), False),
        StructField("action", StringType(), False),
        StructField("path", StringType(), False),
        StructField("committed_at", TimestampNTZType(), False),
        # Latest event time in the committed rows, when the writer knows it.
        StructField("max_ts", TimestampNTZType(), True),
    ]
)

APPEND = "append"
REPLACE = "replace"


@dataclass(frozen=True)
class Commit:
    table_name: str
    version: int
    action: str
    path: str
    max_ts: _dt.datetime | None = None


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str) -> DataFrame:
    """A few rows as a table of one partition; by default each core would get its own."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: list[Commit] | None = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/commit_log"

    def _commits(self) -> list[Commit]:
        """Commits so far: read from the log once, then kept up to date by this
        store's own commits (the single writer)."""
        if self._known is None:
            self._known = self._read_log()
        return self._known

    def refresh(self) -> None:
        """Forget the cached log, e.g. after another process committed."""
        self._known = None

    def _read_log(self) -> list[Commit]:
        try:
            rows = (
                self.spark.read.schema(LOG_SCHEMA)
                .option("recursiveFileLookup", "true")
                .parquet(self.log_path)
                .collect()
            )
        except Exception as exc:  # no commit yet: the log folder does not exist
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted(
            (Commit(r.table_name, r.version, r.action, r.path, r.max_ts) for r in rows),
            key=lambda c: (c.table_name, c.version),
        )

    def history(self, table: str) -> list[Commit]:
        return [c for c in self._commits() if c.table_name == table]

    def current_commits(self, table: str) -> list[Commit]:
        commits: list[Commit] = []
        for c in self.history(table):
            commits = [c] if c.action == REPLACE else commits + [c]
        return commits

    def current_paths(self, table: str) -> list[str]:
        return [c.path for c in self.current_commits(table)]

    def latest(self, table: str, ts_col: str) -> _dt.datetime | None:
        """The latest `ts_col` in the table.  Versions whose writer recorded it
        answer from the commit log; only the others are scanned (one column)."""
        commits = self.current_commits(table)
        values = [c.max_ts for c in commits if c.max_ts is not None]
        unknown = [c.path for c in commits if c.max_ts is None]
        if unknown:
            from pyspark.sql import functions as F

            scanned = self.spark.read.parquet(*unknown).agg(F.max(ts_col)).first()[0]
            if scanned is not None:
                values.append(scanned)
        return max(values) if values else None

    def exists(self, table: str) -> bool:
        return bool(self.history(table))

    def version(self, table: str) -> int:
        hist = self.history(table)
        return hist[-1].version if hist else 0

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        paths = self.current_paths(table)
        if not paths:
            raise LookupError(f"table {table!r} has no published version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def publish_together(self, entries: Sequence[tuple[str, str, str, _dt.datetime | None]]) -> list[Commit]:
        """Publish folders, given as (table, action, path, latest event time if known), in
        one log write: readers see all of them or none."""
        now, versions, commits = _dt.datetime.now(), {}, []
        for table, action, path, max_ts in entries:
            versions[table] = versions.get(table, self.version(table)) + 1
            commits.append(Commit(table, versions[table], action, path, max_ts))
        rows = [(c.table_name, c.version, c.action, c.path, now, c.max_ts) for c in commits]
        name = f"{commits[0].table_name}-v{commits[0].version:08d}-{uuid.uuid4().hex[:8]}"
        small_table(self.spark, rows, LOG_SCHEMA).write.parquet(f"{self.log_path}/{name}")
        self._commits().extend(commits)
        return commits

    def _commit(self, table: str, action: str, path: str, max_ts: _dt.datetime | None = None) -> Commit:
        return self.publish_together([(table, action, path, max_ts)])[0]

    def register_many(self, tables: dict[str, str]) -> list[Commit]:
        """Publish existing folders or files as new versions of several tables."""
        return self.publish_together([(table, REPLACE, path, None) for table, path in tables.items()])

    def register(self, table: str, path: str) -> Commit:
        """Publish an existing folder or file as a new version (replace)."""
        return self._commit(table, REPLACE, path)

    def stage(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write rows to a fresh folder without publishing them."""
        path = f"{self.root}/data/{table}/part-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path)
        return path

    def restate(self, table: str, folders: Sequence[tuple[str, _dt.datetime | None]]) -> None:
        """Make these folders, each with its latest event time if known, the table's
        whole content.  One log write publishes them all."""
        self.publish_together([(table, APPEND if i else REPLACE, path, ts) for i, (path, ts) in enumerate(folders)])

    def publish(self, table: str, path: str, action: str = APPEND, max_ts: _dt.datetime | None = None) -> Commit:
        return self._commit(table, action, path, max_ts)

    def append(self, table: str, df: DataFrame, max_ts: _dt.datetime | None = None) -> Commit:
        """Add rows to a table; all of them become visible at once or none do.
        `max_ts`, the latest event time in the rows, lets later marks skip them."""
        return self.publish(table, self.stage(table, df), APPEND, max_ts)

    def replace(self, table: str, df: DataFrame, max_ts: _dt.datetime | None = None) -> Commit:
        """Publish a complete new snapshot of a table in place of the old one."""
        return self.publish(table, self.stage(table, df), REPLACE, max_ts)

    def compact(self, table: str) -> Commit:
        """Rewrite a table's many appended folders as one folder and publish it in
        their place.  The reader packs small files into splits of up to
        spark.sql.files.maxPartitionBytes, so no shuffle is needed; old folders
        stay as they are for readers still using them."""
        ts = None
        if "transaction_date" in self.read(table).columns:
            ts = self.latest(table, "transaction_date")
        return self.replace(table, self.read(table), ts)

    def ensure(self, table: str, schema: StructType) -> None:
        """Publish an empty table with this schema unless the table exists."""
        if not self.exists(table):
            self.replace(table, self.spark.createDataFrame([], schema))

    def read_version_path(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)
