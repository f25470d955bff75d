"""Transaction rows arriving as a stream: running quality totals and an
idempotent append to the ledger.

Both run as Structured Streaming queries with foreachBatch.  Each micro-batch is
processed with the batch operators and its effect is published through the
table store in one commit, so a micro-batch replayed after a crash (same batch
id) adds nothing twice: the append re-checks every key against the ledger, and
the quality totals are keyed by batch id.  Exact duplicate ids across
micro-batches are tracked in streaming state (dropDuplicates on the id), which
grows with the number of distinct ids; at scale use the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators import loads, quality
from ..schema import TRANSACTIONS, TableSpec
from ..sources.files import input_manifest
from ..sources.store import TableStore

BATCH_TOTALS = "stream_quality_batches"
BATCH_DISTINCT = "stream_new_ids"

COUNTED = [c for c in quality.PROFILE_COLUMNS if c != "duplicate_ids"]
TOTALS_SCHEMA = StructType(
    [StructField("batch_id", LongType(), True)] + [StructField(c, LongType(), True) for c in COUNTED]
)
DISTINCT_SCHEMA = StructType([StructField("batch_id", LongType(), True), StructField("new_ids", LongType(), True)])


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of a table folder, or over one Parquet
    file (its folder is watched for that file name).

    Without a limit, all files present come in one micro-batch, so file order is that
    of the rows' file names and not of the files' modification times."""
    schema = spark.read.parquet(path).schema
    files = [r["path"] for r in input_manifest(spark, [path]).select("path").limit(2).collect()]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        parent = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _id_key(col: str = "transaction_id"):
    """An id as a comparable text key in which a missing id is one value of its own."""
    return F.coalesce(F.concat(F.lit("v:"), F.col(col)), F.lit("null"))


def _recorded(store: TableStore, table: str, batch_id: int) -> bool:
    return store.read(table).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def profile_batch(store: TableStore, batch: DataFrame, batch_id: int, as_of: object) -> None:
    """Record one micro-batch's defect counts (all but duplicates), once per batch id."""
    if _recorded(store, BATCH_TOTALS, batch_id):
        return
    profile = batch.agg(*quality.defect_aggregates(as_of, duplicates=False))
    totals = profile.select(F.lit(batch_id).cast("long").alias("batch_id"), *[F.col(c).cast("long") for c in COUNTED])
    store.append(BATCH_TOTALS, totals.coalesce(1))


def distinct_batch(store: TableStore, new_ids: DataFrame, batch_id: int) -> None:
    """Record how many ids a micro-batch saw for the first time, once per batch id."""
    if _recorded(store, BATCH_DISTINCT, batch_id):
        return
    n = new_ids.count()
    store.append(BATCH_DISTINCT, store.spark.createDataFrame([(batch_id, n)], DISTINCT_SCHEMA).coalesce(1))


def quality_totals(store: TableStore) -> DataFrame:
    """Totals over every committed micro-batch; duplicates are all rows minus
    the ids seen for the first time."""
    per_batch = store.read(BATCH_TOTALS).dropDuplicates(["batch_id"])
    sums = per_batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTED])
    distinct = store.read(BATCH_DISTINCT).dropDuplicates(["batch_id"]).agg(F.coalesce(F.sum("new_ids"), F.lit(0)))
    return sums.withColumn("duplicate_ids", (F.col("rows") - distinct.scalar()).cast("long")).select(
        *quality.PROFILE_COLUMNS
    )


def run_quality_stream(stream: DataFrame, store: TableStore, checkpoint: str, as_of: object) -> DataFrame:
    """Process everything available on the stream, then return the totals.

    Two streaming queries read the same source: one folds each micro-batch's
    counts into per-batch rows, the other keeps the exact set of ids seen so far
    in Structured Streaming state (dropDuplicates on the id, checkpointed) and
    records how many new ids each micro-batch brought.  Each keeps its own
    checkpoint, so both resume where they stopped.
    """
    store.ensure(BATCH_TOTALS, TOTALS_SCHEMA)
    store.ensure(BATCH_DISTINCT, DISTINCT_SCHEMA)
    rows = (
        stream.writeStream.foreachBatch(lambda df, bid: profile_batch(store, df, bid, as_of))
        .option("checkpointLocation", f"{checkpoint}/rows")
        .trigger(availableNow=True)
        .start()
    )
    rows.awaitTermination()
    first_seen = stream.select(_id_key().alias("id_key")).dropDuplicates(["id_key"])
    ids = (
        first_seen.writeStream.foreachBatch(lambda df, bid: distinct_batch(store, df, bid))
        .option("checkpointLocation", f"{checkpoint}/ids")
        .trigger(availableNow=True)
        .start()
    )
    ids.awaitTermination()
    return quality_totals(store)


def append_batch(
    store: TableStore, batch: DataFrame, batch_id: int, as_of: object, spec: TableSpec = TRANSACTIONS,
    table: str = "txn_ledger",
) -> int:
    """Append a micro-batch's complete, first-per-id rows whose ids the ledger
    lacks.  Replaying the batch appends nothing: its ids are then in the ledger.
    A complete row with a value over its declared length fails the batch."""
    long_rows = loads.complete_rows(batch, spec).where(loads.too_long(spec, spec.file_names)).count()
    if long_rows:
        raise loads.LoadError(f"{long_rows} rows hold a value longer than its declared length in {table}")
    target = store.read(table)
    rows = loads.rows_to_append(batch, target, spec, as_of, mark=None)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.max("transaction_date").alias("latest")).first()
    if stats["n"]:
        store.append(table, rows, max_ts=stats["latest"])
    return stats["n"]


def run_append_stream(
    stream: DataFrame, store: TableStore, checkpoint: str, as_of: object, table: str = "txn_ledger"
) -> None:
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: append_batch(store, df, bid, as_of, table=table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def appended_since(store: TableStore, table: str, after_version: int) -> DataFrame:
    """Rows of the versions appended to a table after a given version."""
    paths = [c.path for c in store.history(table) if c.version > after_version and c.action == "append"]
    if not paths:
        return store.spark.createDataFrame([], store.read(table).schema)
    return store.spark.read.parquet(*paths)
