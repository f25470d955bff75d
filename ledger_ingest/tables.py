"""Reading the input tables and finding a shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Tables a folder of ingestion data may hold, one Parquet file or folder each.
TABLE_NAMES = (
    "acct_feed",
    "acct_master",
    "txn_feed",
    "txn_ledger",
    "txn_landing",
    "csv_files",
    "run_log",
    "branch_codes",
    "merchant_profiles",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


class Inputs:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs write their tables and checkpoints under it.  A session that runs on this
    machine alone may leave it unset and gets a fresh local folder; on a cluster
    that is an error, since other machines could not read the files.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        folder = tempfile.mkdtemp(prefix="ledger-ingest-")
        try:
            spark.conf.set("spark.checkpoint.dir", folder)
        except Exception:
            pass
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably in the shared checkpoint folder.

    Used where a plan reads the same intermediate result twice and both reads
    must see identical rows in identical partitions (a range shuffle samples its
    bounds afresh each time it is planned).  The checkpoint survives executor
    loss and cuts the lineage.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
