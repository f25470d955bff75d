"""Intermediate tables of the corpus jobs, written once under the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledger_ingest.tables import new_run_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame as a Parquet table in a fresh shared folder and read it back.

    Cuts the lineage: later steps reread the files instead of recomputing, also
    after an executor is lost.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mounted_folder(path: str) -> str:
    """The local path of a shared folder whose files tasks write or memory-map themselves."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return path
    if scheme != "file":
        raise ValueError(f"{path}: memory-mapped files need a shared folder that every machine mounts, not a {scheme} store")
    return "/" + rest.lstrip("/")
