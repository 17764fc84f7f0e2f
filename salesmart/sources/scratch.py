"""Intermediate tables in the shared folder, for frames that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.session import new_run_folder


def written(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once and return a frame that reads it back.

    The table lies below ``spark.checkpoint.dir``, so later steps don't compute
    it again, its lineage ends there, and the loss of an executor loses nothing.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
