"""Storing intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import scratch_path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the session's checkpoint folder and return the stored table.

    Later steps read the stored rows, so a lost executor costs a read, not the work that
    made them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
