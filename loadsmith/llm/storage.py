"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.session import new_scratch


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and return it reread.

    The rows survive lost executors, their lineage ends here, and every later
    use reads the same values, however the source was split into tasks.
    """
    path = new_scratch(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """Mark a written table for broadcast if it has at most ``rows`` rows.

    Beyond that it is left to a shuffle join, with the same result.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
