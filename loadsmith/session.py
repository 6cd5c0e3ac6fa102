"""Session helpers: scratch locations and table access.

Scratch data (staged files, stream checkpoints, intermediate dumps) lives
under the shared folder the cluster names in ``spark.checkpoint.dir``; a
machine-local temporary folder would be lost with its executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, failing if none is set."""
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``default`` only when the session has none."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set(CHECKPOINT_CONF, default)
    spark.sparkContext.setCheckpointDir(default)
    return default


def new_scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    Every run takes a new folder, so nothing ever has to be cleared first.
    """
    return f"{shared_dir(spark)}/loadsmith/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it reread.

    Every later use sees the same rows in the same places, also after an
    executor was lost, and the lineage ends here.
    """
    path = new_scratch(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
