"""Session settings shared by every job."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event times are epoch seconds in UTC; parsing wall-clock text and
    rendering timestamps must not depend on the machine's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used to size range buckets."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises when the setting is absent: lineage cuts and streaming state
    must live on storage every executor can reach, never a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage"
        )
    return root


def fresh_checkpoint(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint root and read back, for rows that are used several times."""
    path = fresh_checkpoint(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
