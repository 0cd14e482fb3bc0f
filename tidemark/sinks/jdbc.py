"""Appending rows to a relational database table over JDBC.

Spark's JDBC writer batches inserts per partition; connection address and
login come from the caller, never from code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def sensor_rows(readings: DataFrame) -> DataFrame:
    """The rows to insert: id, ts (epoch seconds as an integer), vc."""
    return readings.select("id", F.col("epoch_s").alias("ts"), "vc")


def write_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    batch_size: int = 1000,
) -> None:
    """Insert ``rows`` into ``table``; ``properties`` carries user,
    password and driver."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    rows.write.jdbc(url=url, table=table, mode=mode, properties=props)


def stream_to_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    properties: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append every completed micro-batch to ``table``."""

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        write_jdbc(batch, url, table, properties)

    return rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch).start()
