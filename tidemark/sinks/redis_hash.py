"""Keeping each sensor's latest level in one hash of a key-value store.

Writes are idempotent upserts (HSET), so replaying input leaves the same
hash.  The latest level per sensor is computed first with a partial
aggregate, so the store receives one field per sensor, not one per row.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_levels(readings: DataFrame, hash_name: str = "sensor") -> DataFrame:
    """hash, field (sensor id), value (its last non-null level by
    (epoch_s, seq), as decimal text)."""
    latest = (
        readings.where(F.col("vc").isNotNull())
        .groupBy("id")
        .agg(F.max_by("vc", F.struct("epoch_s", "seq")).alias("vc"))
    )
    return latest.select(F.lit(hash_name).alias("hash"), F.col("id").alias("field"), F.col("vc").cast("string").alias("value"))


def redis_client_factory(host: str, port: int = 6379, **kwargs: Any) -> Callable[[], Any]:
    """A factory opening a Redis client on the executor (import deferred)."""

    def make():
        import redis  # only needed where the sink really runs

        return redis.Redis(host=host, port=port, **kwargs)

    return make


def write_hash(fields: DataFrame, client_factory: Callable[[], Any], batch_size: int = 500) -> None:
    """HSET every (hash, field, value) row, pipelined per partition."""

    def send(rows):
        client = client_factory()
        try:
            pipe = client.pipeline()
            pending = 0
            for r in rows:
                pipe.hset(r["hash"], r["field"], r["value"])
                pending += 1
                if pending >= batch_size:
                    pipe.execute()
                    pending = 0
            if pending:
                pipe.execute()
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    fields.foreachPartition(send)
