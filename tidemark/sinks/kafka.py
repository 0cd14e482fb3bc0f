"""Forwarding records to a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def kafka_messages(feed: DataFrame, topic: str) -> DataFrame:
    """The messages to produce for every record of ``topic``: value bytes
    unchanged (malformed ones included), no key, with the source position."""
    return feed.where(F.col("topic") == F.lit(topic)).select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value"),
    )


def _options(writer, bootstrap_servers: str, topic: str, options: dict[str, str] | None):
    writer = writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Produce (key, value) rows to ``topic``; credentials in ``options``.
    With source positions present, each source partition is produced by
    one task in offset order."""
    if "src_partition" in messages.columns:
        messages = messages.repartition("src_partition").sortWithinPartitions("src_offset")
    _options(messages.select("key", "value").write, bootstrap_servers, topic, options).save()


def stream_to_kafka(
    messages: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint: str,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Produce a stream of (key, value) rows; after a restart a message may
    be sent again (at-least-once), as Kafka producers do."""
    writer = messages.select("key", "value").writeStream.option("checkpointLocation", checkpoint)
    return _options(writer, bootstrap_servers, topic, options).start()
