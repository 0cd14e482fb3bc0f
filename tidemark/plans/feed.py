"""Message-feed jobs: typed ingest with quarantine, topic consumption,
forwarding and merging the feed with the typed sensor table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.transforms import union_all as _union_all
from tidemark.session import use_utc
from tidemark.sinks.kafka import kafka_messages
from tidemark.sources import tables
from tidemark.sources.feed import parse_feed, topic_records


def ingest_delimited(spark: SparkSession, base: str) -> DataFrame:
    """Every feed record parsed into typed sensor, order, receipt and login
    fields, with ``valid`` false for records that do not parse."""
    use_utc(spark)
    return parse_feed(tables.raw_feed(spark, base))


_FEED_PARTS_SQL = r"""
WITH d AS (
  SELECT topic, partition, "offset", value, try(decode(value)) AS txt FROM raw_feed
), s AS (
  SELECT *, string_split(regexp_replace(txt, '\r$', ''), ',') AS p FROM d
), v AS (
  SELECT *,
    coalesce(CASE
      WHEN txt IS NULL THEN false
      WHEN topic = 'sensor' THEN len(p) = 3 AND p[1] <> ''
        AND regexp_full_match(p[2], '-?[0-9]+') AND try_cast(p[2] AS BIGINT) IS NOT NULL
        AND regexp_full_match(p[3], '-?[0-9]+') AND try_cast(p[3] AS INTEGER) IS NOT NULL
      WHEN topic = 'orders' THEN len(p) = 4
        AND regexp_full_match(p[1], '-?[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL
        AND p[2] <> ''
        AND regexp_full_match(p[4], '-?[0-9]+') AND try_cast(p[4] AS BIGINT) IS NOT NULL
      WHEN topic = 'receipts' THEN len(p) = 3 AND p[1] <> '' AND p[2] <> ''
        AND regexp_full_match(p[3], '-?[0-9]+') AND try_cast(p[3] AS BIGINT) IS NOT NULL
      WHEN topic = 'logins' THEN len(p) = 4
        AND regexp_full_match(p[1], '-?[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL
        AND p[2] <> '' AND p[3] <> ''
        AND regexp_full_match(p[4], '-?[0-9]+') AND try_cast(p[4] AS BIGINT) IS NOT NULL
      ELSE false END, false) AS valid
  FROM s
)
"""

INGEST_DELIMITED_SQL = _FEED_PARTS_SQL + """
SELECT topic, partition, "offset", valid,
  CASE WHEN valid AND topic = 'sensor' THEN p[1] END AS id,
  CASE WHEN valid AND topic = 'logins' THEN p[1]::BIGINT END AS user_id,
  CASE WHEN valid AND topic = 'orders' THEN p[1]::BIGINT END AS order_id,
  CASE WHEN valid AND topic = 'orders' THEN nullif(p[3], '') WHEN valid AND topic = 'receipts' THEN p[1] END
    AS tx_id,
  CASE WHEN valid AND topic = 'orders' THEN p[2] WHEN valid AND topic = 'logins' THEN p[3] END AS event_type,
  CASE WHEN valid AND topic = 'receipts' THEN p[2] END AS pay_channel,
  CASE WHEN valid AND topic = 'logins' THEN p[2] END AS ip,
  CASE WHEN valid THEN (CASE topic WHEN 'sensor' THEN p[2] WHEN 'orders' THEN p[4]
                                   WHEN 'receipts' THEN p[3] WHEN 'logins' THEN p[4] END)::BIGINT END AS epoch_s,
  CASE WHEN valid AND topic = 'sensor' THEN p[3]::INTEGER END AS vc
FROM v
"""


def kafka_source(spark: SparkSession, base: str, topic: str = "sensor") -> DataFrame:
    """Records of one topic as text with their partition, offset and time."""
    use_utc(spark)
    return topic_records(tables.raw_feed(spark, base), topic)


KAFKA_SOURCE_SQL = """
SELECT partition, "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp", try(decode(value)) AS value
FROM raw_feed WHERE topic = 'sensor'
"""


def sink_kafka(spark: SparkSession, base: str, topic: str = "sensor") -> DataFrame:
    """The messages forwarded for every record of ``topic``: bytes
    unchanged, no key, with the source position."""
    use_utc(spark)
    return kafka_messages(tables.raw_feed(spark, base), topic)


SINK_KAFKA_SQL = """
SELECT partition AS src_partition, "offset" AS src_offset, NULL::BLOB AS key, value
FROM raw_feed WHERE topic = 'sensor'
"""


def union_all(spark: SparkSession, base: str) -> DataFrame:
    """Sensor readings from the typed table and the valid sensor records
    of the feed, merged into one shape; duplicates stay."""
    use_utc(spark)
    table = tables.sensor_readings(spark, base).select(
        F.lit("table").alias("source"), "id", "epoch_s", "vc"
    )
    feed = (
        parse_feed(tables.raw_feed(spark, base))
        .where(F.col("valid") & (F.col("topic") == "sensor"))
        .select(F.lit("feed").alias("source"), "id", "epoch_s", "vc")
    )
    return _union_all(table, feed)


UNION_ALL_SQL = _FEED_PARTS_SQL + """
SELECT 'table' AS source, id, epoch_s, vc FROM sensor_readings
UNION ALL
SELECT 'feed', p[1], p[2]::BIGINT, p[3]::INTEGER FROM v WHERE valid AND topic = 'sensor'
"""
