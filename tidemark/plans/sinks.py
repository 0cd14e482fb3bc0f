"""Sensor sink jobs: the exact rows each external sink receives.

The jobs return those rows so they can be checked and written anywhere;
``tidemark.sinks`` sends them to the real store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import use_utc
from tidemark.sinks.jdbc import sensor_rows
from tidemark.sinks.redis_hash import latest_levels
from tidemark.sinks.search_index import search_documents
from tidemark.sources import tables


def sink_redis_hash(spark: SparkSession, base: str, hash_name: str = "sensor") -> DataFrame:
    """Each sensor's latest level as a field of one hash."""
    use_utc(spark)
    return latest_levels(tables.sensor_readings(spark, base), hash_name)


SINK_REDIS_HASH_SQL = """
SELECT 'sensor' AS hash, id AS field, arg_max(vc, (epoch_s, seq))::VARCHAR AS value
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY id
"""


def sink_search_index(spark: SparkSession, base: str, index: str = "sensor") -> DataFrame:
    """One search document per reading, keyed by its seq."""
    use_utc(spark)
    return search_documents(tables.sensor_readings(spark, base), index)


SINK_SEARCH_INDEX_SQL = """
SELECT 'sensor' AS index, seq::VARCHAR AS doc_id,
       '{"id":' || to_json(id) || ',"epoch_s":' || epoch_s::VARCHAR || ',"vc":'
         || coalesce(vc::VARCHAR, 'null') || '}' AS document
FROM sensor_readings
"""


def sink_jdbc(spark: SparkSession, base: str) -> DataFrame:
    """The rows appended to the database table, one per reading."""
    use_utc(spark)
    return sensor_rows(tables.sensor_readings(spark, base))


SINK_JDBC_SQL = """
SELECT id, epoch_s AS ts, vc FROM sensor_readings
"""
