"""App-marketing jobs: downloads and behaviours per channel.

Values are compared exactly ('DOWNLOAD' and 'download' differ) and a null
channel forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import running_count
from tidemark.session import use_utc
from tidemark.sources import tables


def _events(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return tables.app_behavior(spark, base)


def _downloads(df: DataFrame) -> DataFrame:
    return df.where(F.col("behavior") == F.lit("DOWNLOAD"))


def downloads_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """DOWNLOAD events per marketing channel."""
    return _downloads(_events(spark, base)).groupBy("channel").agg(F.count(F.lit(1)).alias("count"))


DOWNLOADS_BY_CHANNEL_SQL = """
SELECT channel, count(*) AS count FROM app_behavior WHERE behavior = 'DOWNLOAD' GROUP BY ALL
"""


def behavior_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Events per (channel, behaviour)."""
    return _events(spark, base).groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("count"))


BEHAVIOR_BY_CHANNEL_SQL = """
SELECT channel, behavior, count(*) AS count FROM app_behavior GROUP BY ALL
"""


def behavior_totals(spark: SparkSession, base: str) -> DataFrame:
    """Events per behaviour over all channels."""
    return _events(spark, base).groupBy("behavior").agg(F.count(F.lit(1)).alias("count"))


BEHAVIOR_TOTALS_SQL = """
SELECT behavior, count(*) AS count FROM app_behavior GROUP BY ALL
"""


def downloads_by_channel_running(spark: SparkSession, base: str) -> DataFrame:
    """Running DOWNLOAD count per channel after every download, in
    (epoch_ms, seq) order."""
    d = _downloads(_events(spark, base)).select("seq", "channel", "epoch_ms")
    return running_count(d, ["channel"], ["epoch_ms", "seq"]).select("seq", "channel", "count")


DOWNLOADS_BY_CHANNEL_RUNNING_SQL = """
SELECT seq, channel,
       count(*) OVER (PARTITION BY channel ORDER BY epoch_ms, seq ROWS UNBOUNDED PRECEDING) AS count
FROM app_behavior WHERE behavior = 'DOWNLOAD'
"""
