"""Ad-click jobs: counts per province and ad, hot ads, the click cap
(blacklist) and distinct clickers.

Province is compared exactly ('ALDMOOR' and ' aldmoor' differ) and a null
province forms its own group.  Province and ad stay separate columns so
no two pairs can collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.detect import click_routes
from tidemark.operators.ranking import top_n
from tidemark.operators.scan import running_count
from tidemark.operators.windows import sliding_counts, tumbling
from tidemark.session import use_utc
from tidemark.sources import tables

HOUR = 3600
FIVE_MIN = 300


def _clicks(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return tables.ad_clicks(spark, base)


def ad_clicks_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per (province, ad) over the whole click log."""
    return _clicks(spark, base).groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("count"))


AD_CLICKS_BY_PROVINCE_SQL = """
SELECT province, ad_id, count(*) AS count FROM ad_clicks GROUP BY ALL
"""


def ad_clicks_by_province_running(spark: SparkSession, base: str) -> DataFrame:
    """Running click count per (province, ad) after every click."""
    c = _clicks(spark, base).select("seq", "province", "ad_id", "epoch_s")
    return running_count(c, ["province", "ad_id"], ["epoch_s", "seq"]).select(
        "seq", "province", "ad_id", "count"
    )


AD_CLICKS_BY_PROVINCE_RUNNING_SQL = """
SELECT seq, province, ad_id,
       count(*) OVER (PARTITION BY province, ad_id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING) AS count
FROM ad_clicks
"""


def hot_ads(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Top (province, ad) pairs overall by clicks in every one-hour window
    sliding by five minutes; ties by province (null first), then ad."""
    c = _clicks(spark, base)
    counts = sliding_counts(c, ["province", "ad_id"], "epoch_s", HOUR, FIVE_MIN)
    ranked = top_n(
        counts,
        ["window_end"],
        [F.col("count").desc(), F.col("province").asc_nulls_first(), F.col("ad_id").asc()],
        n,
    )
    return ranked.select("window_end", "rank", "province", "ad_id", "count")


HOT_ADS_SQL = """
WITH w AS (
  SELECT province, ad_id, (epoch_s // 300) * 300 - k * 300 + 3600 AS we
  FROM ad_clicks, range(0, 12) AS r(k)
), c AS (
  SELECT province, ad_id, we, count(*) AS cnt FROM w GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, province ASC NULLS FIRST, ad_id ASC) AS rn
  FROM c
)
SELECT make_timestamp(we * 1000000) AS window_end, rn::INTEGER AS rank, province, ad_id, cnt AS count
FROM r WHERE rn <= 3
"""


def click_blacklist(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    """Every click with its route: 'pass' for the first ``limit`` clicks of
    a (user, ad, UTC day), 'alarm' for the next and 'drop' after that."""
    c = _clicks(spark, base)
    return click_routes(c, limit).select(
        "user_id", "ad_id", "province", "city", "epoch_s", "seq", "route"
    )


CLICK_BLACKLIST_SQL = """
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, epoch_s // 86400 ORDER BY epoch_s, seq) AS k
  FROM ad_clicks
)
SELECT user_id, ad_id, province, city, epoch_s, seq,
       CASE WHEN k <= 100 THEN 'pass' WHEN k = 101 THEN 'alarm' ELSE 'drop' END AS route
FROM k
"""


def clean_click_counts(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    """Sliding one-hour counts per (user, ad) over clicks that passed the cap."""
    c = _clicks(spark, base)
    passed = click_routes(c, limit).where(F.col("route") == "pass")
    counts = sliding_counts(passed, ["user_id", "ad_id"], "epoch_s", HOUR, FIVE_MIN)
    return counts.select("window_end", "user_id", "ad_id", "count")


CLEAN_CLICK_COUNTS_SQL = """
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, epoch_s // 86400 ORDER BY epoch_s, seq) AS k
  FROM ad_clicks
), w AS (
  SELECT user_id, ad_id, (epoch_s // 300) * 300 - j * 300 + 3600 AS we
  FROM k, range(0, 12) AS r(j) WHERE k <= 100
)
SELECT make_timestamp(we * 1000000) AS window_end, user_id, ad_id, count(*) AS count FROM w GROUP BY ALL
"""


def window_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct users who clicked each ad in each event-time hour."""
    c = _clicks(spark, base)
    return tumbling(c, ["ad_id"], "epoch_s", HOUR, [F.count_distinct("user_id").alias("users")]).select(
        "ad_id", "window_start", "window_end", "users"
    )


WINDOW_DISTINCT_SQL = """
SELECT ad_id, make_timestamp((epoch_s // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp(((epoch_s // 3600) * 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS users
FROM ad_clicks GROUP BY ALL
"""
