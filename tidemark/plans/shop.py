"""Shop clickstream jobs: page views, unique visitors and hot items.

A page view is a ``user_behavior`` row whose behavior is exactly 'pv';
dirty spellings ('PV', ' pv', null) are not page views.  Event time is
``epoch_s`` in UTC; ``seq`` is arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.eventtime import with_watermark_before
from tidemark.operators.ranking import top_n
from tidemark.operators.scan import Agg, running, running_count
from tidemark.operators.windows import sliding_counts, tumbling
from tidemark.session import use_utc
from tidemark.sources import tables

HOUR = 3600
FIVE_MIN = 300


def _page_views(df: DataFrame) -> DataFrame:
    return df.where(F.col("behavior") == F.lit("pv"))


# ------------------------------------------------------------------ totals


def page_views(spark: SparkSession, base: str) -> DataFrame:
    """Total number of page views (one row, 0 when there are none)."""
    use_utc(spark)
    ub = tables.user_behavior(spark, base)
    return _page_views(ub).agg(F.count(F.lit(1)).alias("pv"))


PAGE_VIEWS_SQL = """
SELECT count(*) AS pv FROM user_behavior WHERE behavior = 'pv'
"""


def unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct users with at least one page view."""
    use_utc(spark)
    ub = tables.user_behavior(spark, base)
    return _page_views(ub).agg(F.count_distinct("user_id").alias("uv"))


UNIQUE_VISITORS_SQL = """
SELECT count(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv'
"""


def hourly_page_views(spark: SparkSession, base: str) -> DataFrame:
    """Page views per event-time hour."""
    use_utc(spark)
    pv = _page_views(tables.user_behavior(spark, base))
    return tumbling(pv, [], "epoch_s", HOUR, [F.count(F.lit(1)).alias("pv")]).select(
        "window_start", "window_end", "pv"
    )


HOURLY_PAGE_VIEWS_SQL = """
SELECT make_timestamp((epoch_s // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp(((epoch_s // 3600) * 3600 + 3600) * 1000000) AS window_end,
       count(*) AS pv
FROM user_behavior WHERE behavior = 'pv'
GROUP BY ALL
"""


def hourly_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct page-view users per event-time hour."""
    use_utc(spark)
    pv = _page_views(tables.user_behavior(spark, base))
    return tumbling(pv, [], "epoch_s", HOUR, [F.count_distinct("user_id").alias("uv")]).select(
        "window_start", "window_end", "uv"
    )


HOURLY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((epoch_s // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp(((epoch_s // 3600) * 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv'
GROUP BY ALL
"""


def hourly_unique_visitors_approx(
    spark: SparkSession, base: str, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct page-view users per hour (HyperLogLog++).

    Each hour keeps a fixed-size sketch instead of a set of users, and the
    sketches merge across tasks, so memory does not grow with the users.
    """
    use_utc(spark)
    pv = _page_views(tables.user_behavior(spark, base))
    return tumbling(
        pv, [], "epoch_s", HOUR, [F.approx_count_distinct("user_id", rsd).cast("double").alias("uv")]
    ).select("window_start", "window_end", "uv")


# ---------------------------------------------------------------- hot items


def item_window_counts(
    ub: DataFrame, size: int = HOUR, slide: int = FIVE_MIN, watermark_col: str | None = None
) -> DataFrame:
    """Page views per item and sliding window: item_id, window_end, count."""
    pv = _page_views(ub)
    counts = sliding_counts(pv, ["item_id"], "epoch_s", size, slide, watermark_col=watermark_col)
    return counts.select("item_id", "window_end", "count")


def rank_items(counts: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` items per window end by count, ties by item id."""
    ranked = top_n(
        counts, ["window_end"], [F.col("count").desc(), F.col("item_id").asc()], n
    )
    return ranked.select("window_end", "rank", "item_id", "count")


def window_tagged_count(spark: SparkSession, base: str) -> DataFrame:
    """Page views per item in every one-hour window sliding by five
    minutes, stamped with the window end: the table the ranking reads."""
    use_utc(spark)
    return item_window_counts(tables.user_behavior(spark, base))


WINDOW_TAGGED_COUNT_SQL = """
WITH w AS (
  SELECT item_id, (epoch_s // 300) * 300 - k * 300 + 3600 AS we
  FROM user_behavior, range(0, 12) AS r(k)
  WHERE behavior = 'pv'
)
SELECT item_id, make_timestamp(we * 1000000) AS window_end, count(*) AS count
FROM w GROUP BY ALL
"""


def hot_items(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Top three items by page views in every one-hour window sliding by
    five minutes.  Every row counts, however late it arrived."""
    use_utc(spark)
    return rank_items(item_window_counts(tables.user_behavior(spark, base)), n)


HOT_ITEMS_SQL = """
WITH w AS (
  SELECT item_id, (epoch_s // 300) * 300 - k * 300 + 3600 AS we
  FROM user_behavior, range(0, 12) AS r(k)
  WHERE behavior = 'pv'
), c AS (
  SELECT item_id, we, count(*) AS cnt FROM w GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, item_id ASC) AS rn FROM c
)
SELECT make_timestamp(we * 1000000) AS window_end, rn::INTEGER AS rank, item_id, cnt AS count
FROM r WHERE rn <= 3
"""


def hot_items_stream(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Hot items as the stream computes them, evaluated exactly per row.

    The watermark before a row is the greatest event time among rows that
    arrived earlier (any behavior).  A page view counts in one of its
    windows only while that window is still open, i.e. its end is after
    the watermark; the end of input closes every window.
    """
    use_utc(spark)
    ub = tables.user_behavior(spark, base).select("item_id", "behavior", "epoch_s", "seq")
    marked = with_watermark_before(ub, "epoch_s", 0, "seq", name="wm")
    return rank_items(item_window_counts(marked, watermark_col="wm"), n)


HOT_ITEMS_STREAM_SQL = """
WITH b AS (
  SELECT item_id, behavior, epoch_s,
         max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM user_behavior
), w AS (
  SELECT item_id, (epoch_s // 300) * 300 - k * 300 + 3600 AS we, wm
  FROM b, range(0, 12) AS r(k)
  WHERE behavior = 'pv'
), c AS (
  SELECT item_id, we, count(*) AS cnt FROM w WHERE wm IS NULL OR we > wm GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, item_id ASC) AS rn FROM c
)
SELECT make_timestamp(we * 1000000) AS window_end, rn::INTEGER AS rank, item_id, cnt AS count
FROM r WHERE rn <= 3
"""


# ----------------------------------------------------------- running forms


def page_views_running(spark: SparkSession, base: str) -> DataFrame:
    """Running page-view total after every page view, in (epoch_s, seq)
    order over the whole clickstream."""
    use_utc(spark)
    pv = _page_views(tables.user_behavior(spark, base)).select("seq", "epoch_s")
    return running_count(pv, [], ["epoch_s", "seq"], name="pv").select("seq", "epoch_s", "pv")


PAGE_VIEWS_RUNNING_SQL = """
SELECT seq, epoch_s,
       count(*) OVER (ORDER BY epoch_s, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv
FROM user_behavior WHERE behavior = 'pv'
"""


def running_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Running count of distinct page-view users, after every page view.

    Each user's first page view is found with a partial aggregate (no
    per-user window, so a very busy user costs nothing extra).  Those
    first views are merged back as weight-1 markers ordered just before
    their twin, and a global running sum of the weights is the distinct
    count so far.
    """
    use_utc(spark)
    pv = _page_views(tables.user_behavior(spark, base)).select("user_id", "epoch_s", "seq")
    firsts = pv.groupBy("user_id").agg(F.min(F.struct("epoch_s", "seq")).alias("_f")).select(
        "user_id",
        F.col("_f.epoch_s").alias("epoch_s"),
        F.col("_f.seq").alias("seq"),
        F.lit(0).alias("_tie"),
        F.lit(1).alias("_w"),
    )
    views = pv.select("user_id", "epoch_s", "seq", F.lit(1).alias("_tie"), F.lit(0).alias("_w"))
    both = firsts.unionByName(views)
    scanned = running(both, [], ["epoch_s", "seq", "_tie"], [Agg("uv", "sum", F.col("_w"))])
    return scanned.where(F.col("_tie") == 1).select("seq", "user_id", F.col("uv").cast("long").alias("uv"))


RUNNING_DISTINCT_SQL = """
WITH pv AS (
  SELECT user_id, epoch_s, seq,
         row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS rn
  FROM user_behavior WHERE behavior = 'pv'
)
SELECT seq, user_id,
       sum(CASE WHEN rn = 1 THEN 1 ELSE 0 END)
         OVER (ORDER BY epoch_s, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS uv
FROM pv
"""
