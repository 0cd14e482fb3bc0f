"""Web-log jobs: typed requests from raw lines and the hot-pages ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.eventtime import with_watermark_before
from tidemark.operators.windows import sliding_top_n
from tidemark.session import stored, use_utc
from tidemark.sources import tables
from tidemark.sources.access_log import parse_access_log


def ingest_access_log(spark: SparkSession, base: str) -> DataFrame:
    """Every access-log line parsed into ip, user, time, method and url,
    with ``valid`` false for lines that do not parse."""
    use_utc(spark)
    return parse_access_log(tables.access_log(spark, base))


_PARSED_SQL = r"""
WITH s AS (
  SELECT seq, string_split(regexp_replace(line, '\r$', ''), ' ') AS f FROM access_log
), v AS (
  SELECT seq, f, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS t,
         coalesce(len(f) >= 7
                  AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL, false) AS valid
  FROM s
)
"""

INGEST_ACCESS_LOG_SQL = _PARSED_SQL + """
SELECT seq, valid, CASE WHEN valid THEN f[1] END AS ip, CASE WHEN valid THEN f[2] END AS user_id,
       CASE WHEN valid THEN t END AS ts, CASE WHEN valid THEN f[6] END AS method,
       CASE WHEN valid THEN f[7] END AS url
FROM v
"""


def hot_pages(
    spark: SparkSession,
    base: str,
    n: int = 3,
    size: int = 600,
    slide: int = 5,
    delay: int = 60,
) -> DataFrame:
    """Top URLs by requests in every ten-minute window sliding by five
    seconds, as a stream with one minute of allowed disorder computes it:
    a request counts in a window only while the window is open.  URLs that
    cannot reach a window's top three are dropped before the 120-fold
    fan-out of panes to windows."""
    use_utc(spark)
    parsed = parse_access_log(tables.access_log(spark, base)).where("valid")
    reqs = stored(parsed.select("seq", "url", F.unix_seconds("ts").alias("t")), "requests")
    marked = with_watermark_before(reqs, "t", delay, "seq")
    return sliding_top_n(
        marked, ["url"], "t", size, slide, n, [F.col("count").desc(), F.col("url").asc()], watermark_col="wm", prune=True
    )


HOT_PAGES_SQL = _PARSED_SQL + """
, w AS (
  SELECT seq, f[7] AS url, epoch(t)::BIGINT AS ts,
         max(epoch(t)::BIGINT) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60 AS wm
  FROM v WHERE valid
), x AS (
  SELECT url, (ts // 5) * 5 - k * 5 + 600 AS we, wm FROM w, range(0, 120) AS r(k)
), c AS (
  SELECT url, we, count(*) AS cnt FROM x WHERE wm IS NULL OR we > wm GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, url ASC) AS rn FROM c
)
SELECT make_timestamp(we * 1000000) AS window_end, rn::INTEGER AS rank, url, cnt AS count FROM r WHERE rn <= 3
"""
