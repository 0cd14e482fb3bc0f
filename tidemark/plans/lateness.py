"""Watermarks, late data and timers over sensor readings.

A stream's watermark is the greatest event time seen so far less a delay.
These jobs evaluate, per reading, the watermark it met on arrival (from
the arrival order ``seq``), so the batch result is what a stream fed one
reading at a time would emit.  The computation is a global running max,
done with the bucketed scan rather than one ordered task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.detect import rising_alerts
from tidemark.operators.eventtime import classify_lateness, max_seen, with_watermark_before
from tidemark.operators.scan import Agg, running, running_count
from tidemark.session import use_utc
from tidemark.sources import tables


def _readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return tables.sensor_readings(spark, base)


def _window(size: int) -> dict:
    start = F.floor(F.col("epoch_s") / F.lit(size)).cast("long") * F.lit(size)
    return {"_ws": start, "_we": start + F.lit(size)}


def watermarked_counts(readings: DataFrame, delay: int, size: int = 5) -> DataFrame:
    """Tumbling event-time counts per sensor where a reading counts only if
    its window was still open (watermark below the window end) when it
    arrived; the end of input closes every window."""
    marked = with_watermark_before(readings.select("id", "epoch_s", "seq"), "epoch_s", delay, "seq")
    kept = marked.withColumns(_window(size)).where(F.col("wm").isNull() | (F.col("wm") < F.col("_we")))
    return kept.groupBy("id", "_ws").agg(F.count(F.lit(1)).alias("count")).select(
        "id",
        F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds(F.col("_ws") + F.lit(size)).alias("window_end"),
        "count",
    )


def watermark_ascending(spark: SparkSession, base: str) -> DataFrame:
    """Five-second counts per sensor assuming ordered input (no delay):
    readings behind the watermark are lost from closed windows."""
    return watermarked_counts(_readings(spark, base), 0)


def _watermarked_sql(delay: int) -> str:
    return f"""
WITH r AS (
  SELECT id, epoch_s, (epoch_s // 5) * 5 AS ws,
         max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm
  FROM sensor_readings
)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end,
       count(*) AS count
FROM r WHERE wm IS NULL OR wm < ws + 5 GROUP BY ALL
"""


WATERMARK_ASCENDING_SQL = _watermarked_sql(0)


def watermark_bounded(spark: SparkSession, base: str, delay: int = 3) -> DataFrame:
    """Five-second counts per sensor tolerating ``delay`` seconds of disorder."""
    return watermarked_counts(_readings(spark, base), delay)


WATERMARK_BOUNDED_SQL = _watermarked_sql(3)


def watermark_trace(spark: SparkSession, base: str, delay: int = 3) -> DataFrame:
    """For every reading in arrival order: the newest event time so far,
    the watermark, how far behind the newest it arrived, and whether it
    was already behind the watermark when it arrived."""
    r = _readings(spark, base).select("seq", "epoch_s")
    before = max_seen(r, "epoch_s", "seq", inclusive=False, name="_prev")
    seen = F.greatest(F.col("_prev"), F.col("epoch_s"))
    return before.select(
        "seq",
        "epoch_s",
        seen.alias("max_seen"),
        F.timestamp_seconds(seen - F.lit(delay)).alias("watermark"),
        (seen - F.col("epoch_s")).alias("behind_s"),
        F.coalesce(F.col("epoch_s") < F.col("_prev") - F.lit(delay), F.lit(False)).alias("late"),
    )


WATERMARK_TRACE_SQL = """
WITH r AS (
  SELECT seq, epoch_s,
         max(epoch_s) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_seen,
         max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM sensor_readings
)
SELECT seq, epoch_s, max_seen, make_timestamp((max_seen - 3) * 1000000) AS watermark,
       max_seen - epoch_s AS behind_s, coalesce(epoch_s < prev - 3, false) AS late
FROM r
"""


def classify_readings(readings: DataFrame, size: int, delay: int, lateness: int) -> DataFrame:
    """Add window bounds (``_ws``, ``_we``), the arrival watermark ``wm``
    and the class 'on_time', 'late_accepted' or 'too_late'."""
    marked = with_watermark_before(readings, "epoch_s", delay, "seq")
    return marked.withColumns(_window(size)).withColumn("class", classify_lateness("wm", "_we", lateness))


def allowed_lateness(
    spark: SparkSession, base: str, size: int = 5, delay: int = 3, lateness: int = 2
) -> DataFrame:
    """Window counts per sensor that fire once at the watermark (firing 0)
    and again for each reading arriving within ``lateness`` after the
    window closed (firing k, counting k more)."""
    r = _readings(spark, base).select("id", "epoch_s", "seq")
    c = classify_readings(r, size, delay, lateness)
    on_time = (
        c.where(F.col("class") == "on_time").groupBy("id", "_ws").agg(F.count(F.lit(1)).alias("_n"))
    )
    late = running_count(c.where(F.col("class") == "late_accepted"), ["id", "_ws"], ["seq"], name="_k")
    refires = late.join(on_time, ["id", "_ws"], "left").select(
        "id", "_ws", F.col("_k").alias("firing"), (F.coalesce(F.col("_n"), F.lit(0)) + F.col("_k")).alias("count")
    )
    first = on_time.select("id", "_ws", F.lit(0).cast("long").alias("firing"), F.col("_n").alias("count"))
    return first.unionByName(refires).select(
        "id",
        F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds(F.col("_ws") + F.lit(size)).alias("window_end"),
        "firing",
        "count",
    )


ALLOWED_LATENESS_SQL = """
WITH r AS (
  SELECT id, seq, epoch_s, (epoch_s // 5) * 5 AS ws,
         max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm
  FROM sensor_readings
), c AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < ws + 5 THEN 'on_time'
                 WHEN wm < ws + 5 + 2 THEN 'late_accepted' ELSE 'too_late' END AS cls
  FROM r
), o AS (
  SELECT id, ws, count(*) AS n FROM c WHERE cls = 'on_time' GROUP BY ALL
), l AS (
  SELECT id, ws, row_number() OVER (PARTITION BY id, ws ORDER BY seq) AS k FROM c WHERE cls = 'late_accepted'
)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end,
       0::BIGINT AS firing, n AS count FROM o
UNION ALL
SELECT l.id, make_timestamp(l.ws * 1000000), make_timestamp((l.ws + 5) * 1000000),
       l.k::BIGINT, coalesce(o.n, 0) + l.k
FROM l LEFT JOIN o ON l.id = o.id AND l.ws = o.ws
"""


def late_side_output(
    spark: SparkSession, base: str, size: int = 5, delay: int = 3, lateness: int = 2
) -> DataFrame:
    """Readings that arrived after their window closed for good."""
    r = _readings(spark, base).select("seq", "id", "epoch_s", "vc")
    c = classify_readings(r, size, delay, lateness)
    return c.where(F.col("class") == "too_late").select(
        "seq",
        "id",
        "epoch_s",
        "vc",
        F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds("_we").alias("window_end"),
    )


LATE_SIDE_OUTPUT_SQL = """
WITH r AS (
  SELECT seq, id, epoch_s, vc, (epoch_s // 5) * 5 AS ws,
         max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm
  FROM sensor_readings
)
SELECT seq, id, epoch_s, vc, make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 5) * 1000000) AS window_end
FROM r WHERE wm >= ws + 5 + 2
"""


def event_time_timer(spark: SparkSession, base: str, delay: int = 5) -> DataFrame:
    """Per sensor, a timer armed by its first reading (arrival order) at
    ``armed + delay`` seconds, and the reading whose arrival pushed the
    watermark (newest event time less 1 ms) to the deadline.

    The watermark only steps up at readings that raise the newest event
    time.  Those steps are few and already ordered; each sensor's deadline
    is placed among them with a descending running min, an as-of lookup
    without any per-sensor scan of the readings.
    """
    r = _readings(spark, base).select("id", "epoch_s", "seq")
    armed = r.groupBy("id").agg(F.min_by("epoch_s", "seq").alias("armed"), F.min("seq").alias("arm_seq"))
    prev = max_seen(r, "epoch_s", "seq", inclusive=False, name="_prev")
    steps = prev.where(F.col("_prev").isNull() | (F.col("epoch_s") > F.col("_prev"))).select(
        F.lit(None).cast("string").alias("id"),
        (-F.col("epoch_s")).alias("_neg"),
        F.lit(1).alias("_tie"),
        F.col("seq").alias("_step_seq"),
    )
    # A step at value v fires deadline D when v - 0.001 >= D, i.e. v > D.
    asks = armed.select(
        "id", (-(F.col("armed") + F.lit(delay))).alias("_neg"), F.lit(0).alias("_tie"), F.lit(None).cast("long").alias("_step_seq")
    )
    looked = running(
        steps.unionByName(asks), [], ["_neg", "_tie"], [Agg("_first_step", "min", F.col("_step_seq"))]
    ).where(F.col("_tie") == 0)
    return armed.join(looked.select("id", "_first_step"), "id").select(
        "id",
        F.timestamp_seconds("armed").alias("armed_ts"),
        F.timestamp_seconds(F.col("armed") + F.lit(delay)).alias("fire_ts"),
        F.when(F.col("_first_step").isNotNull(), F.greatest("arm_seq", "_first_step")).alias("fired_seq"),
    )


EVENT_TIME_TIMER_SQL = """
WITH r AS (
  SELECT id, epoch_s, seq, max(epoch_s) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS pm FROM sensor_readings
), f AS (
  SELECT id, arg_min(epoch_s, seq) AS armed, min(seq) AS arm_seq FROM sensor_readings GROUP BY id
)
SELECT f.id, make_timestamp(f.armed * 1000000) AS armed_ts, make_timestamp((f.armed + 5) * 1000000) AS fire_ts,
       (SELECT min(r.seq) FROM r WHERE r.seq >= f.arm_seq AND r.pm > f.armed + 5) AS fired_seq
FROM f
"""


def rising_level_alert(spark: SparkSession, base: str, delay: int = 5) -> DataFrame:
    """Alerts when a sensor's level has not fallen for ``delay`` seconds."""
    return rising_alerts(_readings(spark, base), delay=delay)


RISING_LEVEL_ALERT_SQL = """
WITH RECURSIVE r AS (
  SELECT id, epoch_s AS t, vc, row_number() OVER (PARTITION BY id ORDER BY epoch_s, seq) AS rn
  FROM sensor_readings WHERE vc IS NOT NULL
), s(id, rn, prev, d, alert) AS (
  SELECT id, 0::BIGINT, 0, NULL::BIGINT, NULL::BIGINT FROM (SELECT DISTINCT id FROM r)
  UNION ALL
  SELECT s.id, r.rn, r.vc,
         CASE WHEN r.vc < s.prev THEN NULL
              WHEN s.d IS NOT NULL AND r.t <= s.d THEN s.d
              ELSE r.t + 5 END,
         CASE WHEN s.d IS NOT NULL AND r.t > s.d THEN s.d - 5 END
  FROM s JOIN r ON r.id = s.id AND r.rn = s.rn + 1
), last AS (
  SELECT id, max(rn) AS rn FROM s GROUP BY id
), a AS (
  SELECT id, alert AS armed FROM s WHERE alert IS NOT NULL
  UNION ALL
  SELECT s.id, s.d - 5 FROM s JOIN last USING (id, rn) WHERE s.d IS NOT NULL
)
SELECT id, make_timestamp(armed * 1000000) AS armed_ts, make_timestamp((armed + 5) * 1000000) AS alert_ts FROM a
"""
