"""Water-level sensor jobs: labels and routes, running aggregates, keyed
state, and time, session and count windows.

Readings are ``sensor_readings`` rows: sensor ``id``, event time
``epoch_s`` (UTC seconds), level ``vc`` (nullable), arrival order ``seq``
and wall-clock arrival ``arrival_ts``.  Processing-time jobs use
``arrival_ts`` in place of the machine clock so that results replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import transforms
from tidemark.operators.scan import Agg, running, running_count
from tidemark.operators.windows import (
    count_sliding as _count_sliding,
    count_tumbling as _count_tumbling,
    sessions,
    sliding_counts,
    tumbling,
)
from tidemark.session import shuffle_partitions, use_utc
from tidemark.sources import tables

MICROS = 1_000_000


def _readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return tables.sensor_readings(spark, base)


# ------------------------------------------------------- labels and routes


def label_split(spark: SparkSession, base: str, warn: int = 50, alarm: int = 80) -> DataFrame:
    """Label each reading 'normal', 'Warn' or 'alarm' by its level."""
    r = _readings(spark, base)
    return r.select("seq", "id", "epoch_s", "vc", transforms.level_labels("vc", warn, alarm).alias("labels"))


LABEL_SPLIT_SQL = """
SELECT seq, id, epoch_s, vc,
       CASE WHEN vc IS NULL THEN []::VARCHAR[]
            WHEN vc >= 80 THEN ['alarm'] WHEN vc >= 50 THEN ['Warn'] ELSE ['normal'] END AS labels
FROM sensor_readings
"""


def label_select(spark: SparkSession, base: str, label: str = "alarm") -> DataFrame:
    """Readings whose labels contain ``label``."""
    labelled = label_split(spark, base)
    return transforms.select_label(labelled, "labels", label).select("seq", "id", "epoch_s", "vc")


LABEL_SELECT_SQL = """
SELECT seq, id, epoch_s, vc FROM sensor_readings WHERE vc >= 80
"""


def threshold_route(spark: SparkSession, base: str, threshold: int = 5) -> DataFrame:
    """Route readings above ``threshold`` to 'alarm', the rest to 'main'."""
    r = _readings(spark, base)
    return r.select("seq", "id", "epoch_s", "vc", transforms.threshold_route("vc", threshold).alias("route"))


THRESHOLD_ROUTE_SQL = """
SELECT seq, id, epoch_s, vc, CASE WHEN vc > 5 THEN 'alarm' ELSE 'main' END AS route
FROM sensor_readings
"""


def partition_by_key(spark: SparkSession, base: str, num_partitions: int | None = None) -> DataFrame:
    """All readings of a sensor in one partition; contents unchanged."""
    r = _readings(spark, base).select("id", "epoch_s", "vc", "seq", "arrival_ts")
    return transforms.partition_by_key(r, ["id"], num_partitions or shuffle_partitions(spark))


PARTITION_BY_KEY_SQL = """
SELECT id, epoch_s, vc, seq, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts FROM sensor_readings
"""


def shuffle_rows(spark: SparkSession, base: str, num_partitions: int | None = None) -> DataFrame:
    """Spread readings evenly over ``num_partitions`` partitions at random
    (round robin), contents unchanged: rebalances skewed input before heavy
    per-row work."""
    r = _readings(spark, base).select("id", "epoch_s", "vc", "seq", "arrival_ts")
    return transforms.shuffle_rows(r, num_partitions or shuffle_partitions(spark))


SHUFFLE_ROWS_SQL = """
SELECT id, epoch_s, vc, seq, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts FROM sensor_readings
"""


def stream_as_table(spark: SparkSession, base: str, name: str = "sensor") -> DataFrame:
    """Register the readings as view ``name`` (id, ts, vc) and select it."""
    r = _readings(spark, base)
    view = r.select("id", F.timestamp_seconds("epoch_s").alias("ts"), "vc")
    transforms.register_view(view, name)
    return spark.sql(f"SELECT id, ts, vc FROM {name}")


STREAM_AS_TABLE_SQL = """
SELECT id, make_timestamp(epoch_s * 1000000) AS ts, vc FROM sensor_readings
"""


# ------------------------------------------------------ running aggregates

_ORDER = ["epoch_s", "seq"]


def running_sum(spark: SparkSession, base: str) -> DataFrame:
    """Running sum of the level per sensor, after every reading."""
    r = _readings(spark, base).select("seq", "id", "epoch_s", "vc")
    out = running(r, ["id"], _ORDER, [Agg("running_sum", "sum", F.col("vc").cast("long"))])
    return out.select("seq", "id", "epoch_s", "vc", "running_sum")


RUNNING_SUM_SQL = """
SELECT seq, id, epoch_s, vc,
       sum(vc) OVER (PARTITION BY id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING)::BIGINT AS running_sum
FROM sensor_readings
"""


def running_min(spark: SparkSession, base: str) -> DataFrame:
    """Running minimum of the level per sensor, after every reading."""
    r = _readings(spark, base).select("seq", "id", "epoch_s", "vc")
    out = running(r, ["id"], _ORDER, [Agg("running_min", "min", F.col("vc"))])
    return out.select("seq", "id", "epoch_s", "vc", "running_min")


RUNNING_MIN_SQL = """
SELECT seq, id, epoch_s, vc,
       min(vc) OVER (PARTITION BY id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING) AS running_min
FROM sensor_readings
"""


def running_max(spark: SparkSession, base: str) -> DataFrame:
    """Running maximum of the level per sensor, after every reading."""
    r = _readings(spark, base).select("seq", "id", "epoch_s", "vc")
    out = running(r, ["id"], _ORDER, [Agg("running_max", "max", F.col("vc"))])
    return out.select("seq", "id", "epoch_s", "vc", "running_max")


RUNNING_MAX_SQL = """
SELECT seq, id, epoch_s, vc,
       max(vc) OVER (PARTITION BY id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING) AS running_max
FROM sensor_readings
"""


def running_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Fold each sensor's readings into readings of the same shape: the
    first passes unchanged, later ones carry the level summed so far and
    keep their own event time."""
    r = _readings(spark, base).select("seq", "id", "epoch_s", "vc")
    out = running(r, ["id"], _ORDER, [Agg("_sum", "sum", F.col("vc").cast("long"))])
    return out.select("seq", "id", "epoch_s", F.col("_sum").alias("vc"))


RUNNING_REDUCE_SQL = """
SELECT seq, id, epoch_s,
       sum(vc) OVER (PARTITION BY id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING)::BIGINT AS vc
FROM sensor_readings
"""


# ---------------------------------------------------------------- keyed state


def keyed_counter(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor reading counter reported after every reading (arrival order)."""
    r = _readings(spark, base).select("seq", "id")
    return running_count(r, ["id"], ["seq"], name="count").select("seq", "id", "count")


KEYED_COUNTER_SQL = """
SELECT seq, id, count(*) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS count
FROM sensor_readings
"""


def keyed_list_state(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, every level received in arrival order (nulls kept)."""
    r = _readings(spark, base)
    return r.groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("seq", "vc"))), lambda x: x["vc"]).alias("levels"),
        F.count(F.lit(1)).alias("count"),
    )


KEYED_LIST_STATE_SQL = """
SELECT id, list(vc ORDER BY seq) AS levels, count(*) AS count FROM sensor_readings GROUP BY id
"""


def keyed_map_state(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, a map from level to how often it was read."""
    r = _readings(spark, base).where(F.col("vc").isNotNull())
    per_level = r.groupBy("id", "vc").agg(F.count(F.lit(1)).alias("n"))
    return per_level.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("vc", "n"))).alias("level_counts")
    )


KEYED_MAP_STATE_SQL = """
WITH c AS (SELECT id, vc, count(*) AS n FROM sensor_readings WHERE vc IS NOT NULL GROUP BY ALL)
SELECT id, map_from_entries(list((vc, n))) AS level_counts FROM c GROUP BY id
"""


def processing_time_timer(spark: SparkSession, base: str, delay_s: int = 5) -> DataFrame:
    """Timers set ``delay_s`` of processing time after each reading, with
    arrival time standing in for the clock; equal timers of a sensor fire
    once.  One row per (id, fire_ts) with the readings that set it."""
    r = _readings(spark, base)
    fire = F.col("arrival_ts") + F.make_dt_interval(secs=F.lit(delay_s))
    return r.groupBy("id", fire.alias("fire_ts")).agg(F.count(F.lit(1)).alias("readings"))


PROCESSING_TIME_TIMER_SQL = """
SELECT id, make_timestamp(epoch_us(arrival_ts) + 5000000) AS fire_ts, count(*) AS readings
FROM sensor_readings GROUP BY ALL
"""


def resumable_count(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor over the whole table (the result a resumed
    stream must reach, with no reading lost or counted twice)."""
    r = _readings(spark, base)
    return r.groupBy("id").agg(F.count(F.lit(1)).alias("count"))


RESUMABLE_COUNT_SQL = """
SELECT id, count(*) AS count FROM sensor_readings GROUP BY id
"""


# ------------------------------------------------------------- time windows


def _event_counts(spark: SparkSession, base: str, size: int, slide: int) -> DataFrame:
    r = _readings(spark, base)
    return sliding_counts(r, ["id"], "epoch_s", size, slide).select(
        "id", "window_start", "window_end", "count"
    )


def tumbling_event(spark: SparkSession, base: str, size: int = 5) -> DataFrame:
    """Readings per sensor in fixed event-time windows of ``size`` seconds."""
    return _event_counts(spark, base, size, size)


TUMBLING_EVENT_SQL = """
SELECT id, make_timestamp((epoch_s // 5) * 5 * 1000000) AS window_start,
       make_timestamp(((epoch_s // 5) * 5 + 5) * 1000000) AS window_end, count(*) AS count
FROM sensor_readings GROUP BY ALL
"""


def sliding_event(spark: SparkSession, base: str, size: int = 10, slide: int = 3) -> DataFrame:
    """Readings per sensor in ``size``-second windows starting every ``slide``."""
    return _event_counts(spark, base, size, slide)


SLIDING_EVENT_SQL = """
WITH w AS (
  SELECT id, (epoch_s // 3) * 3 - k * 3 AS ws, epoch_s
  FROM sensor_readings, range(0, 4) AS r(k)
)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       count(*) AS count
FROM w WHERE epoch_s < ws + 10 GROUP BY ALL
"""


def session_event(spark: SparkSession, base: str, gap: int = 3) -> DataFrame:
    """Per-sensor event-time sessions split by more than ``gap`` seconds of silence."""
    r = _readings(spark, base)
    return sessions(r, ["id"], "epoch_s", gap)


SESSION_EVENT_SQL = """
WITH t AS (
  SELECT id, epoch_s, lag(epoch_s) OVER (PARTITION BY id ORDER BY epoch_s) AS prev FROM sensor_readings
), s AS (
  SELECT id, epoch_s,
         sum(CASE WHEN prev IS NULL OR epoch_s - prev > 3 THEN 1 ELSE 0 END)
           OVER (PARTITION BY id ORDER BY epoch_s ROWS UNBOUNDED PRECEDING) AS sn
  FROM t
)
SELECT id, make_timestamp(min(epoch_s) * 1000000) AS session_start,
       make_timestamp((max(epoch_s) + 3) * 1000000) AS session_end, count(*) AS count
FROM s GROUP BY id, sn
"""


def _arrival(r: DataFrame) -> DataFrame:
    return r.withColumn("_arr_us", F.unix_micros("arrival_ts"))


def tumbling_processing(spark: SparkSession, base: str, size_s: int = 5) -> DataFrame:
    """Readings per sensor in fixed windows of arrival time."""
    r = _arrival(_readings(spark, base))
    size = size_s * MICROS
    return sliding_counts(r, ["id"], "_arr_us", size, size, unit="us").select(
        "id", "window_start", "window_end", "count"
    )


TUMBLING_PROCESSING_SQL = """
SELECT id, make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000 + 5000000) AS window_end,
       count(*) AS count
FROM sensor_readings GROUP BY ALL
"""


def sliding_processing(spark: SparkSession, base: str, size_s: int = 3, slide_s: int = 2) -> DataFrame:
    """Readings per sensor in arrival-time windows of ``size_s`` every ``slide_s``."""
    r = _arrival(_readings(spark, base))
    return sliding_counts(r, ["id"], "_arr_us", size_s * MICROS, slide_s * MICROS, unit="us").select(
        "id", "window_start", "window_end", "count"
    )


SLIDING_PROCESSING_SQL = """
WITH w AS (
  SELECT id, (epoch_us(arrival_ts) // 2000000) * 2000000 - k * 2000000 AS ws, epoch_us(arrival_ts) AS t
  FROM sensor_readings, range(0, 2) AS r(k)
)
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 3000000) AS window_end, count(*) AS count
FROM w WHERE t < ws + 3000000 GROUP BY ALL
"""


def session_processing(spark: SparkSession, base: str, gap_s: int = 3) -> DataFrame:
    """Per-sensor sessions of arrival time with gaps of at most ``gap_s``."""
    r = _arrival(_readings(spark, base))
    return sessions(r, ["id"], "_arr_us", gap_s * MICROS, unit="us")


SESSION_PROCESSING_SQL = """
WITH t AS (
  SELECT id, epoch_us(arrival_ts) AS t,
         lag(epoch_us(arrival_ts)) OVER (PARTITION BY id ORDER BY arrival_ts) AS prev
  FROM sensor_readings
), s AS (
  SELECT id, t,
         sum(CASE WHEN prev IS NULL OR t - prev > 3000000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sn
  FROM t
)
SELECT id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 3000000) AS session_end,
       count(*) AS count
FROM s GROUP BY id, sn
"""


def window_all(spark: SparkSession, base: str, size: int = 5) -> DataFrame:
    """Readings of all sensors together per fixed event-time window."""
    r = _readings(spark, base)
    return tumbling(
        r, [], "epoch_s", size, [F.count(F.lit(1)).alias("count"), F.count_distinct("id").alias("sensors")]
    ).select("window_start", "window_end", "count", "sensors")


WINDOW_ALL_SQL = """
SELECT make_timestamp((epoch_s // 5) * 5 * 1000000) AS window_start,
       make_timestamp(((epoch_s // 5) * 5 + 5) * 1000000) AS window_end,
       count(*) AS count, count(DISTINCT id) AS sensors
FROM sensor_readings GROUP BY ALL
"""


def window_reduce(spark: SparkSession, base: str, size: int = 5) -> DataFrame:
    """Sum, minimum and maximum level per sensor and event-time window."""
    r = _readings(spark, base)
    return tumbling(
        r,
        ["id"],
        "epoch_s",
        size,
        [F.sum(F.col("vc").cast("long")).alias("vc_sum"), F.min("vc").alias("vc_min"), F.max("vc").alias("vc_max")],
    ).select("id", "window_start", "window_end", "vc_sum", "vc_min", "vc_max")


WINDOW_REDUCE_SQL = """
SELECT id, make_timestamp((epoch_s // 5) * 5 * 1000000) AS window_start,
       make_timestamp(((epoch_s // 5) * 5 + 5) * 1000000) AS window_end,
       sum(vc)::BIGINT AS vc_sum, min(vc) AS vc_min, max(vc) AS vc_max
FROM sensor_readings GROUP BY ALL
"""


def window_aggregate(spark: SparkSession, base: str, size: int = 10) -> DataFrame:
    """Reading count and mean level per sensor and event-time window,
    from a mergeable (count, sum) accumulator."""
    r = _readings(spark, base)
    return tumbling(
        r,
        ["id"],
        "epoch_s",
        size,
        [F.count(F.lit(1)).alias("count"), F.avg("vc").alias("avg_vc")],
    ).select("id", "window_start", "window_end", "count", "avg_vc")


WINDOW_AGGREGATE_SQL = """
SELECT id, make_timestamp((epoch_s // 10) * 10 * 1000000) AS window_start,
       make_timestamp(((epoch_s // 10) * 10 + 10) * 1000000) AS window_end,
       count(*) AS count, avg(vc) AS avg_vc
FROM sensor_readings GROUP BY ALL
"""


def window_process(spark: SparkSession, base: str, size: int = 3) -> DataFrame:
    """Per sensor and window: bounds, reading count and every level in
    (epoch_s, seq) order, null levels kept."""
    r = _readings(spark, base)
    return tumbling(
        r,
        ["id"],
        "epoch_s",
        size,
        [
            F.count(F.lit(1)).alias("count"),
            F.transform(
                F.array_sort(F.collect_list(F.struct("epoch_s", "seq", "vc"))), lambda x: x["vc"]
            ).alias("levels"),
        ],
    ).select("id", "window_start", "window_end", "count", "levels")


WINDOW_PROCESS_SQL = """
SELECT id, make_timestamp((epoch_s // 3) * 3 * 1000000) AS window_start,
       make_timestamp(((epoch_s // 3) * 3 + 3) * 1000000) AS window_end,
       count(*) AS count, list(vc ORDER BY epoch_s, seq) AS levels
FROM sensor_readings GROUP BY ALL
"""


# ------------------------------------------------------------ count windows


def count_tumbling(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Fire once per ``n`` readings of a sensor in arrival order."""
    r = _readings(spark, base).select("id", "seq")
    return _count_tumbling(r, ["id"], ["seq"], n).select("id", "firing", "first_seq", "last_seq", "count")


COUNT_TUMBLING_SQL = """
WITH k AS (SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM sensor_readings),
g AS (
  SELECT id, ((k - 1) // 3 + 1)::BIGINT AS firing, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS count
  FROM k GROUP BY ALL
)
SELECT * FROM g WHERE count = 3
"""


def count_sliding(spark: SparkSession, base: str, size: int = 3, slide: int = 2) -> DataFrame:
    """Every ``slide``-th reading of a sensor counts its last ``size`` readings."""
    r = _readings(spark, base).select("id", "seq")
    return _count_sliding(r, ["id"], ["seq"], size, slide).select("id", "last_seq", "count")


COUNT_SLIDING_SQL = """
WITH k AS (SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM sensor_readings)
SELECT id, seq AS last_seq, least(k, 3)::BIGINT AS count FROM k WHERE k % 2 = 0
"""


def hourly_levels(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's mean level per hour, weighted by how long every level held.

    A level holds until the next reading, however far off, so it is dealt out to
    all hours up to there.
    """
    use_utc(spark)
    readings = tables.sensor_readings(spark, base).where("vc IS NOT NULL")
    levels = readings.groupBy("id", "epoch_s").agg(F.max_by("vc", "seq").alias("vc")).withColumn("back", -F.col("epoch_s"))
    held = running(levels, ["id"], ["back"], [Agg("until", "min", F.col("epoch_s"))], inclusive=False).where("until IS NOT NULL")
    hour = F.explode(F.sequence(F.floor(F.col("epoch_s") / 3600), F.floor((F.col("until") - 1) / 3600)))
    dealt = held.withColumn("hour", hour).withColumn(
        "seconds", F.least("until", (F.col("hour") + 1) * 3600) - F.greatest("epoch_s", F.col("hour") * 3600)
    )
    return dealt.groupBy("id", "hour").agg(
        F.sum("seconds").alias("held_s"), F.sum(F.col("vc") * F.col("seconds")).alias("total")
    ).select("id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "held_s", (F.col("total") / F.col("held_s")).alias("mean_level"))


HOURLY_LEVELS_SQL = """
WITH r AS (
  SELECT id, epoch_s, arg_max(vc, seq) AS vc FROM sensor_readings WHERE vc IS NOT NULL GROUP BY ALL
), h AS (
  SELECT *, lead(epoch_s) OVER (PARTITION BY id ORDER BY epoch_s) AS until FROM r
), x AS (
  SELECT *, unnest(range(epoch_s // 3600, (until - 1) // 3600 + 1)) AS hour FROM h WHERE until IS NOT NULL
), s AS (
  SELECT id, hour, vc, least(until, (hour + 1) * 3600) - greatest(epoch_s, hour * 3600) AS n FROM x
)
SELECT id, make_timestamp(hour * 3600000000) AS hour_start, sum(n)::BIGINT AS held_s, sum(vc * n)::DOUBLE / sum(n) AS mean_level
FROM s GROUP BY id, hour
"""
