"""Streaming click caps, lateness outputs and timers with keyed state.

* click cap: a counter per (user, ad, UTC day) that expires at midnight;
  alarms and passed clicks go to separate outputs;
* lateness: window counts updated for late readings within the allowed
  lateness, and readings later than that sent to their own output;
* processing-time timers on the machine clock.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidemark.streaming.jobs import _trigger, use_rocksdb

DAY = 86_400


def _batch_writer(output: str, splits: dict[str, F.Column]):
    """foreachBatch writer sending rows matching each condition to
    ``output/<name>``, under the batch id so a replay overwrites itself."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, cond in splits.items():
                (
                    batch.where(cond)
                    .withColumn("batch_id", F.lit(batch_id))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id")
                    .parquet(os.path.join(output, name))
                )
        finally:
            batch.unpersist()

    return write


def _sorted(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = [pdf for pdf in rows if not pdf.empty]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")


# ---------------------------------------------------------------- click cap

_CLICK_OUT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("route", T.StringType()),
    ]
)


class ClickCap(StatefulProcessor):
    """Counts a (user, ad, day) key's clicks; routes each 'pass', 'alarm'
    or 'drop'; an event-time timer at the next UTC midnight drops the
    counter, so state never outlives its day."""

    def __init__(self, limit: int = 100):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.count = handle.getValueState("count", T.StructType([T.StructField("n", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, ["epoch_s", "seq"])
        if pdf.empty:
            return
        seen = self.count.get()[0] if self.count.exists() else 0
        if seen == 0:
            self.handle.registerTimer((int(key[2]) + 1) * DAY * 1000)
        k = pd.Series(range(seen + 1, seen + 1 + len(pdf)), index=pdf.index)
        route = pd.Series("drop", index=pdf.index)
        route[k <= self.limit] = "pass"
        route[k == self.limit + 1] = "alarm"
        self.count.update((int(k.iloc[-1]),))
        out = pdf[["user_id", "ad_id", "province", "city", "epoch_s", "seq"]].copy()
        out["route"] = route
        yield out

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.count.clear()
        yield from ()

    def close(self) -> None:
        pass


def start_click_blacklist(
    clicks: DataFrame,
    output: str,
    checkpoint: str,
    limit: int = 100,
    delay: str = "1 day",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Cap clicks per (user, ad, UTC day): 'pass' rows go to
    ``output/passed``, the single 'alarm' per key to ``output/alerts``.

    Rows are routed as they arrive.  ``delay`` only says how long counters
    are kept and how late a click may be; Spark drops later ones."""
    use_rocksdb(clicks.sparkSession)
    keyed = (
        clicks.withColumn("ts", F.timestamp_seconds("epoch_s"))
        .withWatermark("ts", delay)
        .withColumn("day", F.floor(F.col("epoch_s") / DAY).cast("long"))
    )
    routed = keyed.groupBy("user_id", "ad_id", "day").transformWithStateInPandas(
        statefulProcessor=ClickCap(limit), outputStructType=_CLICK_OUT, outputMode="Append", timeMode="EventTime"
    )
    writer = routed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _batch_writer(output, {"passed": F.col("route") == "pass", "alerts": F.col("route") == "alarm"})
    )
    return _trigger(writer, trigger).start()


# ------------------------------------------------------------- lateness


def start_allowed_lateness(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    size: str = "5 seconds",
    delay_s: int = 3,
    lateness_s: int = 2,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Window counts per sensor that are emitted again whenever a late
    reading updates them, until ``lateness`` after the window closed, when
    the window's state is dropped.  Each micro-batch appends its updated
    counts (one firing per updated window and batch) to ``output``."""
    rows = readings.select("id", F.timestamp_seconds("epoch_s").alias("ts")).withWatermark(
        "ts", f"{delay_s + lateness_s} seconds"
    )
    counts = rows.groupBy("id", F.window("ts", size).alias("w")).agg(F.count(F.lit(1)).alias("count")).select(
        "id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count"
    )
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _batch_writer(output, {"firings": F.lit(True)})
    )
    return _trigger(writer, trigger).start()


_LATE_OUT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("too_late", T.BooleanType()),
    ]
)


def start_late_side_output(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    size_s: int = 5,
    delay_s: int = 3,
    lateness_s: int = 2,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Readings whose window closed for good (watermark at or past the
    window end plus the lateness) go to ``output/late``; the others to
    ``output/accepted``, in the same pass.  The watermark seen is the one
    at the start of each micro-batch."""
    rows = (
        readings.select("seq", "id", "epoch_s", "vc")
        .withColumn("ts", F.timestamp_seconds("epoch_s"))
        .withWatermark("ts", f"{delay_s} seconds")
    )

    def classify(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs()
        for pdf in batches:
            end = (pdf["epoch_s"] // size_s) * size_s + size_s
            late = (wm >= 0) & ((wm // 1000) >= end + lateness_s)
            yield pdf[["seq", "id", "epoch_s", "vc"]].assign(window_end=end, too_late=late)

    classified = rows.groupBy("id").applyInPandasWithState(
        classify, _LATE_OUT, T.StructType([T.StructField("x", T.LongType())]), "append", GroupStateTimeout.NoTimeout
    )
    writer = classified.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _batch_writer(output, {"late": F.col("too_late"), "accepted": ~F.col("too_late")})
    )
    return _trigger(writer, trigger).start()


# ------------------------------------------------------ processing time

_PT_OUT = T.StructType([T.StructField("id", T.StringType()), T.StructField("fire_ms", T.LongType())])


class ProcessingTimeTimer(StatefulProcessor):
    """Registers a timer ``delay_ms`` of machine-clock time after each
    reading of a sensor (equal instants fire once) and reports each firing."""

    def __init__(self, delay_ms: int = 5000):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        for pdf in rows:
            if not pdf.empty:
                self.handle.registerTimer(now + self.delay_ms)
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"id": [key[0]], "fire_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        pass


def start_processing_time_timer(
    readings: DataFrame, output: str, checkpoint: str, delay_ms: int = 5000, trigger: dict | None = None
) -> StreamingQuery:
    """Processing-time timers per sensor on the machine clock; firings are
    appended to ``output`` (they depend on when rows arrive)."""
    use_rocksdb(readings.sparkSession)
    fired = readings.select("id", "seq").groupBy("id").transformWithStateInPandas(
        statefulProcessor=ProcessingTimeTimer(delay_ms), outputStructType=_PT_OUT, outputMode="Append", timeMode="ProcessingTime"
    )
    writer = fired.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
