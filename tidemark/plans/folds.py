"""Jobs that run a user function over a sensor's readings in order: a fold of
two readings at a time, and functions over all rows of a window or a key."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators import folds
from tidemark.session import use_utc
from tidemark.sources import tables


def smooth(folded: dict, reading: dict) -> dict:
    """The next reading with its level drawn towards the smoothed one so far."""
    before, level = folded["vc"], reading["vc"]
    if before is not None and level is not None:
        level = 0.8 * before + 0.2 * level
    return reading | {"vc": before if level is None else level}


def running_fold(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with its sensor's level smoothed up to it."""
    use_utc(spark)
    readings = tables.sensor_readings(spark, base).select("seq", "id", "epoch_s", F.col("vc").cast("double").alias("vc"))
    return folds.running_fold(readings, "id", ["epoch_s", "seq"], smooth)


def steepest_rise(sensor: str, start: int, end: int, readings: Iterator[dict]) -> Iterator[dict]:
    """The greatest rise from one level to the next; nothing with fewer than two levels."""
    before = steepest = None
    for reading in readings:
        level = reading["vc"]
        if level is None:
            continue
        if before is not None and (steepest is None or level - before > steepest):
            steepest = level - before
        before = level
    if steepest is not None:
        yield {"id": sensor, "start": start, "end": end, "max_rise": steepest}


def window_apply(spark: SparkSession, base: str, size: int = 3) -> DataFrame:
    """The steepest rise of the level within each sensor's window of ``size`` seconds."""
    use_utc(spark)
    readings = tables.sensor_readings(spark, base).select("id", "epoch_s", "seq", "vc")
    schema = StructType.fromDDL("id string, start long, end long, max_rise long")
    return folds.apply_to_windows(readings, "id", "epoch_s", size, ["epoch_s", "seq"], steepest_rise, schema).select(
        "id", F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds("end").alias("window_end"), "max_rise"
    )


WINDOW_APPLY_SQL = """
WITH r AS (
  SELECT id, (epoch_s // 3) * 3 AS ws,
         vc - lag(vc) OVER (PARTITION BY id, epoch_s // 3 ORDER BY epoch_s, seq) AS rise
  FROM sensor_readings WHERE vc IS NOT NULL
)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3) * 1000000) AS window_end,
       max(rise)::BIGINT AS max_rise
FROM r GROUP BY id, ws HAVING max(rise) IS NOT NULL
"""


def pair_payments(tx_id: str, rows: Iterator[dict]) -> Iterator[dict]:
    """Pays and receipts of one transaction in pairs, first in, first out, and what is left waiting at the end."""
    waiting = {"pay": deque(), "receipt": deque()}
    for row in rows:
        others = waiting["receipt" if row["side"] == "pay" else "pay"]
        if not others:
            waiting[row["side"]].append(row)
            continue
        pay, receipt = (row, others.popleft()) if row["side"] == "pay" else (others.popleft(), row)
        yield {"tx_id": tx_id, "order_id": pay["order_id"], "pay_seq": pay["seq"], "receipt_seq": receipt["seq"], "outcome": "matched"}
    for row in waiting["pay"]:
        yield {"tx_id": tx_id, "order_id": row["order_id"], "pay_seq": row["seq"], "receipt_seq": None, "outcome": "pay_waiting"}
    for row in waiting["receipt"]:
        yield {"tx_id": tx_id, "order_id": None, "pay_seq": None, "receipt_seq": row["seq"], "outcome": "receipt_waiting"}


def co_process(spark: SparkSession, base: str) -> DataFrame:
    """User code over pays and receipts that share state per transaction: matched pairs, and what found no partner."""
    columns = ["tx_id", "order_id", "epoch_s", "seq", "side"]
    pays = tables.order_events(spark, base).where("event_type = 'pay'").withColumn("side", F.lit("pay"))
    receipts = tables.receipts(spark, base).withColumns({"side": F.lit("receipt"), "order_id": F.lit(None).cast("long")})
    both = pays.select(columns).unionByName(receipts.select(columns)).where("tx_id != ''")
    schema = StructType.fromDDL("tx_id string, order_id long, pay_seq long, receipt_seq long, outcome string")
    return folds.apply_to_keys(both, "tx_id", ["epoch_s", "seq"], pair_payments, schema)
