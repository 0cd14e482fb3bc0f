"""Order and payment jobs: timeouts, reconciliation with provider receipts
and the per-order audit.

A pay row carries the transaction id that links it to the provider's
receipt.  Rows with a null or empty id cannot be matched and are left out
of the matching (they would otherwise all share one key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.detect import order_status
from tidemark.operators.joins import number_occurrences
from tidemark.operators.transforms import co_map as _co_map
from tidemark.session import use_utc
from tidemark.sources import tables


def _has_tx(col: str = "tx_id"):
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def order_timeout(spark: SparkSession, base: str, timeout: int = 900) -> DataFrame:
    """Each order's first create and first pay, classed 'paid', 'paid_late'
    (gap over ``timeout`` seconds), 'unpaid' or 'pay_without_create'."""
    use_utc(spark)
    return order_status(tables.order_events(spark, base), timeout)


ORDER_TIMEOUT_SQL = """
WITH a AS (
  SELECT order_id, min(CASE WHEN event_type = 'create' THEN epoch_s END) AS c,
         min(CASE WHEN event_type = 'pay' THEN epoch_s END) AS p
  FROM order_events WHERE event_type IN ('create', 'pay') GROUP BY order_id
)
SELECT order_id, make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts,
       p - c AS gap_s,
       CASE WHEN c IS NULL THEN 'pay_without_create' WHEN p IS NULL THEN 'unpaid'
            WHEN p - c <= 900 THEN 'paid' ELSE 'paid_late' END AS status
FROM a
"""


def numbered_pays(orders: DataFrame) -> DataFrame:
    """Pay rows with a transaction id, numbered per id by (epoch_s, seq)."""
    pays = orders.where((F.col("event_type") == "pay") & _has_tx()).select("tx_id", "order_id", "epoch_s", "seq")
    return number_occurrences(pays, "tx_id", ["epoch_s", "seq"])


def numbered_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts with a transaction id, numbered per id by (epoch_s, seq)."""
    recs = receipts.where(_has_tx()).select("tx_id", "pay_channel", "epoch_s", "seq")
    return number_occurrences(recs, "tx_id", ["epoch_s", "seq"])


def reconcile_matched(spark: SparkSession, base: str) -> DataFrame:
    """Payments matched with receipts: the k-th pay of a transaction id
    with its k-th receipt, either arriving first, no time limit."""
    use_utc(spark)
    pays = numbered_pays(tables.order_events(spark, base))
    recs = numbered_receipts(tables.receipts(spark, base))
    joined = pays.alias("p").join(recs.alias("r"), ["tx_id", "occurrence"], "inner")
    return joined.select(
        "tx_id",
        "occurrence",
        F.col("p.order_id").alias("order_id"),
        F.timestamp_seconds(F.col("p.epoch_s")).alias("pay_ts"),
        F.timestamp_seconds(F.col("r.epoch_s")).alias("receipt_ts"),
        F.col("r.pay_channel").alias("pay_channel"),
    )


_NUMBERED_SQL = """
WITH p AS (
  SELECT tx_id, order_id, epoch_s,
         row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq)::INTEGER AS occurrence
  FROM order_events WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''
), r AS (
  SELECT tx_id, pay_channel, epoch_s,
         row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq)::INTEGER AS occurrence
  FROM receipts WHERE tx_id IS NOT NULL AND tx_id <> ''
)
"""

RECONCILE_MATCHED_SQL = _NUMBERED_SQL + """
SELECT p.tx_id, p.occurrence, p.order_id, make_timestamp(p.epoch_s * 1000000) AS pay_ts,
       make_timestamp(r.epoch_s * 1000000) AS receipt_ts, r.pay_channel
FROM p JOIN r ON p.tx_id = r.tx_id AND p.occurrence = r.occurrence
"""


def reconcile_unmatched(spark: SparkSession, base: str) -> DataFrame:
    """Payments that got no receipt and receipts that match no payment,
    under the same k-th-with-k-th pairing; one full outer join."""
    use_utc(spark)
    pays = numbered_pays(tables.order_events(spark, base))
    recs = numbered_receipts(tables.receipts(spark, base))
    both = pays.alias("p").join(recs.alias("r"), ["tx_id", "occurrence"], "full_outer")
    pay_only = F.col("r.seq").isNull()
    return both.where(F.col("p.seq").isNull() | F.col("r.seq").isNull()).select(
        F.when(pay_only, F.lit("pay")).otherwise(F.lit("receipt")).alias("side"),
        "tx_id",
        "occurrence",
        F.col("p.order_id").alias("order_id"),
        F.timestamp_seconds(F.when(pay_only, F.col("p.epoch_s")).otherwise(F.col("r.epoch_s"))).alias("event_ts"),
        F.col("r.pay_channel").alias("pay_channel"),
    )


RECONCILE_UNMATCHED_SQL = _NUMBERED_SQL + """
SELECT CASE WHEN r.tx_id IS NULL THEN 'pay' ELSE 'receipt' END AS side,
       coalesce(p.tx_id, r.tx_id) AS tx_id, coalesce(p.occurrence, r.occurrence) AS occurrence,
       p.order_id, make_timestamp(coalesce(p.epoch_s, r.epoch_s) * 1000000) AS event_ts, r.pay_channel
FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id AND p.occurrence = r.occurrence
WHERE p.tx_id IS NULL OR r.tx_id IS NULL
"""


def order_payment_audit(spark: SparkSession, base: str, timeout: int = 900) -> DataFrame:
    """One audit row per order: its payment status, the transaction of its
    first pay, and whether (and how late) the provider sent a receipt."""
    use_utc(spark)
    orders = tables.order_events(spark, base)
    status = order_status(orders, timeout)
    pay_tx = (
        orders.where((F.col("event_type") == "pay") & _has_tx())
        .groupBy("order_id")
        .agg(F.min_by("tx_id", F.struct("epoch_s", "seq")).alias("tx_id"))
    )
    first_receipt = (
        tables.receipts(spark, base)
        .where(_has_tx())
        .groupBy("tx_id")
        .agg(F.min(F.struct("epoch_s", "seq", "pay_channel")).alias("_r"))
    )
    # orders without a transaction have no receipt; kept out of the join, they are no hot key
    paid = status.join(pay_tx, "order_id", "left")
    audit = paid.where(F.col("tx_id").isNotNull()).join(first_receipt, "tx_id", "left").unionByName(
        paid.where(F.col("tx_id").isNull()), allowMissingColumns=True
    )
    receipt_ts = F.timestamp_seconds(F.col("_r.epoch_s"))
    receipt_status = (
        F.when(F.col("tx_id").isNull(), F.lit("no_payment"))
        .when(F.col("_r").isNull(), F.lit("no_receipt"))
        .otherwise(F.lit("receipted"))
    )
    return audit.select(
        "order_id",
        "create_ts",
        "pay_ts",
        "status",
        "tx_id",
        receipt_ts.alias("receipt_ts"),
        F.col("_r.pay_channel").alias("pay_channel"),
        receipt_status.alias("receipt_status"),
        (F.col("_r.epoch_s") - F.unix_seconds("pay_ts")).alias("lag_s"),
    )


ORDER_PAYMENT_AUDIT_SQL = """
WITH a AS (
  SELECT order_id, min(CASE WHEN event_type = 'create' THEN epoch_s END) AS c,
         min(CASE WHEN event_type = 'pay' THEN epoch_s END) AS p
  FROM order_events WHERE event_type IN ('create', 'pay') GROUP BY order_id
), t AS (
  SELECT order_id, arg_min(tx_id, (epoch_s, seq)) AS tx_id
  FROM order_events WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '' GROUP BY order_id
), r AS (
  SELECT tx_id, min(epoch_s) AS rts, arg_min(pay_channel, (epoch_s, seq)) AS ch
  FROM receipts WHERE tx_id IS NOT NULL AND tx_id <> '' GROUP BY tx_id
)
SELECT a.order_id, make_timestamp(a.c * 1000000) AS create_ts, make_timestamp(a.p * 1000000) AS pay_ts,
       CASE WHEN a.c IS NULL THEN 'pay_without_create' WHEN a.p IS NULL THEN 'unpaid'
            WHEN a.p - a.c <= 900 THEN 'paid' ELSE 'paid_late' END AS status,
       t.tx_id, make_timestamp(r.rts * 1000000) AS receipt_ts, r.ch AS pay_channel,
       CASE WHEN t.tx_id IS NULL THEN 'no_payment' WHEN r.tx_id IS NULL THEN 'no_receipt' ELSE 'receipted' END
         AS receipt_status,
       r.rts - a.p AS lag_s
FROM a LEFT JOIN t ON a.order_id = t.order_id LEFT JOIN r ON t.tx_id = r.tx_id
"""


def co_map(spark: SparkSession, base: str) -> DataFrame:
    """Order events and receipts, each mapped by its own function into one
    combined stream of the same columns, nothing matched or dropped."""
    use_utc(spark)

    def orders_fn(df: DataFrame) -> DataFrame:
        return df.select(
            F.lit("order").alias("side"),
            "seq",
            "tx_id",
            "order_id",
            "event_type",
            F.timestamp_seconds("epoch_s").alias("event_ts"),
        )

    def receipts_fn(df: DataFrame) -> DataFrame:
        return df.select(
            F.lit("receipt").alias("side"),
            "seq",
            "tx_id",
            "pay_channel",
            F.timestamp_seconds("epoch_s").alias("event_ts"),
        )

    merged = _co_map(tables.order_events(spark, base), tables.receipts(spark, base), orders_fn, receipts_fn)
    return merged.select("side", "seq", "tx_id", "order_id", "event_type", "pay_channel", "event_ts")


CO_MAP_SQL = """
SELECT 'order' AS side, seq, tx_id, order_id, event_type, NULL::VARCHAR AS pay_channel,
       make_timestamp(epoch_s * 1000000) AS event_ts FROM order_events
UNION ALL
SELECT 'receipt', seq, tx_id, NULL::BIGINT, NULL::VARCHAR, pay_channel, make_timestamp(epoch_s * 1000000)
FROM receipts
"""
