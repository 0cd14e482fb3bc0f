"""Login-service jobs: bursts of failed logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.detect import failure_alerts
from tidemark.session import use_utc
from tidemark.sources import tables


def login_failures(
    spark: SparkSession,
    base: str,
    n: int = 2,
    within: int = 2,
    reset_on_success: bool = False,
) -> DataFrame:
    """Alert when a user fails to log in ``n`` times within ``within``
    seconds (inclusive), in event-time order; only 'fail' exactly is a
    failure.  One row per alerting failure."""
    use_utc(spark)
    logins = tables.login_events(spark, base)
    return failure_alerts(logins, n, within, reset_on_success)


LOGIN_FAILURES_SQL = """
WITH f AS (
  SELECT user_id, epoch_s, seq,
         lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS prev
  FROM login_events WHERE event_type = 'fail'
)
SELECT user_id, make_timestamp(prev * 1000000) AS first_ts, make_timestamp(epoch_s * 1000000) AS last_ts,
       seq AS last_seq
FROM f WHERE prev IS NOT NULL AND epoch_s - prev <= 2
"""


def login_failures_reset(spark: SparkSession, base: str, n: int = 2, within: int = 2) -> DataFrame:
    """Like ``login_failures``, but a successful login between two failures
    (in event-time order) breaks the run: only uninterrupted bursts alert."""
    return login_failures(spark, base, n, within, reset_on_success=True)


LOGIN_FAILURES_RESET_SQL = """
WITH e AS (
  SELECT user_id, epoch_s, seq, event_type,
         sum(CASE WHEN event_type = 'success' THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING) AS ok
  FROM login_events WHERE event_type IN ('fail', 'success')
), f AS (
  SELECT user_id, epoch_s, seq, ok,
         lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS prev,
         lag(ok) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS prev_ok
  FROM e WHERE event_type = 'fail'
)
SELECT user_id, make_timestamp(prev * 1000000) AS first_ts, make_timestamp(epoch_s * 1000000) AS last_ts,
       seq AS last_seq
FROM f WHERE prev IS NOT NULL AND epoch_s - prev <= 2 AND ok = prev_ok
"""
