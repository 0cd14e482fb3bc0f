"""Event time, watermarks and lateness, computed exactly per row.

A stream's watermark is the greatest event time seen so far less a delay.
Given an arrival-order column (``seq``), the watermark a row met on arrival
is the running max of event time over earlier rows: a global running max,
computed with the bucketed scan so no single task sees the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, running


def max_seen(
    df: DataFrame,
    time_col: str,
    arrival_col: str = "seq",
    *,
    inclusive: bool,
    name: str = "_max_seen",
) -> DataFrame:
    """Running max of ``time_col`` over rows in arrival order (no key).

    Exclusive: rows with a smaller arrival value only (null for the first).
    """
    return running(
        df, [], [arrival_col], [Agg(name, "max", F.col(time_col))], inclusive=inclusive
    )


def with_watermark_before(
    df: DataFrame,
    time_col: str,
    delay: float,
    arrival_col: str = "seq",
    name: str = "wm",
) -> DataFrame:
    """Add the watermark each row met on arrival: the greatest event time
    among earlier-arriving rows, less ``delay``; null for the first row."""
    seen = max_seen(df, time_col, arrival_col, inclusive=False, name="_wm_seen")
    return seen.withColumn(name, F.col("_wm_seen") - F.lit(delay)).drop("_wm_seen")


def classify_lateness(
    wm: str, window_end: str, lateness: float
) -> F.Column:
    """'on_time' while the window is open (or no watermark yet),
    'late_accepted' within ``lateness`` after it closed, else 'too_late'."""
    w, e = F.col(wm), F.col(window_end)
    return (
        F.when(w.isNull() | (w < e), F.lit("on_time"))
        .when(w < e + F.lit(lateness), F.lit("late_accepted"))
        .otherwise(F.lit("too_late"))
    )
