"""Watermarks and late data on a hand-built arrival sequence: one sensor,
5 s windows, a 3 s delay and 2 s of allowed lateness."""

from __future__ import annotations

from tidemark.operators.eventtime import with_watermark_before
from tidemark.plans.lateness import classify_readings

# arrival order, event time
ARRIVALS = [(1, 100), (2, 107), (3, 101), (4, 108), (5, 102), (6, 110), (7, 103)]


def test_watermark_before_each_arrival(spark):
    df = spark.createDataFrame(ARRIVALS, "seq long, epoch_s long")
    got = {r.seq: r.wm for r in with_watermark_before(df, "epoch_s", 3).collect()}
    assert got == {1: None, 2: 97, 3: 104, 4: 104, 5: 105, 6: 105, 7: 107}


def test_lateness_classes(spark):
    df = spark.createDataFrame([("s", s, t) for s, t in ARRIVALS], "id string, seq long, epoch_s long")
    got = {r.seq: r["class"] for r in classify_readings(df, 5, 3, 2).collect()}
    assert got == {
        1: "on_time",
        2: "on_time",
        3: "on_time",  # behind the watermark but its window is still open
        4: "on_time",
        5: "late_accepted",
        6: "on_time",
        7: "too_late",
    }
