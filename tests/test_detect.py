"""Detection jobs on small built rows with their edge cases, and against
short sequential models on random input."""

from __future__ import annotations

import random

import pytest

from tidemark.operators.detect import click_routes, failure_alerts, order_status, rising_alerts

DAY = 86_400
T0 = 1_780_272_000  # a UTC midnight


def test_click_cap_per_day_with_ties_and_repeats(spark):
    rows = [
        (1, 7, "p", "c", T0 + 10, 5),
        (1, 7, "p", "c", T0 + 10, 3),  # same second: seq breaks the tie
        (1, 7, "p", "c", T0 + 20, 9),
        (1, 7, "p", "c", T0 + 30, 10),
        (1, 7, "p", "c", T0 + DAY + 1, 11),  # next UTC day starts over
        (2, 7, None, None, T0 + 5, 12),
    ]
    df = spark.createDataFrame(rows, "user_id long, ad_id long, province string, city string, epoch_s long, seq long")
    got = {r.seq: r.route for r in click_routes(df, limit=2).collect()}
    assert got == {3: "pass", 5: "pass", 9: "alarm", 10: "drop", 11: "pass", 12: "pass"}


def _brute_failures(rows, n, within, reset):
    out = set()
    by = {}
    for u, et, t, s in rows:
        by.setdefault(u, []).append((t, s, et))
    for u, evs in by.items():
        evs.sort()
        fails = []
        for t, s, et in evs:
            if et == "success" and reset:
                fails = []
            if et != "fail":
                continue
            fails.append((t, s))
            if len(fails) >= n and t - fails[-n][0] <= within:
                out.add((u, fails[-n][0], t, s))
    return out


@pytest.mark.parametrize("n,within,reset,chunk", [(2, 2, False, 3600), (2, 2, True, 5), (3, 4, False, 5), (3, 4, True, 7)])
def test_login_failures_match_model(spark, n, within, reset, chunk):
    rnd = random.Random(n * 100 + within + reset)
    rows = []
    for s in range(400):
        rows.append((rnd.randint(1, 4), rnd.choice(["fail", "fail", "success", "FAIL", "timeout"]), rnd.randint(0, 90), s))
    df = spark.createDataFrame(rows, "user_id long, event_type string, epoch_s long, seq long")
    got = {
        (r.user_id, int(r.first_ts.timestamp()), int(r.last_ts.timestamp()), r.last_seq)
        for r in failure_alerts(df, n, within, reset, chunk=chunk).collect()
    }
    assert got == _brute_failures(rows, n, within, reset)


def test_order_status_classes(spark):
    rows = [
        (1, "create", None, 100, 1),
        (1, "pay", "t1", 900 + 100, 2),  # exactly the timeout: paid
        (2, "create", None, 100, 3),
        (2, "pay", "t2", 1001, 4),  # one second over: late
        (3, "create", None, 100, 5),  # never pays
        (4, "pay", "t4", 50, 6),  # pays with no create
        (5, "pay", "t5", 95, 7),
        (5, "create", None, 100, 8),  # pay stamped before create: paid
        (5, "create", None, 100, 9),  # re-delivery adds nothing
        (6, "refund", None, 1, 10),  # other types only: no row
    ]
    df = spark.createDataFrame(rows, "order_id long, event_type string, tx_id string, epoch_s long, seq long")
    got = {r.order_id: (r.status, r.gap_s) for r in order_status(df, 900).collect()}
    assert got == {
        1: ("paid", 900),
        2: ("paid_late", 901),
        3: ("unpaid", None),
        4: ("pay_without_create", None),
        5: ("paid", -5),
    }


def _brute_rising(rows, delay):
    out = []
    by = {}
    for i, t, s, vc in rows:
        if vc is not None:
            by.setdefault(i, []).append((t, s, vc))
    for i, evs in by.items():
        evs.sort()
        prev, d = 0, None
        for t, _, vc in evs:
            if d is not None and t > d:
                out.append((i, d - delay))
                d = None
            if vc < prev:
                d = None
            elif d is None:
                d = t + delay
            prev = vc
        if d is not None:
            out.append((i, d - delay))
    return sorted(out)


def test_rising_level_sample(spark):
    # one sensor rising through ties, one with a fall that cancels the timer
    rows = [
        ("s1", 100, 1, 10), ("s1", 102, 2, 10), ("s1", 106, 3, 20),  # fires at 105, re-arms at 106
        ("s1", 107, 4, 25),
        ("s2", 100, 5, 30), ("s2", 105, 6, 20),  # fall exactly at the deadline cancels
        ("s2", 106, 7, 20), ("s2", 111, 8, None),  # null level skipped; end of input fires
    ]
    df = spark.createDataFrame(rows, "id string, epoch_s long, seq long, vc int")
    got = sorted((r.id, int(r.armed_ts.timestamp())) for r in rising_alerts(df, 5).collect())
    assert got == [("s1", 100), ("s1", 106), ("s2", 106)]
    assert got == _brute_rising(rows, 5)


@pytest.mark.parametrize("chunk", [3, 7, 3600])
def test_rising_level_matches_model_across_chunks(spark, chunk):
    rnd = random.Random(chunk)
    rows = []
    for s in range(500):
        rows.append((rnd.choice(["a", "b", "c"]), rnd.randint(0, 150), s, rnd.choice([None, rnd.randint(0, 12)])))
    df = spark.createDataFrame(rows, "id string, epoch_s long, seq long, vc int")
    got = sorted((r.id, int(r.armed_ts.timestamp())) for r in rising_alerts(df, 5, chunk=chunk).collect())
    assert got == _brute_rising(rows, 5)


def test_rising_level_sees_readings_added_between_calls(spark, scratch_dir):
    path = f"{scratch_dir}/readings"
    schema = "id string, epoch_s long, seq long, vc int"
    spark.createDataFrame([("a", 100, 1, 5), ("a", 3599, 2, 6), ("a", 3602, 3, 7)], schema).write.parquet(path)
    assert rising_alerts(spark.read.parquet(path), 5).count() == 2
    spark.createDataFrame([("b", 7, 4, 1), ("c", 9, 5, 1), ("c", 11, 6, 0)], schema).write.mode("append").parquet(path)
    assert rising_alerts(spark.read.parquet(path), 5).count() == 3
    assert not spark.sparkContext._jsc.getPersistentRDDs()
