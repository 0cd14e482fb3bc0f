"""Pane-based sliding windows, sessions and count windows against direct
definitions on small built rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tidemark.operators.windows import count_sliding, count_tumbling, sessions, sliding_counts


def _brute_sliding(rows, size, slide, wm=None):
    c = Counter()
    for i, (k, t) in enumerate(rows):
        s = (t // slide) * slide
        while s > t - size:
            end = s + size
            if wm is None or wm[i] is None or end > wm[i]:
                c[(k, s)] += 1
            s -= slide
    return c


@pytest.mark.parametrize("size,slide", [(10, 3), (3600, 300), (5, 5), (3, 2)])
def test_sliding_counts(spark, size, slide):
    rnd = random.Random(size * 31 + slide)
    rows = [(rnd.choice(["x", "y", None]), rnd.randint(0, 200)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, t long")
    got = {
        (r.k, int(r.window_start.timestamp())): r["count"]
        for r in sliding_counts(df, ["k"], "t", size, slide).collect()
    }
    assert got == dict(_brute_sliding(rows, size, slide))


def test_sliding_counts_with_watermark(spark):
    rnd = random.Random(3)
    rows = [("k", rnd.randint(0, 100)) for _ in range(200)]
    wm = [None if i == 0 else max(t for _, t in rows[:i]) - 4 for i in range(len(rows))]
    df = spark.createDataFrame([(k, t, w) for (k, t), w in zip(rows, wm)], "k string, t long, wm long")
    got = {
        (r.k, int(r.window_start.timestamp())): r["count"]
        for r in sliding_counts(df, ["k"], "t", 10, 5, watermark_col="wm").collect()
    }
    assert got == dict(_brute_sliding(rows, 10, 5, wm))


def _brute_sessions(rows, gap):
    out = []
    by = {}
    for k, t in rows:
        by.setdefault(k, []).append(t)
    for k, ts in by.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > gap:
                out.append((k, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((k, start, last + gap, n))
    return sorted(out, key=str)


@pytest.mark.parametrize("chunk", [7, 1000])
def test_sessions_cross_chunks(spark, chunk):
    rnd = random.Random(chunk)
    rows = [(rnd.choice(["a", "b"]), rnd.randint(0, 120)) for _ in range(150)]
    rows += [("a", 40), ("a", 43), ("a", 46)]  # exactly one gap apart: one session
    df = spark.createDataFrame(rows, "k string, t long")
    got = sorted(
        (
            (r.k, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r["count"])
            for r in sessions(df, ["k"], "t", 3, chunk=chunk).collect()
        ),
        key=str,
    )
    assert got == _brute_sessions(rows, 3)


def test_count_windows(spark):
    rows = [("s1", i) for i in range(1, 8)] + [("s2", 10), ("s2", 11), ("s3", 20)]
    df = spark.createDataFrame(rows, "id string, seq long")
    tumbling = sorted(tuple(r) for r in count_tumbling(df, ["id"], ["seq"], 3).collect())
    assert tumbling == [("s1", 1, 1, 3, 3), ("s1", 2, 4, 6, 3)]
    sliding = sorted(tuple(r) for r in count_sliding(df, ["id"], ["seq"], 3, 2).collect())
    assert sliding == [("s1", 2, 2), ("s1", 4, 3), ("s1", 6, 3), ("s2", 11, 2)]


def test_window_bounds_are_utc_aligned(spark):
    df = spark.createDataFrame([("k", 1780290672)], "k string, t long")
    r = sliding_counts(df, ["k"], "t", 5, 5).collect()[0]
    assert int(r.window_start.timestamp()) == 1780290670


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_top_n_pruning_is_exact(spark, seed):
    from pyspark.sql import functions as F

    from tidemark.operators.windows import sliding_top_n

    rnd = random.Random(seed)
    # skewed keys: a few busy ones and a long tail, some late rows with a watermark
    rows = []
    for i in range(1500):
        k = rnd.choice(["a", "a", "a", "b", "b", "c"]) if rnd.random() < 0.6 else f"t{rnd.randint(0, 300)}"
        t = rnd.randint(0, 400)
        wm = None if rnd.random() < 0.9 else t + rnd.randint(-5, 20)
        rows.append((k, t, wm))
    df = spark.createDataFrame(rows, "k string, t long, wm long")
    order = [F.col("count").desc(), F.col("k").asc()]
    pruned = sliding_top_n(df, ["k"], "t", 20, 5, 3, order, watermark_col="wm", prune=True)
    plain = sliding_top_n(df, ["k"], "t", 20, 5, 3, order, watermark_col="wm", prune=False)
    assert sorted(map(tuple, pruned.collect())) == sorted(map(tuple, plain.collect()))
