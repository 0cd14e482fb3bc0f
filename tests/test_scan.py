"""The bucketed running scan equals a plain ordered fold."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, running


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["a", "b", None, "hot", "hot", "hot"])
        t = rnd.randint(0, 50)  # many ties on time
        v = rnd.choice([None, rnd.randint(-5, 30)])
        rows.append((key, t, i, v))
    rows += rows[:20]  # exact repeats
    return rows


def _brute(rows, inclusive):
    df = pd.DataFrame(rows, columns=["k", "t", "s", "v"])
    out = {}
    for _, grp in df.groupby(df["k"].fillna("<null>"), sort=False):
        g = grp.sort_values(["t", "s", "v"], na_position="first")
        seen = []
        for r in g.itertuples():
            prior = seen if not inclusive else seen + [r]
            vals = [x.v for x in prior if not pd.isna(x.v)]
            key = (r.k, r.t, r.s, None if pd.isna(r.v) else int(r.v))
            res = (
                len(prior),
                sum(vals) if vals else None,
                min(vals) if vals else None,
                max(vals) if vals else None,
            )
            out.setdefault(key, []).append(res)
            seen.append(r)
    return {k: sorted(v, key=str) for k, v in out.items()}


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("buckets", [1, 5])
def test_running_matches_fold(spark, inclusive, buckets):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t long, s long, v long")
    out = running(
        df,
        ["k"],
        ["t", "s"],
        [
            Agg("c", "count"),
            Agg("sm", "sum", F.col("v")),
            Agg("mn", "min", F.col("v")),
            Agg("mx", "max", F.col("v")),
        ],
        inclusive=inclusive,
        n_buckets=buckets,
    ).collect()
    got = {}
    for r in out:
        got.setdefault((r.k, r.t, r.s, r.v), []).append((r.c, r.sm, r.mn, r.mx))
    got = {k: sorted(v, key=str) for k, v in got.items()}
    assert got == _brute(rows, inclusive)


def test_global_running_last(spark):
    rows = [(t, s, f"x{s}") for s, t in enumerate([5, 3, 9, 9, 1, 7])]
    df = spark.createDataFrame(rows, "t long, s long, v string")
    out = running(df, [], ["t", "s"], [Agg("prev", "last", F.col("v"))], inclusive=False, n_buckets=3)
    got = {r.s: r.prev for r in out.collect()}
    # order by t then s: (1,4) (3,1) (5,0) (7,5) (9,2) (9,3)
    assert got == {4: None, 1: "x4", 0: "x1", 5: "x0", 2: "x5", 3: "x2"}


def test_hot_key_spreads_over_buckets(spark):
    from tidemark.operators.scan import BUCKET, range_buckets

    # a third of the rows share one key; buckets must still split it
    rows = [("hot" if i % 3 == 0 else f"k{i % 50}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t long")
    b = range_buckets(df, "t", 8)
    sizes = {r[0]: r[1] for r in b.where("k = 'hot'").groupBy(BUCKET).count().collect()}
    assert len(sizes) == 8
    assert max(sizes.values()) <= 2 * (1000 / 8)


def test_hot_timestamp_spreads_over_buckets(spark):
    from tidemark.operators.scan import BUCKET, range_buckets

    # a third of the rows share one event time; the arrival order splits them
    rows = [(500 if i % 3 == 0 else i, i, f"k{i % 4}") for i in range(3000)]
    df = spark.createDataFrame(rows, "t long, s long, k string")
    b = range_buckets(df, ["t", "s"], 8)
    sizes = [r[1] for r in b.where("t = 500").groupBy(BUCKET).count().collect()]
    assert len(sizes) >= 6 and max(sizes) <= 300
    # still an order-preserving bucketing
    ordered = sorted(b.select("t", "s", BUCKET).collect(), key=lambda r: (r.t, r.s))
    assert all(a[BUCKET] <= c[BUCKET] for a, c in zip(ordered, ordered[1:]))
    out = running(df, ["k"], ["t", "s"], [Agg("c", "count")], n_buckets=8).collect()
    by_key = {}
    for r in sorted(out, key=lambda r: (r.t, r.s)):
        by_key.setdefault(r.k, []).append(r.c)
    assert all(v == list(range(1, len(v) + 1)) for v in by_key.values())
