"""User-function runtimes: aggregates and rich maps."""

from __future__ import annotations

import os
import random
import sys

from pyspark import cloudpickle
from pyspark.sql import types as T

from tidemark.operators.udfs import (
    RichMap,
    aggregate,
    rich_map,
)
from tidemark.plans.udfs import CountAndMean, TaskRowNumbers

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_aggregate_does_not_depend_on_partitioning(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.choice([None, rnd.randint(0, 100)])) for _ in range(500)]
    rows.append(("d", None))
    df = spark.createDataFrame(rows, "id string, vc int")
    results = []
    for parts in (1, 3, 11):
        out = aggregate(df.repartition(parts), ["id"], CountAndMean(), "id string", "count long, avg_vc double")
        results.append(sorted((r.id, r["count"], None if r.avg_vc is None else round(r.avg_vc, 9)) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    expect = {}
    for k, v in rows:
        expect.setdefault(k, []).append(v)
    for k, n, avg in results[0]:
        vals = [v for v in expect[k] if v is not None]
        assert n == len(expect[k])
        assert avg == (round(sum(vals) / len(vals), 9) if vals else None)


def test_rich_map_numbers_rows_per_task(spark):
    df = spark.createDataFrame([(i, f"s{i % 3}", i, i) for i in range(100)], "seq long, id string, epoch_s long, vc int")
    out = rich_map(df.repartition(4), TaskRowNumbers, "seq long, id string, epoch_s long, vc int, task string, task_row long").collect()
    assert sorted(r.seq for r in out) == list(range(100))
    by_task = {}
    for r in out:
        by_task.setdefault(r.task, []).append(r.task_row)
    for nums in by_task.values():
        assert sorted(nums) == list(range(1, len(nums) + 1))


class FailingMap(RichMap):
    """Writes a marker on tear-down and fails on its first batch."""

    folder = ""

    def map(self, pdf):
        raise ValueError("made-up failure for the test")

    def close(self):
        import os
        import uuid

        open(os.path.join(self.folder, uuid.uuid4().hex), "w").close()


def test_rich_map_tears_down_on_failure(spark, scratch_dir):
    import pytest

    FailingMap.folder = scratch_dir
    df = spark.range(10).selectExpr("id AS seq")
    with pytest.raises(Exception):
        rich_map(df.repartition(2), FailingMap, "seq long").collect()
    assert len(os.listdir(scratch_dir)) >= 1
