"""User functions over a key's rows in order, against plain loops."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.types import StructType

from tidemark.operators import folds
from tidemark.plans.folds import smooth, steepest_rise


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(2)
    return [(rnd.choice(["a", "b", None]), rnd.randrange(60), s, rnd.choice([None, *map(float, range(9))])) for s in range(500)]


def test_running_fold_depends_on_order(spark, rows):
    schema = "id string, epoch_s long, seq long, vc double"
    got = {r.seq: r.vc for r in folds.running_fold(spark.createDataFrame(rows, schema), "id", ["epoch_s", "seq"], smooth).collect()}
    expected, so_far = {}, {}
    for key, _, seq, vc in sorted(rows, key=lambda r: r[1:3]):
        before = so_far.get(key)
        so_far[key] = vc if before is None else before if vc is None else 0.8 * before + 0.2 * vc
        expected[seq] = so_far[key]
    assert got == expected


def test_windows_get_their_rows_in_order(spark, rows):
    seen = StructType.fromDDL("id string, start long, end long, seqs string")

    def listed(key, start, end, readings):
        yield {"id": key, "start": start, "end": end, "seqs": ",".join(str(r["seq"]) for r in readings)}

    table = spark.createDataFrame(rows, "id string, epoch_s long, seq long, vc double")
    got = {(r.id, r.start): r.seqs for r in folds.apply_to_windows(table, "id", "epoch_s", 3, ["epoch_s", "seq"], listed, seen).collect()}
    expected = {}
    for key, t, seq, _ in sorted(rows, key=lambda r: r[1:3]):
        expected.setdefault((key, t // 3 * 3), []).append(str(seq))
    assert got == {k: ",".join(v) for k, v in expected.items()}


def test_a_function_may_leave_rows_unread_or_return_nothing(spark, rows):
    table = spark.createDataFrame(rows, "id string, epoch_s long, seq long, vc double")
    schema = StructType.fromDDL("n long")
    assert folds.apply_to_windows(table, "id", "epoch_s", 3, ["seq"], lambda *_: [], schema).count() == 0
    assert folds.apply_to_windows(table, "id", "epoch_s", 3, ["seq"], lambda *_: [{"n": 1}], schema).count() == len({(r[0], r[1] // 3) for r in rows})


def test_steepest_rise():
    readings = lambda *levels: iter([{"vc": v} for v in levels])
    assert [r["max_rise"] for r in steepest_rise("a", 0, 3, readings(5, None, 3, 4, 2))] == [1]
    assert [r["max_rise"] for r in steepest_rise("a", 0, 3, readings(5, 3))] == [-2]
    assert list(steepest_rise("a", 0, 3, readings(None, 5))) == []
