"""Sinks: the rows each store receives, and the writers against stand-in
clients (a key-value hash and a search index) and an embedded database."""

from __future__ import annotations

import json
import os
import sys

import pytest
from pyspark import cloudpickle

from tidemark.sinks.jdbc import sensor_rows, write_jdbc
from tidemark.sinks.redis_hash import latest_levels, write_hash
from tidemark.sinks.search_index import bulk_body, check_reply, search_documents, write_documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

READINGS = [
    ("s1", 100, 1, 10),
    ("s1", 100, 2, 12),  # same second, later arrival wins
    ("s1", 90, 3, 99),  # older event time, ignored by the upsert
    ("s2", 50, 4, None),  # a null level writes nothing
    ("s3", 70, 5, None),
    ("s3", 60, 6, 7),
]
SCHEMA = "id string, epoch_s long, seq long, vc int"


class FileHashClient:
    """Stands in for a key-value client; appends every HSET to a file."""

    def __init__(self, path):
        self.path = path

    def pipeline(self):
        return self

    def hset(self, h, f, v):
        with open(self.path, "a") as out:
            out.write(json.dumps([h, f, v]) + "\n")

    def execute(self):
        pass

    def close(self):
        pass


def test_redis_hash_upserts(spark, scratch_dir):
    df = spark.createDataFrame(READINGS, SCHEMA)
    fields = latest_levels(df, "sensor")
    assert sorted(tuple(r) for r in fields.collect()) == [("sensor", "s1", "12"), ("sensor", "s3", "7")]
    log = os.path.join(scratch_dir, "hset.log")
    write_hash(fields, lambda: FileHashClient(log))
    write_hash(fields, lambda: FileHashClient(log))  # a replay leaves the same hash
    final = {}
    for line in open(log):
        h, f, v = json.loads(line)
        final[(h, f)] = v
    assert final == {("sensor", "s1"): "12", ("sensor", "s3"): "7"}


def test_search_documents_and_bulk(spark, scratch_dir):
    df = spark.createDataFrame(READINGS, SCHEMA)
    docs = {r.doc_id: r.document for r in search_documents(df, "sensor").collect()}
    assert docs["1"] == '{"id":"s1","epoch_s":100,"vc":10}'
    assert docs["4"] == '{"id":"s2","epoch_s":50,"vc":null}'
    body = bulk_body([{"index": "sensor", "doc_id": "1", "document": docs["1"]}])
    assert body == '{"index":{"_index":"sensor","_id":"1"}}\n{"id":"s1","epoch_s":100,"vc":10}\n'
    out = os.path.join(scratch_dir, "bulk")
    os.makedirs(out)

    def sender_factory():
        def send(payload):
            with open(os.path.join(out, f"{os.getpid()}-{id(payload)}.ndjson"), "a") as f:
                f.write(payload)

        return send

    write_documents(search_documents(df, "sensor"), sender_factory, batch_size=2)
    lines = [ln for name in os.listdir(out) for ln in open(os.path.join(out, name)).read().splitlines()]
    assert len(lines) == 2 * len(READINGS)


def test_jdbc_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(READINGS, SCHEMA)
    url = f"jdbc:derby:{os.path.join(scratch_dir, 'db')};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = sensor_rows(df)
    write_jdbc(rows, url, "sensor", props)
    write_jdbc(rows, url, "sensor", props)  # re-delivered rows are inserted again
    back = spark.read.jdbc(url, "sensor", properties=props)
    got = sorted((r.ID, r.TS, r.VC) if hasattr(r, "ID") else (r.id, r.ts, r.vc) for r in back.collect())
    expect = sorted([(i, t, v) for i, t, _, v in READINGS] * 2, key=str)
    assert sorted(got, key=str) == expect


def test_rejected_documents_raise():
    check_reply(None)
    check_reply(b'{"errors":false,"items":[{"index":{"_id":"1","status":201}}]}')
    with pytest.raises(RuntimeError, match="rejected 1 documents"):
        check_reply('{"errors":true,"items":[{"index":{"status":201}},{"index":{"status":400,"error":{"type":"mapping"}}}]}')
