"""Strict parsing of feed records, access-log lines and text tokens."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.functions.text import space_tokens
from tidemark.sources.access_log import parse_access_log
from tidemark.sources.feed import parse_feed

# Records below are made up for the test, including deliberately broken ones.
FEED = [
    ("sensor", b"ws_1,1780290670,80", True),
    ("sensor", b"ws_1,1780290670,80\r", True),  # one trailing CR is removed
    ("sensor", b"ws_1,1780290670,80\r\r", False),  # only one
    ("sensor", b"ws_1,1780290670", False),  # missing field
    ("sensor", b"ws_1,1780290670,80,", False),  # extra (empty) field
    ("sensor", b"ws_1, 1780290670,80", False),  # space makes a number invalid
    ("sensor", b"ws_1,x1780290670,80", False),
    ("sensor", b"ws_1,1780290670,99999999999", False),  # does not fit an int
    ("sensor", b",1780290670,80", False),  # empty text field
    ("sensor", b"ws_1,-5,-3", True),
    ("sensor", b"\xff\xfews_1,1,2", False),  # not UTF-8
    ("orders", b"42,create,,1780290670", True),  # empty tx_id is allowed
    ("orders", b"42,pay,tx9,1780290671", True),
    ("orders", b"42,,tx9,1780290671", False),
    ("receipts", b"tx9,Wallet,1780290680", True),
    ("logins", b"7,10.0.0.1,FAIL,1780290690", True),
    ("other", b"1,2,3", False),
]


def test_parse_feed(spark):
    rows = [(t, 0, i, v) for i, (t, v, _) in enumerate(FEED)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = {r.offset: r for r in parse_feed(df).collect()}
    assert {i: got[i].valid for i in got} == {i: ok for i, (_, _, ok) in enumerate(FEED)}
    assert (got[0].id, got[0].epoch_s, got[0].vc) == ("ws_1", 1780290670, 80)
    assert (got[9].epoch_s, got[9].vc) == (-5, -3)
    assert got[11].tx_id is None and got[11].order_id == 42 and got[11].event_type == "create"
    assert got[12].tx_id == "tx9"
    assert (got[14].tx_id, got[14].pay_channel, got[14].epoch_s) == ("tx9", "Wallet", 1780290680)
    assert (got[15].user_id, got[15].ip, got[15].event_type) == (7, "10.0.0.1", "FAIL")
    assert got[3].id is None and got[3].epoch_s is None


LOG = [
    (1, "10.0.0.1 - - 01/06/2026:00:02:04 +0000 GET /a?b=1", True),
    (2, "10.0.0.1 17 - 01/06/2026:00:02:04 +0000 get /é\r", True),
    (3, "10.0.0.1 - - 31/02/2026:00:02:04 +0000 GET /x", False),  # no such day
    (4, "10.0.0.1 - - 01/06/2026-00:02:04 +0000 GET /x", False),  # broken separator
    (5, "10.0.0.1 - - 01/06/2026:00:02:04 +0000", False),  # truncated
    (6, "", False),
    (7, "10.0.0.1 -  - 01/06/2026:00:02:04 +0000 GET /x", False),  # double space shifts fields
    (8, "10.0.0.1 - - 1/06/2026:00:02:04 +0000 GET /x", False),
]


def test_parse_access_log(spark):
    df = spark.createDataFrame([(s, line) for s, line, _ in LOG], "seq long, line string")
    got = {r.seq: r for r in parse_access_log(df).collect()}
    assert {s: got[s].valid for s in got} == {s: ok for s, _, ok in LOG}
    assert got[1].url == "/a?b=1" and got[1].method == "GET" and got[1].user_id == "-"
    assert got[2].url == "/é" and got[2].method == "get" and got[2].user_id == "17"
    assert int(got[1].ts.timestamp()) == 1780272124
    assert got[3].ip is None


def test_space_tokens(spark):
    # made-up text with tabs, carriage returns and non-ASCII letters
    df = spark.createDataFrame([("  Hello\tworld  hello\r ñame ",)], "line string")
    got = df.select(space_tokens("line").alias("t")).collect()[0].t
    assert got == ["Hello\tworld", "hello\r", "ñame"]
    assert df.select(F.size(space_tokens(F.lit("")))).collect()[0][0] == 0


def test_typed_topic_matches_table_shape(spark, odd_dir):
    import os

    from tidemark.sources.feed import parse_feed, typed_topic

    feed = spark.read.parquet(os.path.join(odd_dir, "raw_feed.parquet"))
    sensors = typed_topic(feed, "sensor")
    assert sensors.columns == ["id", "epoch_s", "vc", "seq", "arrival_ts"]
    assert sensors.count() == parse_feed(feed).where("valid AND topic = 'sensor'").count()
    orders = typed_topic(feed, "orders")
    assert orders.columns == ["order_id", "event_type", "tx_id", "epoch_s", "seq", "arrival_ts"]
