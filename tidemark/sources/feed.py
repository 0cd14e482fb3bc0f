"""The message feed: records of several topics, each a UTF-8 CSV line.

A record is valid when its bytes are UTF-8 and, after removing one
trailing carriage return, split at every ',' into exactly its topic's
fields (empty pieces count).  Integer fields must be an optional '-' and
ASCII digits that fit the type; text fields are kept verbatim.  An empty
order ``tx_id`` means "no transaction yet" and becomes null; any other
empty field makes the record invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import strict_int, strict_long, strip_one_cr, utf8_or_null

# Field layout of each topic's comma-separated value, in order, with the
# field's type: text, bigint or int.
TOPIC_FIELDS: dict[str, list[tuple[str, str]]] = {
    "sensor": [("id", "text"), ("epoch_s", "bigint"), ("vc", "int")],
    "orders": [("order_id", "bigint"), ("event_type", "text"), ("tx_id", "text"), ("epoch_s", "bigint")],
    "receipts": [("tx_id", "text"), ("pay_channel", "text"), ("epoch_s", "bigint")],
    "logins": [("user_id", "bigint"), ("ip", "text"), ("event_type", "text"), ("epoch_s", "bigint")],
}

# Fields that may be empty, per topic; an empty value becomes null.
NULLABLE_EMPTY = {("orders", "tx_id")}

PARSED_COLUMNS: list[tuple[str, str]] = [
    ("id", "string"),
    ("user_id", "bigint"),
    ("order_id", "bigint"),
    ("tx_id", "string"),
    ("event_type", "string"),
    ("pay_channel", "string"),
    ("ip", "string"),
    ("epoch_s", "bigint"),
    ("vc", "int"),
]


def _field(piece: Column, kind: str) -> Column:
    if kind == "bigint":
        return strict_long(piece)
    if kind == "int":
        return strict_int(piece)
    return piece


def parse_feed(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record: topic, partition, offset, valid, then every
    parsed field (null where the topic lacks it or the record is invalid),
    then any ``keep`` columns of the raw record.  Pure column expressions,
    so parsing fuses into the scan's stage."""
    text = strip_one_cr(utf8_or_null(F.col("value")))
    parts = F.split(text, ",", -1)
    topic = F.col("topic")
    valid_by_topic: dict[str, Column] = {}
    values: dict[str, list[tuple[Column, Column]]] = {name: [] for name, _ in PARSED_COLUMNS}
    for t, fields in TOPIC_FIELDS.items():
        checks = [F.size(parts) == F.lit(len(fields))]
        for i, (name, kind) in enumerate(fields):
            piece = F.get(parts, i)
            parsed = _field(piece, kind)
            if (t, name) in NULLABLE_EMPTY:
                parsed = F.when(piece != F.lit(""), piece)
            elif kind == "text":
                checks.append(piece != F.lit(""))
            else:
                checks.append(parsed.isNotNull())
            values[name].append((F.lit(t), parsed))
        ok = topic == F.lit(t)
        for c in checks:
            ok = ok & c
        valid_by_topic[t] = ok
    valid = F.lit(False)
    for ok in valid_by_topic.values():
        valid = valid | F.coalesce(ok, F.lit(False))
    valid = text.isNotNull() & valid
    out = [F.col("topic"), F.col("partition"), F.col("offset"), valid.alias("valid")]
    for name, typ in PARSED_COLUMNS:
        expr = None
        for t_lit, parsed in values[name]:
            branch = F.when(valid & (topic == t_lit), parsed)
            expr = branch if expr is None else F.coalesce(expr, branch)
        out.append(expr.cast(typ).alias(name) if expr is not None else F.lit(None).cast(typ).alias(name))
    return raw.select(*out, *[F.col(c) for c in keep or []])


def topic_records(raw: DataFrame, topic: str) -> DataFrame:
    """Records of one topic as text with their positions; the value is
    null when its bytes are not valid UTF-8."""
    return raw.where(F.col("topic") == F.lit(topic)).select(
        "partition", "offset", "timestamp", utf8_or_null("value").alias("value")
    )


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    group_id: str,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one topic as a stream, under a consumer group id.

    Returns the same shape as a feed table (topic, partition, offset,
    timestamp, value) so the feed jobs run unchanged on a live topic.
    Progress is kept in the query's checkpoint; credentials and other
    client settings come in ``options`` (``kafka.``-prefixed).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("kafka.group.id", group_id)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select("topic", "partition", "offset", "timestamp", "value")


def typed_topic(feed: DataFrame, topic: str) -> DataFrame:
    """Valid records of one topic in the shape of its typed table, batch or
    stream, so the table jobs and streams run on a live topic.

    ``seq`` is the record's offset (arrival order within its partition) and
    ``arrival_ts`` the broker timestamp.
    """
    fields = [name for name, _ in TOPIC_FIELDS[topic]]
    records = feed.where(F.col("topic") == F.lit(topic))
    parsed = parse_feed(records, keep=["timestamp"])
    return parsed.where("valid").select(*fields, F.col("offset").alias("seq"), F.col("timestamp").alias("arrival_ts"))
