"""What shoppers did before they bought: clean deliveries, funnels and ad credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import use_utc
from tidemark.sources import tables

ACTION = ("user_id", "item_id", "category_id", "behavior", "epoch_s")


def delivery_routes(behavior: DataFrame) -> DataFrame:
    """``behavior`` with ``delivery``: 'first' for an action's first delivery, 'copy' for others.

    Written with :func:`tidemark.sinks.tables.write_routes`, the copies get an
    output of their own.
    """
    place = F.row_number().over(Window.partitionBy(*ACTION).orderBy("seq"))
    return behavior.withColumn("delivery", F.when(place == 1, F.lit("first")).otherwise(F.lit("copy")))


def remove_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """The clickstream with every action once, as it was first delivered."""
    return tables.user_behavior(spark, base).groupBy(*ACTION).agg(F.min("seq").alias("seq"))


REMOVE_REDELIVERIES_SQL = """
SELECT user_id, item_id, category_id, behavior, epoch_s, min(seq) AS seq
FROM user_behavior GROUP BY ALL
"""


def purchase_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per item, how many users viewed it, then put it in the cart, then bought it."""
    pair = ["user_id", "item_id"]
    steps = tables.user_behavior(spark, base).select(*pair, "behavior", "epoch_s")

    def first_after(behavior: str, before: DataFrame, column: str, name: str) -> DataFrame:
        """The first ``behavior`` of each pair at or after the step before."""
        at = steps.where(F.col("behavior") == behavior).join(before.select(*pair, column), pair).where(F.col("epoch_s") >= F.col(column))
        return at.groupBy(*pair).agg(F.min("epoch_s").alias(name))

    viewed = steps.where("behavior = 'pv'").groupBy(*pair).agg(F.min("epoch_s").alias("viewed"))
    carted = first_after("cart", viewed, "viewed", "carted")
    bought = first_after("buy", carted, "carted", "bought")
    users = viewed.join(carted, pair, "left").join(bought, pair, "left")
    return users.groupBy("item_id").agg(
        F.count("viewed").alias("viewers"), F.count("carted").alias("carted"), F.count("bought").alias("bought")
    )


PURCHASE_FUNNEL_SQL = """
WITH v AS (
  SELECT user_id, item_id, min(epoch_s) AS t FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
), c AS (
  SELECT v.user_id, v.item_id, min(b.epoch_s) AS t FROM v JOIN user_behavior b
    ON b.user_id = v.user_id AND b.item_id = v.item_id AND b.behavior = 'cart' AND b.epoch_s >= v.t GROUP BY ALL
), p AS (
  SELECT DISTINCT c.user_id, c.item_id FROM c JOIN user_behavior b
    ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.behavior = 'buy' AND b.epoch_s >= c.t
)
SELECT v.item_id, count(*) AS viewers, count(c.user_id) AS carted, count(p.user_id) AS bought
FROM v LEFT JOIN c ON v.user_id = c.user_id AND v.item_id = c.item_id
       LEFT JOIN p ON v.user_id = p.user_id AND v.item_id = p.item_id
GROUP BY v.item_id
"""


def purchase_attribution(spark: SparkSession, base: str, lookback: int = 86_400) -> DataFrame:
    """Every purchase with the last ad its buyer clicked at most ``lookback`` seconds before.

    Time is cut into spans of ``lookback``; clicks also count in the span after
    their own.  A busy user's rows spread over the spans, and nothing is joined.
    """
    use_utc(spark)
    span = F.floor(F.col("epoch_s") / lookback)
    buys = tables.user_behavior(spark, base).where(F.col("behavior") == "buy").select(
        "user_id", "epoch_s", span.alias("span"), "seq", "item_id", F.lit(None).cast("long").alias("ad_id")
    )
    clicks = tables.ad_clicks(spark, base).select("user_id", "epoch_s", "ad_id").distinct().select(
        "user_id", "epoch_s", F.explode(F.array(span, span + 1)).alias("span"),
        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("long").alias("item_id"), "ad_id",
    )
    # of clicks in one second the least ad comes last, and purchases after them all
    order = Window.partitionBy("user_id", "span").orderBy("epoch_s", F.col("seq").isNotNull(), F.desc("ad_id"))
    click = F.when(F.col("seq").isNull(), F.struct("ad_id", "epoch_s"))
    last = F.last(click, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    credited = buys.unionByName(clicks).withColumn("click", last).where(F.col("seq").isNotNull())
    recent = F.when(F.col("click.epoch_s") >= F.col("epoch_s") - lookback, F.col("click"))
    return credited.select(
        "seq", "user_id", "item_id", F.timestamp_seconds("epoch_s").alias("buy_ts"),
        recent["ad_id"].alias("ad_id"), F.timestamp_seconds(recent["epoch_s"]).alias("click_ts"),
    )


PURCHASE_ATTRIBUTION_SQL = """
SELECT b.seq, b.user_id, b.item_id, make_timestamp(b.epoch_s * 1000000) AS buy_ts,
       arg_min(c.ad_id, (-c.epoch_s, c.ad_id)) AS ad_id, make_timestamp(max(c.epoch_s) * 1000000) AS click_ts
FROM user_behavior b LEFT JOIN ad_clicks c
  ON c.user_id = b.user_id AND c.epoch_s BETWEEN b.epoch_s - 86400 AND b.epoch_s
WHERE b.behavior = 'buy' GROUP BY b.seq, b.user_id, b.item_id, b.epoch_s
"""
