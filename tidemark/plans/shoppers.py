"""What users have in common: items bought together, visits, return rates,
accounts behind one address, and a profile per user over all event tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.graph import linked_groups
from tidemark.operators.ranking import top_n
from tidemark.operators.scan import Agg, running
from tidemark.session import use_utc
from tidemark.sources import tables

DAY = 86_400


def also_bought(spark: SparkSession, base: str, n: int = 10, least: int = 2) -> DataFrame:
    """Up to ``n`` other items per item that at least ``least`` of its buyers bought, the most similar first.

    Items with fewer buyers cannot be in a counting pair and are dropped before
    items are paired within each shopper's purchases.
    """
    bought = tables.user_behavior(spark, base).where("behavior = 'buy'").select("user_id", "item_id").distinct()
    buyers = bought.groupBy("item_id").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= least)
    bought = bought.join(buyers, "item_id")
    other = bought.select("user_id", F.col("item_id").alias("other_item_id"), F.col("buyers").alias("other_buyers"))
    pairs = (
        bought.join(other, "user_id").where("item_id < other_item_id")
        .groupBy("item_id", "other_item_id", "buyers", "other_buyers").agg(F.count("*").alias("shared_buyers"))
        .where(F.col("shared_buyers") >= least)
        .withColumn("score", F.col("shared_buyers") / (F.col("buyers") + F.col("other_buyers") - F.col("shared_buyers")))
    )
    swapped = pairs.select(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id"), "shared_buyers", "score")
    both = pairs.select(swapped.columns).unionByName(swapped)
    ranked = top_n(both, ["item_id"], [F.col("score").desc(), F.col("other_item_id").asc()], n)
    return ranked.select("item_id", "rank", "other_item_id", "shared_buyers", "score")


ALSO_BOUGHT_SQL = """
WITH b AS (
  SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'
), n AS (
  SELECT item_id, count(*) AS n FROM b GROUP BY item_id
), p AS (
  SELECT x.item_id, y.item_id AS other_item_id, count(*) AS shared_buyers
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL HAVING count(*) >= 2
), s AS (
  SELECT p.*, shared_buyers / (n.n + m.n - shared_buyers)::DOUBLE AS score
  FROM p JOIN n ON n.item_id = p.item_id JOIN n m ON m.item_id = p.other_item_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, other_item_id) AS rank FROM s
)
SELECT item_id, rank::INTEGER AS rank, other_item_id, shared_buyers, score FROM r WHERE rank <= 10
"""


def linked_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Users grouped by the addresses that they logged in from, directly or through other users."""
    logins = tables.login_events(spark, base).where("event_type = 'success' AND ip != ''")
    groups = linked_groups(logins, "user_id", "ip")
    sizes = groups.groupBy("group").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group").select("user_id", F.col("group").alias("group_id"), "group_size")


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE l AS (
  SELECT DISTINCT user_id, ip FROM login_events WHERE event_type = 'success' AND ip <> ''
), e AS (
  SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM l x JOIN l y USING (ip)
), reach(a, b) AS (
  SELECT a, b FROM e
  UNION
  SELECT reach.a, e.b FROM reach JOIN e ON reach.b = e.a
)
SELECT a AS user_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a
"""


def entry_items(spark: SparkSession, base: str, gap: int = 1800) -> DataFrame:
    """Per item, the visits that began with it, those that saw no other item and those with a purchase.

    A visit ends after ``gap`` seconds without an action.  Its beginning is
    carried along each user's actions with running maxima, which spread a busy
    user over many tasks.
    """
    actions = tables.user_behavior(spark, base).select("user_id", "item_id", "behavior", "epoch_s", "seq")
    order = ["epoch_s", "seq"]
    actions = running(actions, ["user_id"], order, [Agg("before", "max", F.col("epoch_s"))], inclusive=False)
    begins = F.col("before").isNull() | (F.col("epoch_s") - F.col("before") > gap)
    placed = running(actions, ["user_id"], order, [Agg("visit", "max", F.when(begins, F.col("epoch_s")))])
    visits = placed.groupBy("user_id", "visit").agg(
        F.min_by("item_id", F.struct(*order)).alias("entry"), (F.min("item_id") == F.max("item_id")).alias("single"),
        F.max(F.coalesce(F.col("behavior") == "buy", F.lit(False))).alias("buying"),
    )
    return visits.groupBy(F.col("entry").alias("item_id")).agg(
        F.count("*").alias("visits"), F.count_if("single").alias("single_item"), F.count_if("buying").alias("buying")
    )


ENTRY_ITEMS_SQL = """
WITH a AS (
  SELECT *, epoch_s - lag(epoch_s) OVER w > 1800 AS apart, row_number() OVER w = 1 AS first
  FROM user_behavior WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
), v AS (
  SELECT *, count_if(first OR apart) OVER (PARTITION BY user_id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING) AS visit FROM a
), s AS (
  SELECT arg_min(item_id, (epoch_s, seq)) AS item_id, count(DISTINCT item_id) = 1 AS single, bool_or(coalesce(behavior = 'buy', false)) AS buying
  FROM v GROUP BY user_id, visit
)
SELECT item_id, count(*) AS visits, count_if(single)::BIGINT AS single_item, count_if(buying)::BIGINT AS buying FROM s GROUP BY item_id
"""


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    """For the users first seen on each day, how many were active on every day after, to the last one."""
    use_utc(spark)
    day = F.floor(F.col("epoch_s") / DAY).cast("int").alias("day")
    active = tables.user_behavior(spark, base).select("user_id", day).distinct()
    first = active.groupBy("user_id").agg(F.min("day").alias("cohort"))
    counts = active.join(first, "user_id").groupBy("cohort", "day").agg(F.count("*").alias("active"))
    # from here on there is one row per pair of days
    last = F.max(F.max("day")).over(Window.partitionBy())
    cohorts = counts.groupBy("cohort").agg(F.max(F.when(F.col("day") == F.col("cohort"), F.col("active"))).alias("cohort_size"), last.alias("last"))
    grid = cohorts.withColumn("day", F.explode(F.sequence("cohort", "last")))
    return grid.join(counts, ["cohort", "day"], "left").select(
        F.date_from_unix_date("cohort").alias("cohort_day"), (F.col("day") - F.col("cohort")).alias("day_number"),
        "cohort_size", F.coalesce("active", F.lit(0)).alias("active"),
    )


USER_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, epoch_s // 86400 AS day FROM user_behavior
), c AS (
  SELECT user_id, min(day) AS cohort FROM a GROUP BY user_id
), s AS (
  SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort
), g AS (
  SELECT cohort, cohort_size, unnest(range(cohort, (SELECT max(day) + 1 FROM a))) AS day FROM s
), n AS (
  SELECT cohort, day, count(*) AS active FROM a JOIN c USING (user_id) GROUP BY ALL
)
SELECT (DATE '1970-01-01' + cohort::INTEGER) AS cohort_day, (day - cohort)::INTEGER AS day_number, cohort_size,
       coalesce(active, 0) AS active
FROM g LEFT JOIN n USING (cohort, day)
"""


def user_profile(spark: SparkSession, base: str) -> DataFrame:
    """One row per user of any event table: time span, counts, favourite category and whether the app is installed.

    Every table is cleaned of re-delivered rows and summed up per user on its
    own; only these sums are brought together.
    """
    use_utc(spark)

    def clean(table: DataFrame) -> DataFrame:
        return table.groupBy(*(c for c in table.columns if c != "seq")).agg(F.min("seq").alias("seq"))

    def span(ms):
        return F.min(ms).alias("first_ms"), F.max(ms).alias("last_ms")

    ms = F.col("epoch_s") * 1000
    shop = clean(tables.user_behavior(spark, base))
    views = shop.groupBy("user_id", "category_id").agg(
        *span(ms), F.count_if(F.col("behavior") == "pv").alias("views"), F.count_if(F.col("behavior") == "buy").alias("purchases")
    )
    liked = F.when(F.col("category_id").isNotNull() & (F.col("views") > 0), F.struct("views", -F.col("category_id")))
    app = clean(tables.app_behavior(spark, base))
    switched = F.when(F.col("behavior").isin("INSTALL", "UNINSTALL"), F.struct("epoch_ms", "seq"))
    parts = [
        views.groupBy("user_id").agg(
            F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.sum("views").alias("views"),
            F.sum("purchases").alias("purchases"), (-F.max(liked)["col2"]).cast("int").alias("top_category"),
        ),
        clean(tables.ad_clicks(spark, base)).groupBy("user_id").agg(*span(ms), F.count("*").alias("clicks")),
        clean(tables.login_events(spark, base)).groupBy("user_id").agg(
            *span(ms), F.count_if(F.col("event_type") == "fail").alias("failed_logins")
        ),
        app.groupBy("user_id").agg(*span(F.col("epoch_ms")), F.max_by(F.col("behavior") == "INSTALL", switched).alias("installed")),
    ]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return whole.groupBy("user_id").agg(
        F.timestamp_millis(F.min("first_ms")).alias("first_ts"), F.timestamp_millis(F.max("last_ms")).alias("last_ts"),
        count("views"), count("purchases"), F.max("top_category").alias("top_category"), count("clicks"), count("failed_logins"),
        F.max("installed").alias("installed"),
    )


USER_PROFILE_SQL = """
WITH u AS (
  SELECT user_id, item_id, category_id, behavior, epoch_s FROM user_behavior GROUP BY ALL
), c AS (
  SELECT user_id, province, city, ad_id, epoch_s FROM ad_clicks GROUP BY ALL
), l AS (
  SELECT user_id, ip, event_type, epoch_s FROM login_events GROUP BY ALL
), a AS (
  SELECT user_id, behavior, channel, epoch_ms, min(seq) AS seq FROM app_behavior GROUP BY ALL
), t AS (
  SELECT user_id, epoch_s * 1000 AS ms FROM u UNION ALL SELECT user_id, epoch_s * 1000 FROM c
  UNION ALL SELECT user_id, epoch_s * 1000 FROM l UNION ALL SELECT user_id, epoch_ms FROM a
), top AS (
  SELECT user_id, category_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) AS rank
  FROM u WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY user_id, category_id
), i AS (
  SELECT user_id, arg_max(behavior, (epoch_ms, seq)) = 'INSTALL' AS installed FROM a
  WHERE behavior IN ('INSTALL', 'UNINSTALL') GROUP BY user_id
)
SELECT t.user_id, make_timestamp(min(ms) * 1000) AS first_ts, make_timestamp(max(ms) * 1000) AS last_ts,
       coalesce((SELECT count(*) FROM u WHERE u.user_id = t.user_id AND behavior = 'pv'), 0) AS views,
       coalesce((SELECT count(*) FROM u WHERE u.user_id = t.user_id AND behavior = 'buy'), 0) AS purchases,
       any_value(top.category_id) AS top_category,
       coalesce((SELECT count(*) FROM c WHERE c.user_id = t.user_id), 0) AS clicks,
       coalesce((SELECT count(*) FROM l WHERE l.user_id = t.user_id AND event_type = 'fail'), 0) AS failed_logins,
       any_value(i.installed) AS installed
FROM t LEFT JOIN top ON top.user_id = t.user_id AND top.rank = 1 LEFT JOIN i ON i.user_id = t.user_id GROUP BY t.user_id
"""
