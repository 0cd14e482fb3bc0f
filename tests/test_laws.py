"""Laws that tie jobs to each other, checked on the odd tables (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.plans import ads, lateness, marketing, orders, sensors, shop, text


def _one(df):
    return df.collect()[0][0]


def test_window_counts_sum_to_twelve_page_views(spark, odd_dir):
    tagged = shop.window_tagged_count(spark, odd_dir)
    assert _one(tagged.agg(F.sum("count"))) == 12 * _one(shop.page_views(spark, odd_dir))
    top = shop.rank_items(tagged)
    assert sorted(map(tuple, top.collect())) == sorted(map(tuple, shop.hot_items(spark, odd_dir).collect()))


def test_hourly_laws(spark, odd_dir):
    pv = _one(shop.page_views(spark, odd_dir))
    assert _one(shop.hourly_page_views(spark, odd_dir).agg(F.sum("pv"))) == pv
    uv = _one(shop.unique_visitors(spark, odd_dir))
    hourly = shop.hourly_unique_visitors(spark, odd_dir)
    assert _one(hourly.agg(F.max("uv"))) <= uv <= pv
    running = shop.running_distinct(spark, odd_dir)
    assert _one(running.agg(F.max("uv"))) == uv
    assert _one(shop.page_views_running(spark, odd_dir).agg(F.max("pv"))) == pv


def test_lateness_outputs_cover_the_table(spark, odd_dir):
    n = spark.read.parquet(os.path.join(odd_dir, "sensor_readings.parquet")).count()
    fired = lateness.allowed_lateness(spark, odd_dir)
    # readings counted: on-time counts of firing 0 plus one per late firing
    counted = _one(fired.where("firing = 0").agg(F.sum("count"))) + fired.where("firing > 0").count()
    assert counted + lateness.late_side_output(spark, odd_dir).count() == n
    bounded = lateness.watermark_bounded(spark, odd_dir).alias("b")
    ascending = lateness.watermark_ascending(spark, odd_dir).alias("a")
    tumbling = sensors.tumbling_event(spark, odd_dir).alias("t")
    joined = tumbling.join(bounded, ["id", "window_start"], "left").join(ascending, ["id", "window_start"], "left")
    bad = joined.where(
        (F.coalesce(F.col("a.count"), F.lit(0)) > F.coalesce(F.col("b.count"), F.lit(0)))
        | (F.coalesce(F.col("b.count"), F.lit(0)) > F.col("t.count"))
    )
    assert bad.count() == 0


def test_reconciliation_accounts_for_every_row(spark, odd_dir):
    matched = orders.reconcile_matched(spark, odd_dir)
    unmatched = orders.reconcile_unmatched(spark, odd_dir)
    pays = spark.read.parquet(os.path.join(odd_dir, "order_events.parquet")).where(
        "event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''"
    )
    recs = spark.read.parquet(os.path.join(odd_dir, "receipts.parquet")).where("tx_id IS NOT NULL AND tx_id <> ''")
    m = matched.count()
    assert m + unmatched.where("side = 'pay'").count() == pays.count()
    assert m + unmatched.where("side = 'receipt'").count() == recs.count()
    sides = unmatched.groupBy("tx_id").agg(F.count_distinct("side").alias("s"))
    assert sides.where("s > 1").count() == 0


def test_count_laws(spark, odd_dir):
    n_clicks = spark.read.parquet(os.path.join(odd_dir, "ad_clicks.parquet")).count()
    assert _one(ads.ad_clicks_by_province(spark, odd_dir).agg(F.sum("count"))) == n_clicks
    n_app = spark.read.parquet(os.path.join(odd_dir, "app_behavior.parquet")).count()
    assert _one(marketing.behavior_totals(spark, odd_dir).agg(F.sum("count"))) == n_app
    assert _one(marketing.behavior_by_channel(spark, odd_dir).agg(F.sum("count"))) == n_app
    blacklist = ads.click_blacklist(spark, odd_dir)
    per_key = blacklist.groupBy("user_id", "ad_id", F.floor(F.col("epoch_s") / 86400)).agg(
        F.sum(F.when(F.col("route") == "alarm", 1).otherwise(0)).alias("alarms"), F.count("*").alias("n")
    )
    assert per_key.where("alarms > 1 OR (alarms = 1) != (n > 100)").count() == 0
    passed = blacklist.where("route = 'pass'").count()
    assert _one(ads.clean_click_counts(spark, odd_dir).agg(F.sum("count"))) == 12 * passed


def test_word_laws(spark, odd_dir):
    counts = text.word_count(spark, odd_dir)
    running = text.word_count_stream(spark, odd_dir)
    assert _one(counts.agg(F.sum("count"))) == running.count()
    last = running.groupBy("word").agg(F.max("count").alias("count"))
    assert last.exceptAll(counts).count() == 0 and counts.exceptAll(last).count() == 0
