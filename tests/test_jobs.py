"""Jobs whose result is not a fixed table: held-out accuracy, layout and
law checks on the sample tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.plans import folds, orders, sensors, shop, udfs
from tidemark.sinks.tables import write_routes


def test_approx_unique_visitors_within_five_percent(spark, sf_mid):
    approx = {r.window_start: r.uv for r in shop.hourly_unique_visitors_approx(spark, sf_mid).collect()}
    exact = {r.window_start: r.uv for r in shop.hourly_unique_visitors(spark, sf_mid).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_partition_by_key_keeps_rows_and_groups_ids(spark, odd_dir):
    laid = sensors.partition_by_key(spark, odd_dir, 5)
    assert laid.rdd.getNumPartitions() == 5
    placed = laid.withColumn("part", F.spark_partition_id()).select("id", "part").distinct().collect()
    parts_of = {}
    for r in placed:
        parts_of.setdefault(r.id, set()).add(r.part)
    assert all(len(p) == 1 for p in parts_of.values())
    src = spark.read.parquet(os.path.join(odd_dir, "sensor_readings.parquet"))
    assert laid.exceptAll(src.select(*laid.columns)).count() == 0
    assert src.select(*laid.columns).exceptAll(laid).count() == 0


def test_stream_as_table_registers_view(spark, sf_small):
    sensors.stream_as_table(spark, sf_small, name="sensor_view_test")
    n = spark.sql("SELECT count(*) FROM sensor_view_test").collect()[0][0]
    assert n == spark.read.parquet(os.path.join(sf_small, "sensor_readings.parquet")).count()


def test_routes_written_in_one_pass(spark, sf_small, scratch_dir):
    routed = sensors.threshold_route(spark, sf_small)
    out = os.path.join(scratch_dir, "routes")
    write_routes(routed, "route", out)
    main = spark.read.parquet(os.path.join(out, "route=main")).count()
    alarm = spark.read.parquet(os.path.join(out, "route=alarm")).count()
    assert main + alarm == routed.count()


def test_udf_map_renders_lines(spark, odd_dir):
    rows = udfs.udf_map(spark, odd_dir).collect()
    for r in rows[:500]:
        assert r.line == f"{r.id},{r.epoch_s},{'' if r.vc is None else r.vc}"


def test_rich_map_laws(spark, sf_small):
    out = udfs.udf_rich_map(spark, sf_small)
    assert out.where(F.col("task").isNull()).count() == 0
    laws = out.groupBy("task").agg(F.count("*").alias("n"), F.max("task_row").alias("mx"), F.count_distinct("task_row").alias("d"))
    assert laws.where("n != mx OR n != d").count() == 0
    assert out.count() == out.select("seq").distinct().count()


def test_co_process_matches_as_many_as_reconciliation(spark, sf_small):
    matched = folds.co_process(spark, sf_small).where("outcome = 'matched'").count()
    assert matched == orders.reconcile_matched(spark, sf_small).count()


def test_access_log_typed_and_quarantine(spark, odd_dir, scratch_dir):
    from tidemark.sources.access_log import parse_access_log, write_access_log

    lines = spark.read.parquet(os.path.join(odd_dir, "access_log.parquet"))
    out = os.path.join(scratch_dir, "weblog")
    write_access_log(lines, out)
    parsed = parse_access_log(lines)
    assert spark.read.parquet(os.path.join(out, "requests")).count() == parsed.where("valid").count()
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == parsed.where("NOT valid").count()


def test_command_line_runs_a_job(sf_small, scratch_dir, spark):
    from tidemark.__main__ import main

    out = os.path.join(scratch_dir, "cli")
    assert main(["run", "page_views", sf_small, out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_unmatched_sides_written_to_own_outputs(spark, odd_dir, scratch_dir):
    unmatched = orders.reconcile_unmatched(spark, odd_dir)
    out = os.path.join(scratch_dir, "unmatched")
    write_routes(unmatched, "side", out)
    pays = spark.read.parquet(os.path.join(out, "side=pay")).count()
    receipts = spark.read.parquet(os.path.join(out, "side=receipt")).count()
    assert pays == unmatched.where("side = 'pay'").count()
    assert receipts == unmatched.where("side = 'receipt'").count()
