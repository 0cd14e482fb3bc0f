"""Reading the business's raw tables.

Each table is one Parquet dataset under a base folder.  Readers return the
columns as stored; jobs select what they need so Catalyst prunes the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "user_behavior",
    "access_log",
    "ad_clicks",
    "login_events",
    "order_events",
    "receipts",
    "sensor_readings",
    "app_behavior",
    "word_lines",
    "raw_feed",
    "word_files",
)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table from ``base``."""
    return spark.read.parquet(table_path(base, name))


def user_behavior(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_behavior")


def access_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "access_log")


def ad_clicks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_clicks")


def login_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "login_events")


def order_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_events")


def receipts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "receipts")


def sensor_readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def app_behavior(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_behavior")


def word_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "word_lines")


def raw_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_feed")
