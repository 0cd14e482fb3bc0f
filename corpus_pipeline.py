"""From raw documents to a training mixture.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that is
written as Parquet and read back as the next stage's documents: toxic
documents go, then exact copies, near copies and documents that leak benchmark
items; what is left gets a sampling rate towards the target mixture.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontaminate, exact_dedup, mixing, near_dedup, toxicity
from tidemark.llm.scratch import written


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def remove_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    labels = _table(spark, base, "labels")
    return toxicity.drop_toxic(docs, labels.where(~toxicity.held_out()))


def remove_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return near_dedup.drop_near_copies(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return decontaminate.drop_leaks(docs, _table(spark, base, "benchmark"))


def set_rates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return mixing.mix(docs, _table(spark, base, "labels"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_leaks),
    ("mixing", set_rates),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table under ``base``."""
    docs = _table(spark, base, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base), name)
    return docs
