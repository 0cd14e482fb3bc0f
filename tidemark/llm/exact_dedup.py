"""Exact duplicates by two passes over a Bloom filter.

Texts are equal when they agree after all ASCII white space is deleted.  The
first pass hashes every text and sets the filter's bits that more than one
row touches.  The second tests every row against the filter: a row with a bit
that no other row touches has a text of its own and passes straight through.
Only the others, possible repeats, are shuffled and grouped by SHA-256.

Of equal texts the row with the most characters stays, then the smallest id.
Null texts count as empty, and null ids lose against others.  Rows that
repeat both id and text are copies too: one of them stays.  Added columns
replace input columns of the same name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm import bloom
from tidemark.llm.groups import attach
from tidemark.llm.names import unused

ADDED = ("keep_id", "group_size", "kept", "text_sha256")
_BITS = 2


def _bare(text: str):
    """``text`` without ASCII white space."""
    bare = F.coalesce(F.col(text), F.lit(""))
    for space in "\t\n\x0b\x0c\r ":
        bare = F.replace(bare, F.lit(space), F.lit(""))
    return bare


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the id that stays, the group's size, whether this row stays and the digest."""
    docs = docs.drop(*(c for c in ADDED if c not in (doc_id, text)))
    hashed, size, copy, block, bits = unused(docs, "text_hash", "text_size", "copy_number", "block", "bits")
    bare = _bare(text)
    total = docs.count()
    blocks = bloom.blocks_for(total)
    touched = docs.select(F.xxhash64(bare).alias("key")).select(
        bloom.block(F.col("key"), blocks).alias("block"),
        F.explode(F.array_distinct(F.array(*bloom.positions(F.col("key"), _BITS)))).alias("position"),
    )
    repeated = bloom.build(
        touched.groupBy("block", "position").agg(F.count("*").alias("n")).where("n > 1")
    ).toDF(block, bits).checkpoint()

    tested = (
        docs.withColumn(hashed, F.xxhash64(bare))
        .withColumn(block, bloom.block(F.col(hashed), blocks))
        .join(F.broadcast(repeated), block, "left")
        .withColumn(bits, bloom.contains(F.col(bits), F.col(hashed), _BITS))
        .drop(block, hashed)
        .withColumn("text_sha256", F.sha2(bare, 256))
    )
    single = tested.where(~F.col(bits)).select(
        *docs.columns, F.col(doc_id).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256",
    )
    possible = tested.where(F.col(bits)).drop(bits).withColumn(size, F.coalesce(F.length(text), F.lit(0)))
    groups = (
        possible.groupBy("text_sha256").agg(
            F.min(F.struct(-F.col(size), F.col(doc_id).isNull(), F.col(doc_id).alias("id"))).alias("best"),
            F.count("*").alias("group_size"),
        )
        .select("text_sha256", F.col("best.id").alias("keep_id"), "group_size")
        .checkpoint()
    )
    same_row = Window.partitionBy("text_sha256", doc_id).orderBy(F.desc(size))
    numbered = possible.withColumn(copy, F.row_number().over(same_row))
    decided = attach(numbered, groups, "text_sha256", "group_size", total, F.hash(doc_id, copy)).select(
        *docs.columns, "keep_id", "group_size",
        (F.col(doc_id).eqNullSafe(F.col("keep_id")) & (F.col(copy) == 1)).alias("kept"), "text_sha256",
    )
    return single.unionByName(decided)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    return mark_copies(docs.select("doc_id", "text")).select("doc_id", *ADDED)


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each text, with its columns as they were."""
    own = unused(docs, *(f"own_{c}" for c in ADDED))
    held = docs.withColumnsRenamed(dict(zip(ADDED, own)))
    return mark_copies(held).where("kept").drop(*ADDED).withColumnsRenamed(dict(zip(own, ADDED)))
