"""How quality filters interact when they run one after another.

Every filter is a table of the ids that fail it.  Left-semi and left-anti
joins with these tables split the documents by what they fail, one filter
after the other, which gives for each set of filters already applied what is
left, what the next filter removes and what it would have removed too late.
An order of filters is a chain of such sets, so all orders together cost one
pass of joins over ids; no text is read again.

Ids are compared null-safely, so documents without an id are one document to
the joins.  Documents without labels lose none.  A table without documents
gives no rows.  The number of orders is the factorial of the number of filters:
the audit is meant for a handful.
"""

from __future__ import annotations

import itertools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.scratch import written

_SPACE = r"[\x20\x09-\x0D]+"


def failing_ids(docs: DataFrame, conditions: dict[str, Column], doc_id: str = "doc_id") -> dict[str, DataFrame]:
    """One table of failing ids per filter, from one pass over ``docs``.

    A condition that is null counts as passed.
    """
    failed = F.array(*(F.when(condition, F.lit(name)) for name, condition in conditions.items()))
    ids = written(
        docs.select(F.col(doc_id).alias("id"), F.explode(F.array_compact(failed)).alias("filter")), "failing", "filter"
    )
    return {name: ids.where(F.col("filter") == name).select("id") for name in conditions}


def repeated_ids(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of documents whose text a document with a smaller id has too."""
    digests = docs.select(F.col(doc_id).alias("id"), F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"))
    digests = written(digests, "digests")
    first = digests.groupBy("digest").agg(F.min("id").alias("first")).withColumnRenamed("digest", "first_digest")
    ids = digests.select("id").distinct()
    return ids.join(first, F.col("id").eqNullSafe(F.col("first")), "left_anti")


def _split(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``docs`` with ``failed``, a bit for every filter that the document fails."""
    docs = docs.withColumn("failed", F.lit(0))
    for i, ids in enumerate(failing.values()):
        ids = ids.toDF("failing_id")
        same = F.col("id").eqNullSafe(F.col("failing_id"))
        removed = docs.join(ids, same, "left_semi").withColumn("failed", F.col("failed") + F.lit(1 << i))
        docs = written(removed.unionByName(docs.join(ids, same, "left_anti")), "survivors")
    return docs


def _orders(spark: SparkSession, names: list[str]) -> DataFrame:
    """Every step of every order: which filters ran ``before`` and the ``filter`` at the step."""
    rows = []
    for order in itertools.permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            rows.append(("".join(names[j] for j in order), step, before, i))
            before += 1 << i
    return spark.createDataFrame(rows, "filter_order string, step int, before int, filter int")


def audit(
    docs: DataFrame, failing: dict[str, DataFrame], losses: dict[str, Column] | None = None,
    part: str = "source", doc_id: str = "doc_id",
) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    Counts the documents ``kept`` after the step, ``removed`` at it,
    ``redundant`` (fail the filter but were removed earlier) and
    ``unique_fails`` (fail this filter alone); for every entry of ``losses``,
    a condition on ``docs``, how many documents that meet it are removed; and
    ``shapley``, the filter's removals summed over all orders, which tells how
    much of the whole removal is its own.  A null part is the empty string.
    """
    losses = losses or {}
    marks = [F.coalesce(condition.cast("int"), F.lit(0)).alias(f"loss_{i}") for i, condition in enumerate(losses.values())]
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), *marks)
    # documents that fail the same filters fare the same in every order
    cells = _split(rows, failing).groupBy("part", "failed").agg(
        F.count("*").alias("n"), *(F.sum(f"loss_{i}").alias(f"loss_{i}") for i in range(len(losses)))
    )
    cells = written(cells, "cells")
    steps = (
        cells.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << len(failing)) - 1))))
        .withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(len(failing) - 1))))
        .withColumn("bit", F.expr("shiftleft(1, filter)"))
        .where(F.col("before").bitwiseAND(F.col("bit")) == 0)
    )
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0
    total = lambda condition, value="n": F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")
    counts = steps.groupBy("part", "before", "filter").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        *(total(fails & ~gone, f"loss_{i}").alias(name) for i, name in enumerate(losses)),
    )
    whole = counts.join(F.broadcast(_orders(docs.sparkSession, list(failing))), ["before", "filter"])
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return whole.withColumn("shapley", shapley).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley"
    )


def corpus_filters(text: str = "text") -> dict[str, Column]:
    """Conditions under which a text fails: A short, B repetitive, C in capitals, D with markup characters."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, _SPACE), lambda word: word != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(whole, "[^A-Z]+", "")) > 2 * F.length(whole),
        "D": whole.rlike("[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """The audit of five filters over all documents: the four of ``corpus_filters`` and E, repeated texts.

    ``good_lost`` and ``toxic_lost`` count removed documents that are labelled so.
    """
    read = lambda name: spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    docs = read("documents").select("doc_id", "source", "text")
    labels = read("labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    failing = failing_ids(docs, corpus_filters()) | {"E": repeated_ids(docs)}
    labelled = docs.select("doc_id", "source").join(labels, "doc_id", "left")
    return audit(labelled, failing, {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})
