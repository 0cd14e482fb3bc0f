"""Joining rows with facts about their group, whatever the groups' sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.names import unused


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int, spread: Column) -> DataFrame:
    """``rows`` left-joined with ``groups`` on the string column ``key``.

    ``groups`` has one row per key with its number of rows in ``size``.
    Fewer than a thousand groups can hold over a thousandth of all ``total``
    rows each; these are broadcast, and their rows are dealt out by ``spread``
    instead of the key, so that no task gets a whole hot group.
    """
    facts = [c for c in groups.columns if c != key]
    place, large_key = unused(rows, "place", "large_key")
    large = groups.where(F.col(size) * 1000 > total).select(
        F.col(key).alias(large_key), F.struct(*facts).alias("large_facts")
    )
    others = groups.select(F.col(key).alias(place), F.struct(*facts).alias("other_facts"))
    joined = (
        rows.join(F.broadcast(large), F.col(key) == F.col(large_key), "left")
        .withColumn(place, F.when(F.col(large_key).isNull(), F.col(key)).otherwise(spread.cast("string")))
        .join(others, place, "left")
    )
    chosen = F.when(F.col(large_key).isNull(), F.col("other_facts")).otherwise(F.col("large_facts"))
    return joined.select(*rows.columns, *(chosen[c].alias(c) for c in facts))
