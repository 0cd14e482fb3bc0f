"""Connected groups of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored


def linked_groups(rows: DataFrame, member: str, shared: str) -> DataFrame:
    """``member`` and ``group``, the least member that it is connected with.

    Two members are linked if they occur with the same value of ``shared``.
    Each value links its members to the least of them, not to one another, so
    there are as many links as distinct rows.  In every round a member takes the
    least group among its links, then that group's own group, so the number of
    rounds grows with the logarithm of the longest chain.
    """
    pairs = stored(rows.select(F.col(member).alias("a"), F.col(shared).alias("value")).distinct(), "pairs")
    least = pairs.groupBy("value").agg(F.min("a").alias("b"))
    links = pairs.join(least, "value").select("a", "b").distinct()
    links = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = links.groupBy("a").agg(F.min("b").alias("group"))
    while True:
        known = groups.select(F.col("a").alias("b"), F.col("group").alias("through"))
        nearest = links.join(known, "b").groupBy("a").agg(F.min("through").alias("near"))
        moved = groups.join(nearest, "a").select("a", F.col("group").alias("before"), F.least("group", "near").alias("b"))
        moved = stored(moved.join(known, "b").select("a", "before", F.least("b", "through").alias("group")), "groups")
        groups = moved.select("a", "group")
        if moved.where("before != group").isEmpty():
            return groups.withColumnRenamed("a", member)
