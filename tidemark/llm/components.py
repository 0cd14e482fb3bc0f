"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node connected with it.

    ``links`` has columns ``a`` and ``b``.  Each round a node takes the least
    label among its neighbours, then the label of that label, so long chains
    shrink to half per round.  Only one number per round reaches the driver.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = written(both.distinct(), "links")
    labels = both.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("node"), F.least("a", "near").alias("component")
    )
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        least = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("label")
        )
        jumped = written(
            least.join(labels.select(F.col("node").alias("label"), F.col("component").alias("further")), "label")
            .select("node", "before", F.least("label", "further").alias("component")),
            "labels",
        )
        changed = jumped.where("component != before").limit(1).count()
        labels = jumped.select("node", "component")
        if not changed:
            return labels
