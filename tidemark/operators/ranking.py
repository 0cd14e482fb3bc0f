"""Top-N per group.

``row_number`` over a window partitioned by the group with ``rank <= n``
lets Spark plan a partial ``WindowGroupLimit`` before the exchange, so each
task ships at most ``n`` rows per group instead of every candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``; adds the rank.

    ``order`` must be total within a group (end it with the row's key), so
    ties never make the result depend on the plan.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)

