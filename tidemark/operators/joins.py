"""Matching two inputs on a shared id.

Payments and receipts share a transaction id.  A re-delivered row is a
separate occurrence, so rows are numbered per id in event order and the
k-th row of one side pairs with the k-th row of the other: an equi-join on
(id, occurrence), which Spark shuffles on both columns.  The numbering
uses the bucketed running count, so one id with very many rows still
spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import running_count


def number_occurrences(df: DataFrame, key: str, order: list[str], name: str = "occurrence") -> DataFrame:
    """Number the rows of each ``key`` 1, 2, ... in ``order``."""
    return running_count(df, [key], order, name=name).withColumn(name, F.col(name).cast("int"))
