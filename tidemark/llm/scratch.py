"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import fresh_checkpoint


def written(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage, survives lost executors and gives the planner real
    sizes.  Unlike ``checkpoint()`` it also forgets what the planner has
    derived about the columns, which grows with every turn of a loop.
    Columns named in ``folders`` split the table, so a filter on them reads
    its own part only.
    """
    path = fresh_checkpoint(df.sparkSession, name)
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
