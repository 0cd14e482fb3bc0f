"""Writing results as tables (Parquet folders)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_result(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a batch result as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_routes(df: DataFrame, route_col: str, path: str, mode: str = "overwrite") -> None:
    """Write every route to its own output in one pass over the input:
    ``path/<route_col>=<value>/`` holds that route's rows."""
    df.write.mode(mode).partitionBy(route_col).parquet(path)
