"""Row-wise transforms, routing, layout and merging of inputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def level_labels(vc: Column | str, warn: int = 50, alarm: int = 80) -> Column:
    """Labels of a water level: ['normal'] below ``warn``, ['Warn'] from
    ``warn``, ['alarm'] from ``alarm``; empty when the level is null.
    A level on a threshold takes the higher label."""
    c = F.col(vc) if isinstance(vc, str) else vc
    label = (
        F.when(c >= alarm, F.lit("alarm"))
        .when(c >= warn, F.lit("Warn"))
        .when(c.isNotNull(), F.lit("normal"))
    )
    return F.when(label.isNull(), F.array().cast("array<string>")).otherwise(F.array(label))


def select_label(df: DataFrame, labels_col: str, label: str) -> DataFrame:
    """Rows whose label array contains ``label`` (compared exactly)."""
    return df.where(F.array_contains(F.col(labels_col), F.lit(label)))


def threshold_route(vc: Column | str, threshold: int = 5) -> Column:
    """'alarm' for a level above ``threshold``, else 'main' (null included)."""
    c = F.col(vc) if isinstance(vc, str) else vc
    return F.when(c > threshold, F.lit("alarm")).otherwise(F.lit("main"))


def partition_by_key(df: DataFrame, keys: list[str], num_partitions: int | None = None) -> DataFrame:
    """Hash-partition rows so all rows of a key share one partition."""
    if num_partitions is None:
        return df.repartition(*[F.col(k) for k in keys])
    return df.repartition(num_partitions, *[F.col(k) for k in keys])


def shuffle_rows(df: DataFrame, num_partitions: int) -> DataFrame:
    """Spread rows evenly over partitions, contents unchanged."""
    return df.repartition(num_partitions)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate inputs of the same columns by name; duplicates stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def co_map(
    left: DataFrame,
    right: DataFrame,
    left_fn: Callable[[DataFrame], DataFrame],
    right_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Map two differently shaped inputs, each by its own function, into
    one output; columns one side lacks are null.  Nothing is matched."""
    return left_fn(left).unionByName(right_fn(right), allowMissingColumns=True)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view for SQL; returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
