"""Running (prefix) aggregates that scale with the data.

A running aggregate "per key, in order" is usually written as a window
``partitionBy(keys).orderBy(order)``.  That puts a whole key in one task,
and with no key the whole table in one task.  A key holding a third of
all rows, or a global running count, would then not fit.

``running`` instead cuts the order into ranges (buckets) with boundaries
taken from approximate quantiles of the leading order column, so every
(key, bucket) holds at most about ``rows / n_buckets`` rows:

1. aggregate each (key, bucket) to one partial row;
2. take the exclusive prefix of those partials over the buckets of a key,
   a small table with at most ``n_buckets`` rows per key;
3. finish inside each (key, bucket) with an ordinary window and combine
   it with the carried prefix.

Only associative aggregates are offered: count, sum, min, max and last.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.session import shuffle_partitions

BUCKET = "_rb"
_KINDS = ("count", "sum", "min", "max", "last")


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output column name, kind and input column.

    ``count`` counts rows (``expr`` unused); ``sum``, ``min`` and ``max``
    skip nulls and stay null until a non-null value is seen; ``last`` is
    the value of the latest row in the order, null or not.
    """

    name: str
    kind: str
    expr: Column | None = None


def range_buckets(df: DataFrame, order: str | list[str], n_buckets: int | None = None) -> DataFrame:
    """Add ``BUCKET``, a double that never decreases along ``order``.

    Boundaries are approximate quantiles of the leading order column, so
    buckets hold similar row counts whatever the distribution.  A value
    that the quantiles hit more than once holds at least a bucket's worth
    of rows on its own: it gets a range of its own, split again into equal
    ranges of the second order column, so even one timestamp shared by a
    third of all rows spreads over many buckets.  Nulls sort first.
    """
    cols = [order] if isinstance(order, str) else list(order)
    n = n_buckets or shuffle_partitions(df.sparkSession)
    key = F.coalesce(F.col(cols[0]).cast("double"), F.lit(float("-inf")))
    if n <= 1:
        return df.withColumn(BUCKET, F.lit(0.0))
    probe = df.select(key.alias("_o"))
    qs = [q for q in probe.approxQuantile("_o", [i / n for i in range(1, n)], 1.0 / (4 * n)) if q is not None and math.isfinite(q)]
    hits = Counter(qs)
    heavy = sorted(v for v, k in hits.items() if k > 1) if len(cols) > 1 else []
    inner = set(qs) | {math.nextafter(h, math.inf) for h in heavy}
    splits = [float("-inf")] + (sorted(inner) or [0.0]) + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_o", outputCol="_b0", handleInvalid="keep")
    out = bucketizer.transform(df.withColumn("_o", key))
    if not heavy:
        return out.withColumnRenamed("_b0", BUCKET).drop("_o")
    second = F.col(cols[1]).cast("double")
    ranges = (
        df.select(key.alias("_o"), second.alias("_o1"))
        .where(F.col("_o").isin(heavy))
        .groupBy("_o")
        .agg(F.min("_o1").alias("lo"), F.max("_o1").alias("hi"))
        .collect()
    )
    table = F.create_map(
        *[x for r in ranges for x in (F.lit(r["_o"]), F.struct(F.lit(r["lo"]).alias("lo"), F.lit(r["hi"]).alias("hi")))]
    )
    span = F.element_at(table, F.col("_o"))
    width = span["hi"] - span["lo"] + F.lit(1.0)
    sub = F.when(span.isNull() | second.isNull(), F.lit(0.0)).otherwise(
        F.least(F.lit(float(n - 1)), F.floor((second - span["lo"]) / width * F.lit(n)).cast("double"))
    )
    return out.withColumn(BUCKET, F.col("_b0") * F.lit(float(n)) + sub).drop("_o", "_b0")


def _surrogates(df: DataFrame, keys: list[str]) -> tuple[dict[str, Column], list[str]]:
    """Non-null stand-ins for possibly-null keys: a null flag plus the value
    with nulls replaced by the type's zero, so joins stay plain equi-joins
    and the later window reuses the join's partitioning."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols: dict[str, Column] = {}
    names: list[str] = []
    for i, k in enumerate(keys):
        zero = F.lit("") if isinstance(types[k], StringType) else F.lit(0)
        cols[f"_kn{i}"] = F.col(k).isNull()
        cols[f"_kv{i}"] = F.coalesce(F.col(k), zero.cast(types[k]))
        names += [f"_kn{i}", f"_kv{i}"]
    return cols, names


def _aggregate(kind: str, v: str, order: list[str]) -> Column:
    """The aggregate of one kind over a set of rows: used for the partial
    per (key, bucket) and, over a window frame, inside each bucket."""
    if kind == "count":
        return F.count(F.lit(1))
    if kind == "sum":
        return F.sum(v)
    if kind == "min":
        return F.min(v)
    if kind == "max":
        return F.max(v)
    return F.max(F.struct(*[F.col(o) for o in order], F.col(v).alias("v")))


def _prefix(kind: str, p: str) -> Column:
    if kind in ("count", "sum"):
        return F.sum(p)
    if kind == "min":
        return F.min(p)
    return F.max(p)


def _combine(kind: str, carried: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return F.when(carried.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    if kind == "min":
        return F.least(carried, local)
    if kind == "max":
        return F.greatest(carried, local)
    return F.coalesce(local, carried).getField("v")


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: list[Agg],
    *,
    inclusive: bool = True,
    n_buckets: int | None = None,
) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order`` (ascending).

    ``inclusive`` counts the row itself; otherwise only rows before it.
    Keys may be null; a null key forms its own group.  Rows tied on every
    order column are taken in an arbitrary but fixed order.
    """
    for a in aggs:
        if a.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {a.kind!r}")
    cols = list(df.columns)
    sur, sur_names = _surrogates(df, keys)
    vals = {f"_v{i}": (a.expr if a.expr is not None else F.lit(1)) for i, a in enumerate(aggs)}
    base = range_buckets(df.withColumns({**sur, **vals}), order, n_buckets)

    group = sur_names + [BUCKET]
    parts = base.groupBy(*group).agg(
        *[_aggregate(a.kind, f"_v{i}", order).alias(f"_q{i}") for i, a in enumerate(aggs)]
    )
    over_buckets = (
        Window.partitionBy(*sur_names)
        .orderBy(BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = parts.select(
        *[F.col(c).alias(f"_c{c}") for c in group],
        *[_prefix(a.kind, f"_q{i}").over(over_buckets).alias(f"_p{i}") for i, a in enumerate(aggs)],
    )
    cond = [F.col(c) == F.col(f"_c{c}") for c in group]
    joined = base.join(carried, on=cond, how="left")

    frame_end = Window.currentRow if inclusive else -1
    within = (
        Window.partitionBy(*group)
        .orderBy(*[F.col(o) for o in order])
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    out = joined.select(
        *cols,
        *[
            _combine(a.kind, F.col(f"_p{i}"), _aggregate(a.kind, f"_v{i}", order).over(within)).alias(a.name)
            for i, a in enumerate(aggs)
        ],
    )
    return out


def running_count(
    df: DataFrame, keys: list[str], order: list[str], name: str = "count", **kw
) -> DataFrame:
    """1-based position of each row within its key, in ``order``."""
    return running(df, keys, order, [Agg(name, "count")], **kw)
