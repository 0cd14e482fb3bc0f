"""Time and count windows.

Time is a long column in a fixed unit (seconds for event time, microseconds
for arrival time) and window sizes are given in the same unit.  Windows are
half-open ``[start, start + size)`` with starts at multiples of ``slide``
since the epoch, as in Spark's ``window``.

Sliding windows are pane based: rows are first aggregated per pane of
``gcd(size, slide)``, a partial aggregate that runs before any shuffle, and
only the aggregated panes are expanded to the windows that contain them.
A row-level expansion would copy every row ``size / slide`` times (120
times for ten minutes by five seconds) before aggregating.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, running, running_count
from tidemark.session import shuffle_partitions, stored

PANE = "_pane"
LOW = "_low"


def _to_ts(col: Column, unit: str) -> Column:
    if unit == "s":
        return F.timestamp_seconds(col)
    if unit == "us":
        return F.timestamp_micros(col)
    raise ValueError(f"unknown time unit {unit!r}")


def window_starts(pane: Column, low: Column, size: int, slide: int) -> Column:
    """Starts of the windows holding a pane and ending after ``low``.

    A window starting at ``s`` contains the pane when ``s <= pane`` and
    ends after ``low`` when ``s + size > low``; ``s`` runs over multiples
    of ``slide``.
    """
    last = F.floor(pane / F.lit(slide)).cast("long") * F.lit(slide)
    first = (F.floor((low - F.lit(size)) / F.lit(slide)).cast("long") + F.lit(1)) * F.lit(slide)
    return F.when(first <= last, F.sequence(first, last, F.lit(slide).cast("long"))).otherwise(
        F.array().cast("array<bigint>")
    )


def pane_counts(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size: int,
    slide: int,
    *,
    watermark_col: str | None = None,
    count_name: str = "count",
) -> DataFrame:
    """Rows per key and pane, with the lowest window end each row may use.

    With ``watermark_col`` (same unit as time, null when unknown) a row only
    counts in windows whose end is greater than its watermark.
    """
    g = math.gcd(size, slide)
    t = F.col(time_col)
    pane = F.floor(t / F.lit(g)).cast("long") * F.lit(g)
    low = pane + F.lit(g - 1)
    if watermark_col is not None:
        low = F.greatest(low, F.floor(F.col(watermark_col)).cast("long"))
    return (
        df.select(*[F.col(k) for k in keys], pane.alias(PANE), low.alias(LOW))
        .groupBy(*keys, PANE, LOW)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def expand_panes(
    panes: DataFrame,
    keys: list[str],
    size: int,
    slide: int,
    *,
    unit: str = "s",
    count_col: str = "_n",
    count_name: str = "count",
) -> DataFrame:
    """Sum pane counts (from ``pane_counts``) into every window holding the
    pane: keys, window_start, window_end and the count.

    The pane table is small next to what it fans out to, so adaptive
    execution would coalesce it into very few partitions and run the
    fan-out in one task.  Panes are first spread over the shuffle width by
    key and coarse time block: a key's nearby panes meet in one task, so the
    partial aggregate after the fan-out already sums most windows, and a
    busy key is still split by time.
    """
    if size // slide > 4:
        coarse = F.floor(F.col(PANE) / F.lit(size * 8))
        panes = panes.repartition(shuffle_partitions(panes.sparkSession), *[F.col(k) for k in keys], coarse)
    starts = window_starts(F.col(PANE), F.col(LOW), size, slide)
    expanded = panes.select(*keys, F.explode(starts).alias("_start"), count_col)
    return expanded.groupBy(*keys, "_start").agg(F.sum(count_col).alias(count_name)).select(
        *keys,
        _to_ts(F.col("_start"), unit).alias("window_start"),
        _to_ts(F.col("_start") + F.lit(size), unit).alias("window_end"),
        F.col(count_name),
    )


def sliding_counts(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size: int,
    slide: int,
    *,
    unit: str = "s",
    watermark_col: str | None = None,
    count_name: str = "count",
) -> DataFrame:
    """Row counts per key and sliding (or tumbling, slide == size) window.

    Returns ``keys``, ``window_start``, ``window_end`` and the count; empty
    windows give no row.
    """
    panes = pane_counts(
        df, keys, time_col, size, slide, watermark_col=watermark_col, count_name="_n"
    )
    return expand_panes(panes, keys, size, slide, unit=unit, count_name=count_name)


def tumbling(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size: int,
    aggs: list[Column],
    *,
    unit: str = "s",
) -> DataFrame:
    """Aggregates per key and tumbling window of ``size``."""
    start = F.floor(F.col(time_col) / F.lit(size)).cast("long") * F.lit(size)
    return (
        df.withColumn("_start", start)
        .groupBy(*keys, "_start")
        .agg(*aggs)
        .withColumn("window_end", _to_ts(F.col("_start") + F.lit(size), unit))
        .withColumn("window_start", _to_ts(F.col("_start"), unit))
        .drop("_start")
    )


def chunk_with_halo(
    df: DataFrame, time_col: str, chunk: int, halo: int
) -> DataFrame:
    """Assign each row to its time chunk, and copy it into later chunks it
    lies within ``halo`` of.

    Adds ``_chunk`` and ``_halo`` (true on the copies).  A question about
    the rows at most ``halo`` before a row can then be answered inside the
    row's own chunk, so one busy key is split over many tasks.
    """
    t = F.col(time_col)
    own = F.floor(t / F.lit(chunk)).cast("long")
    reach = F.floor((t + F.lit(halo)) / F.lit(chunk)).cast("long")
    return df.withColumn("_own", own).withColumn(
        "_chunk", F.explode(F.sequence(own, F.greatest(own, reach)))
    ).withColumn("_halo", F.col("_chunk") != F.col("_own")).drop("_own")


def sessions(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    gap: int,
    *,
    unit: str = "s",
    chunk: int | None = None,
) -> DataFrame:
    """Gap sessions per key: a row more than ``gap`` after the previous one
    of its key starts a new session; rows exactly ``gap`` apart, or at equal
    times, share one.

    Returns ``keys``, ``session_start`` (first time), ``session_end`` (last
    time plus gap) and ``count``.  Works on the distinct times of each key,
    so repeated rows and equal times cost nothing extra; the previous time
    is found inside time chunks with a halo of one gap, and session starts
    are carried with a bucketed running max.
    """
    if chunk is None:
        chunk = max(gap * 1000, 3600 if unit == "s" else 3_600_000_000)
    times = df.groupBy(*keys, time_col).agg(F.count(F.lit(1)).alias("_n"))
    halo = chunk_with_halo(times, time_col, chunk, gap)
    prev = F.lag(time_col).over(
        Window.partitionBy(*keys, "_chunk").orderBy(time_col)
    )
    flagged = (
        halo.withColumn("_prev", prev)
        .where(~F.col("_halo"))
        .withColumn(
            "_st",
            F.when(
                F.col("_prev").isNull() | (F.col(time_col) - F.col("_prev") > F.lit(gap)),
                F.col(time_col),
            ),
        )
        .drop("_prev", "_halo", "_chunk")
    )
    carried = running(flagged, keys, [time_col], [Agg("_sess", "max", F.col("_st"))])
    return carried.groupBy(*keys, "_sess").agg(
        F.max(time_col).alias("_last"), F.sum("_n").alias("count")
    ).select(
        *keys,
        _to_ts(F.col("_sess"), unit).alias("session_start"),
        _to_ts(F.col("_last") + F.lit(gap), unit).alias("session_end"),
        "count",
    )


def count_tumbling(df: DataFrame, keys: list[str], order: list[str], n: int) -> DataFrame:
    """Every ``n`` consecutive rows of a key (in ``order``) fire once; an
    incomplete tail never fires.  Returns keys, firing, first/last of the
    leading order column and count."""
    numbered = running_count(df, keys, order, name="_k")
    lead = order[0]
    return (
        numbered.withColumn("firing", F.floor((F.col("_k") - 1) / F.lit(n)).cast("long") + 1)
        .groupBy(*keys, "firing")
        .agg(
            F.min(lead).alias(f"first_{lead}"),
            F.max(lead).alias(f"last_{lead}"),
            F.count(F.lit(1)).alias("count"),
        )
        .where(F.col("count") == F.lit(n))
    )


def count_sliding(df: DataFrame, keys: list[str], order: list[str], size: int, slide: int) -> DataFrame:
    """Every ``slide``-th row of a key fires over its last ``size`` rows.

    Returns keys, the firing row's leading order value (``last_<col>``) and
    the rows covered (fewer than ``size`` only for early firings).
    """
    numbered = running_count(df, keys, order, name="_k")
    lead = order[0]
    return numbered.where(F.col("_k") % F.lit(slide) == 0).select(
        *keys,
        F.col(lead).alias(f"last_{lead}"),
        F.least(F.col("_k"), F.lit(size)).cast("long").alias("count"),
    )


def _null_safe(keys: list[str], left: str, right: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def prune_for_top_n(panes: DataFrame, keys: list[str], size: int, slide: int, n: int) -> DataFrame:
    """Drop the pane rows of keys that cannot reach the top ``n`` of any
    window they fall in, before panes fan out to windows.

    With blocks of half a window, every window fully contains one block and
    overlaps at most the two blocks either side of any pane it holds.  So
    the n-th largest count of rows that count in every window (no watermark
    cut) within a block bounds from below the n-th largest count of every
    window containing that block, and a key's count over the five blocks
    around a pane bounds from above its count in any window holding the
    pane.  A key whose upper bound is below the smallest lower bound of the
    windows around a block cannot enter their top ``n``; all panes of keys
    that can are kept, so their window counts stay exact.  Exact for any
    data; it saves the most on dense, skewed data.
    """
    g = math.gcd(size, slide)
    if size % 2 or (size // 2) % g:
        return panes
    block = size // 2
    blk = F.floor(F.col(PANE) / F.lit(block)).cast("long")
    every = F.col(LOW) == F.col(PANE) + F.lit(g - 1)
    per_block = panes.groupBy(*keys, blk.alias("_blk")).agg(
        F.sum("_n").alias("_h"), F.sum(F.when(every, F.col("_n")).otherwise(0)).alias("_h_on")
    )
    # n-th largest on-time count per block (blocks with fewer keys: none);
    # a top-n filter, so each task ships at most n rows per block
    nth = (
        per_block.withColumn("_r", F.row_number().over(Window.partitionBy("_blk").orderBy(F.col("_h_on").desc())))
        .where(F.col("_r") <= n)
        .groupBy("_blk")
        .agg(F.count(F.lit(1)).alias("_k"), F.min("_h_on").alias("_t"))
        .where(F.col("_k") == n)
        .select("_blk", "_t")
    )
    # smallest n-th count over a block and its neighbours (absent: 0)
    near = nth.select(F.explode(F.sequence(F.col("_blk") - 1, F.col("_blk") + 1)).alias("_blk"), "_t")
    floor_by_block = near.groupBy("_blk").agg(
        F.when(F.count(F.lit(1)) == 3, F.min("_t")).otherwise(F.lit(0)).alias("_low_t")
    )
    around = per_block.select(
        *keys, F.explode(F.sequence(F.col("_blk") - 2, F.col("_blk") + 2)).alias("_blk"), "_h"
    ).groupBy(*keys, "_blk").agg(F.sum("_h").alias("_up"))
    paired = per_block.select(*keys, "_blk").alias("b").join(
        around.alias("a"), _null_safe(keys, "b", "a") & (F.col("b._blk") == F.col("a._blk"))
    ).join(floor_by_block.alias("f"), F.col("b._blk") == F.col("f._blk"), "left")
    relevant = paired.where(F.col("a._up") >= F.coalesce(F.col("f._low_t"), F.lit(0))).select(
        *[F.col(f"b.{k}").alias(k) for k in keys], F.col("b._blk").alias("_blk")
    )
    tagged = panes.withColumn("_blk", blk)
    kept = tagged.alias("p").join(
        relevant.alias("r"), _null_safe(keys, "p", "r") & (F.col("p._blk") == F.col("r._blk")), "left_semi"
    )
    return kept.drop("_blk")


def sliding_top_n(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size: int,
    slide: int,
    n: int,
    order: list[Column],
    *,
    watermark_col: str | None = None,
    prune: bool = False,
) -> DataFrame:
    """Top ``n`` keys per sliding window by count (``order`` breaks ties and
    must start with count descending): window_end, rank, keys, count.
    ``prune`` drops keys that cannot reach a top ``n`` before the fan-out."""
    from tidemark.operators.ranking import top_n

    panes = pane_counts(df, keys, time_col, size, slide, watermark_col=watermark_col, count_name="_n")
    if prune:
        panes = prune_for_top_n(stored(panes, "panes"), keys, size, slide, n)
    counts = expand_panes(panes, keys, size, slide)
    return top_n(counts, ["window_end"], order, n).select("window_end", "rank", *keys, "count")
