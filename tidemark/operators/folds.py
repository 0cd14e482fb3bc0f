"""User functions that read a key's rows in order, one after another.

Rows are spread by key and sorted within their partition, then walked in Arrow
batches.  One row, or one result so far, is in memory at a time, so neither a
busy key nor a full window has to fit.  A reading is a dict of its columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH = 10_000


def _walk(df: DataFrame, keys: list[str], order: list[str], visit: Callable[[Iterator[dict]], Iterable[dict]], schema: StructType) -> DataFrame:
    """``visit`` over each partition's rows, sorted by ``keys`` and ``order``."""
    arrow = to_arrow_schema(schema)

    def run(batches):
        import pyarrow as pa

        results = iter(visit(row for batch in batches for row in batch.to_pylist()))
        while some := list(islice(results, _BATCH)):
            yield pa.RecordBatch.from_pylist(some, arrow)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def running_fold(df: DataFrame, key: str, order: list[str], fold: Callable[[dict, dict], dict]) -> DataFrame:
    """Every row folded with all rows of its key before it.

    ``fold`` makes one reading from two, the folded one so far and the next; it
    need not be associative.  A key's first reading passes unchanged.  Because
    any function may be given, a key is folded in one task.
    """

    def visit(rows):
        for _, readings in groupby(rows, key=lambda r: r[key]):
            folded = next(readings)
            yield folded
            for reading in readings:
                folded = fold(folded, reading)
                yield folded

    return _walk(df, [key], order, visit, df.schema)


def apply_to_keys(
    df: DataFrame, key: str, order: list[str], function: Callable[[object, Iterator[dict]], Iterable[dict]], schema: StructType
) -> DataFrame:
    """``function`` over all rows of each key, in ``order``.

    It gets the key and the rows, keeps what state it likes between them, and
    returns zero or more rows of ``schema``.  Several inputs share that state
    when their rows are put together first, with a column that tells them apart.
    """

    def visit(rows):
        for value, readings in groupby(rows, key=lambda r: r[key]):
            yield from function(value, readings)

    return _walk(df, [key], order, visit, schema)


def apply_to_windows(
    df: DataFrame, key: str, time: str, size: int, order: list[str],
    function: Callable[[object, int, int, Iterator[dict]], Iterable[dict]], schema: StructType,
) -> DataFrame:
    """``function`` over all readings of each key's window of ``size`` seconds.

    It gets the key, the window's start and end in epoch seconds and the
    readings in ``order``, and returns zero or more rows of ``schema``.  The
    windows of one key are spread over tasks.
    """
    start = F.col(time) - F.pmod(F.col(time), F.lit(size))

    def visit(rows):
        for (value, begin), readings in groupby(rows, key=lambda r: (r[key], r["window_start"])):
            yield from function(value, begin, begin + size, readings)

    return _walk(df.withColumn("window_start", start), [key, "window_start"], order, visit, schema)
