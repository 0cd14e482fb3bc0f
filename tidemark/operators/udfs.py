"""User functions: scalar maps, rich maps, table functions, mergeable
and aggregates.

Built-in jobs avoid Python; these are for users' own code.  Everything is
vectorised through Arrow batches and every runtime streams its input:

* ``map_column``: a pandas scalar function over whole column batches.
* ``rich_map``: per-task set-up and tear-down around a batch iterator.
* ``flat_map``: an Arrow table function fed whole record batches.
* ``aggregate``: an accumulator merged in two phases; the merge step of a
  key sees at most a few partials per input partition.

Code that keeps state or timers per key is a ``StatefulProcessor`` on a stream:
see ``tidemark.streaming.processors``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Keys in a partial accumulator before it is passed on.
_ACCUMULATED = 100_000

# ------------------------------------------------------------ scalar maps


def map_column(
    df: DataFrame,
    fn: Callable[..., pd.Series],
    return_type: T.DataType | str,
    inputs: list[str],
    output: str,
) -> DataFrame:
    """Add ``output`` = ``fn(*input_series)``, evaluated on Arrow batches."""
    udf = F.pandas_udf(fn, returnType=return_type)
    return df.withColumn(output, udf(*[F.col(c) for c in inputs]))


# ---------------------------------------------------------------- rich map


class RichMap:
    """A map with a life cycle per task.

    ``open`` runs once per task before its first batch, ``close`` once after
    its last batch, also when the task fails.  ``map`` turns a batch into
    output rows and may use ``self.task`` (the running task's context).
    """

    def open(self, task: TaskContext | None) -> None:
        self.task = task

    def map(self, pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf

    def close(self) -> None:
        pass


def rich_map(df: DataFrame, factory: Callable[[], RichMap], schema: T.StructType | str) -> DataFrame:
    """Run a ``RichMap`` over every partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = factory()
        fn.open(TaskContext.get())
        try:
            for pdf in batches:
                yield fn.map(pdf)
        finally:
            fn.close()

    return df.mapInPandas(run, schema=schema)


# ---------------------------------------------------------- table function


def flat_map(df: DataFrame, table_function: Any) -> DataFrame:
    """Apply a vectorised table function to every row of ``df``.

    ``table_function`` is a ``pyspark.sql.functions.arrow_udtf`` whose
    ``eval`` receives whole Arrow record batches of ``df`` and yields the
    output rows (zero or more per input row), so Python sees batches, not
    rows.  Output columns are whatever the function declares; include the
    input columns it should keep.
    """
    return table_function(df.asTable())


# -------------------------------------------------------- mergeable aggregate


class Aggregator:
    """A user-defined aggregate with its own accumulator columns.

    ``add`` turns rows (keys plus inputs) into accumulator rows per key;
    ``merge`` combines accumulator rows of equal keys; ``finish`` turns
    merged accumulators into results.  All three work on pandas frames
    and must be associative and commutative in effect, so the result does
    not depend on how rows were split or merged.
    """

    accumulator_schema: str = ""

    def add(self, rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def merge(self, accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def finish(self, accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError


def aggregate(
    df: DataFrame,
    keys: list[str],
    agg: Aggregator,
    key_schema: str,
    result_schema: str,
) -> DataFrame:
    """Two-phase aggregation: partial accumulators per partition
    (``mapInPandas``), then per key merge and finish (``applyInPandas``).

    A partition's accumulator is passed on whenever it holds
    ``_ACCUMULATED`` keys, so memory does not grow with the number of keys."""
    partial_schema = f"{key_schema}, {agg.accumulator_schema}"

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        for pdf in batches:
            if pdf.empty:
                continue
            part = agg.add(pdf, keys)
            acc = part if acc is None else agg.merge(pd.concat([acc, part], ignore_index=True), keys)
            if len(acc) >= _ACCUMULATED:
                yield acc
                acc = None
        if acc is not None:
            yield acc

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        return agg.finish(agg.merge(pdf, keys), keys)

    return df.mapInPandas(partials, schema=partial_schema).groupBy(*keys).applyInPandas(
        finish, schema=f"{key_schema}, {result_schema}"
    )
