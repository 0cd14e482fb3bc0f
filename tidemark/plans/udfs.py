"""Jobs built on user functions: a scalar map, a rich map, a table
function and a mergeable aggregate."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udtf

from tidemark.operators.udfs import (
    Aggregator,
    RichMap,
    aggregate,
    flat_map,
    map_column,
    rich_map,
)
from tidemark.session import use_utc
from tidemark.sources import tables

# ------------------------------------------------------------- scalar map


def reading_line(ids: pd.Series, times: pd.Series, levels: pd.Series) -> pd.Series:
    """Format readings back into their comma-separated text form."""
    lv = levels.astype("Int64").astype("string").fillna("")
    return ids.astype("string") + "," + times.astype("string") + "," + lv


def udf_map(spark: SparkSession, base: str) -> DataFrame:
    """A user scalar function applied to every reading, one output per
    input: here each reading rendered as its CSV line."""
    use_utc(spark)
    r = tables.sensor_readings(spark, base).select("seq", "id", "epoch_s", "vc")
    return map_column(r, reading_line, "string", ["id", "epoch_s", "vc"], "line")


# --------------------------------------------------------------- rich map


class TaskRowNumbers(RichMap):
    """Copies rows and numbers them within the task that handled them."""

    def open(self, task):
        super().open(task)
        if task is None:
            self.label = "driver"
        else:
            self.label = f"stage{task.stageId()}-part{task.partitionId()}-attempt{task.attemptNumber()}"
        self.seen = 0

    def map(self, pdf: pd.DataFrame) -> pd.DataFrame:
        n = len(pdf)
        out = pdf[["seq", "id", "epoch_s", "vc"]].copy()
        out["task"] = self.label
        out["task_row"] = range(self.seen + 1, self.seen + n + 1)
        self.seen += n
        return out


def udf_rich_map(spark: SparkSession, base: str) -> DataFrame:
    """A map with per-task set-up and tear-down that knows its task: each
    reading with the task that handled it and its place in that task."""
    use_utc(spark)
    r = tables.sensor_readings(spark, base).select("seq", "id", "epoch_s", "vc")
    return rich_map(r, TaskRowNumbers, "seq long, id string, epoch_s long, vc int, task string, task_row long")


# ---------------------------------------------------------- table function


@arrow_udtf(returnType="seq: bigint, name: string, one: int")
class PageViewPairs:
    """Yields one ('pv', 1) pair for each page view and nothing otherwise,
    a whole Arrow batch at a time."""

    def eval(self, batch: pa.RecordBatch):
        views = batch.filter(pc.equal(batch.column("behavior"), "pv"))
        n = views.num_rows
        if n:
            yield pa.table(
                {
                    "seq": views.column("seq"),
                    "name": pa.array(["pv"] * n, pa.string()),
                    "one": pa.array([1] * n, pa.int32()),
                }
            )


def udtf_flat_map(spark: SparkSession, base: str) -> DataFrame:
    """A table function giving zero or more rows per input row."""
    use_utc(spark)
    ub = tables.user_behavior(spark, base).select("seq", "behavior")
    return flat_map(ub, PageViewPairs)


UDTF_FLAT_MAP_SQL = """
SELECT seq, 'pv' AS name, 1 AS one FROM user_behavior WHERE behavior = 'pv'
"""


# ------------------------------------------------------ mergeable aggregate


class CountAndMean(Aggregator):
    """Reading count and mean level: accumulator (readings, levels, total)."""

    accumulator_schema = "readings long, levels long, total long"

    def add(self, rows, keys):
        g = rows.assign(_one=1).groupby(keys, dropna=False)
        return pd.DataFrame(
            {
                "readings": g["_one"].sum(),
                "levels": g["vc"].count(),
                "total": g["vc"].sum(min_count=0),
            }
        ).reset_index()

    def merge(self, accs, keys):
        return accs.groupby(keys, dropna=False)[["readings", "levels", "total"]].sum().reset_index()

    def finish(self, accs, keys):
        mean = accs["total"].astype("float64") / accs["levels"].where(accs["levels"] > 0)
        return pd.DataFrame({**{k: accs[k] for k in keys}, "count": accs["readings"], "avg_vc": mean})


def udaf_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """A user aggregate with its own accumulator: reading count and mean
    level per sensor over the whole input."""
    use_utc(spark)
    r = tables.sensor_readings(spark, base).select("id", "vc")
    return aggregate(r, ["id"], CountAndMean(), "id string", "count long, avg_vc double")


UDAF_AGGREGATE_SQL = """
SELECT id, count(*) AS count, avg(vc) AS avg_vc FROM sensor_readings GROUP BY id
"""
