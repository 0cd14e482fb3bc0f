"""Detection jobs: click caps, login failure bursts, order timeouts and
rising water levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.folds import running_fold
from tidemark.operators.scan import running_count
from tidemark.operators.windows import chunk_with_halo

DAY = 86_400


# ---------------------------------------------------------------- click cap


def click_routes(
    clicks: DataFrame,
    limit: int = 100,
    keys: tuple[str, ...] = ("user_id", "ad_id"),
    time_col: str = "epoch_s",
    seq_col: str = "seq",
) -> DataFrame:
    """Route each click by its place among the clicks of its key and UTC day.

    The k-th click (by time, then arrival) gets 'pass' while k <= limit,
    'alarm' when k = limit + 1 and 'drop' after that.  Counting per day in
    the key means a counter expires at midnight by construction.
    """
    day = F.floor(F.col(time_col) / F.lit(DAY)).cast("long")
    numbered = running_count(
        clicks.withColumn("_day", day), [*keys, "_day"], [time_col, seq_col], name="_k"
    )
    route = (
        F.when(F.col("_k") <= limit, F.lit("pass"))
        .when(F.col("_k") == limit + 1, F.lit("alarm"))
        .otherwise(F.lit("drop"))
    )
    return numbered.withColumn("route", route).drop("_day", "_k")


# ------------------------------------------------------------ login bursts


def failure_alerts(
    logins: DataFrame,
    n: int = 2,
    within: int = 2,
    reset_on_success: bool = False,
    *,
    fail_value: str = "fail",
    success_value: str = "success",
    chunk: int = 3600,
) -> DataFrame:
    """Alert when a user's failure and the ``n - 1`` failures just before it
    (by time, then arrival) span at most ``within`` seconds.

    Only the last ``within`` seconds before a failure can matter, so each
    user's rows are cut into time chunks and every chunk also receives the
    rows up to ``within`` seconds before it (a halo).  The look-back then
    runs inside (user, chunk), and a busy user is spread over many tasks.
    With ``reset_on_success`` a success between the failures breaks the run.
    """
    kinds = [fail_value] + ([success_value] if reset_on_success else [])
    rows = logins.where(F.col("event_type").isin(kinds)).select(
        "user_id", "epoch_s", "seq", (F.col("event_type") == fail_value).alias("_fail")
    )
    parts = chunk_with_halo(rows, "epoch_s", chunk, within)
    in_chunk = Window.partitionBy("user_id", "_chunk").orderBy("epoch_s", "seq")
    if reset_on_success:
        parts = parts.withColumn(
            "_ok",
            F.sum(F.when(F.col("_fail"), 0).otherwise(1)).over(
                in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
    else:
        parts = parts.withColumn("_ok", F.lit(0))
    fails = parts.where(F.col("_fail"))
    back = n - 1
    first_ts = F.lag("epoch_s", back).over(in_chunk) if back else F.col("epoch_s")
    first_ok = F.lag("_ok", back).over(in_chunk) if back else F.col("_ok")
    marked = fails.withColumn("_first", first_ts).withColumn("_first_ok", first_ok)
    hits = marked.where(
        (~F.col("_halo"))
        & F.col("_first").isNotNull()
        & (F.col("epoch_s") - F.col("_first") <= within)
        & (F.col("_ok") == F.col("_first_ok"))
    )
    return hits.select(
        "user_id",
        F.timestamp_seconds("_first").alias("first_ts"),
        F.timestamp_seconds("epoch_s").alias("last_ts"),
        F.col("seq").alias("last_seq"),
    )


# ----------------------------------------------------------- order timeout


def order_status(orders: DataFrame, timeout: int = 900) -> DataFrame:
    """One row per order with a create or a pay: first create and first pay
    times, their gap, and 'paid', 'paid_late', 'unpaid' or
    'pay_without_create'.  A partial aggregate per order, so re-deliveries
    and busy orders cost nothing extra."""
    et = F.col("event_type")
    agg = (
        orders.where(et.isin("create", "pay"))
        .groupBy("order_id")
        .agg(
            F.min(F.when(et == "create", F.col("epoch_s"))).alias("_c"),
            F.min(F.when(et == "pay", F.col("epoch_s"))).alias("_p"),
        )
    )
    gap = F.col("_p") - F.col("_c")
    status = (
        F.when(F.col("_c").isNull(), F.lit("pay_without_create"))
        .when(F.col("_p").isNull(), F.lit("unpaid"))
        .when(gap <= timeout, F.lit("paid"))
        .otherwise(F.lit("paid_late"))
    )
    return agg.select(
        "order_id",
        F.timestamp_seconds("_c").alias("create_ts"),
        F.timestamp_seconds("_p").alias("pay_ts"),
        gap.alias("gap_s"),
        status.alias("status"),
    )


# ------------------------------------------------------- rising water level

def _row_before(rows: DataFrame, value, name: str) -> DataFrame:
    """``rows`` with ``value`` of the row before in the same sensor, null at its start.

    Looks back within a time chunk, and into the small table of every chunk's
    last row at its start, so a busy sensor spreads over its chunks.
    """
    place = Window.partitionBy("id", "_chunk").orderBy("epoch_s", "seq")
    last = rows.groupBy("id", "_chunk").agg(F.max_by(value, F.struct("epoch_s", "seq")).alias("_last"))
    earlier = last.select(
        "id", "_chunk", F.lag("_last").over(Window.partitionBy("id").orderBy("_chunk")).alias("_earlier")
    )
    return (
        rows.join(earlier, ["id", "_chunk"])
        .withColumn(name, F.coalesce(F.lag(value).over(place), F.col("_earlier")))
        .drop("_earlier")
    )


def _fold(seconds, armed, delay: int, fired: bool):
    """The timer after ``seconds``, or the timers that fired on the way and that timer.

    A timer fires at the first second after its deadline.  ``falls`` and
    ``rises`` say whether a second has a falling reading and whether it ends
    with a rising one.
    """
    nothing = F.lit(None).cast("long")

    def after(state, s):
        kept = F.when(s["epoch_s"] <= state + delay, state)
        return F.when(s["falls"], F.when(s["rises"], s["epoch_s"])).otherwise(F.coalesce(kept, s["epoch_s"]))

    if not fired:
        return F.aggregate(seconds, armed, after)

    def step(state, s):
        out = F.when(s["epoch_s"] > state["armed"] + delay, F.array_append(state["fired"], state["armed"]))
        return F.struct(after(state["armed"], s).alias("armed"), F.coalesce(out, state["fired"]).alias("fired"))

    return F.aggregate(seconds, F.struct(F.coalesce(armed, nothing).alias("armed"), F.array().cast("array<bigint>").alias("fired")), step)


def rising_alerts(readings: DataFrame, delay: int = 5, chunk: int = 3600) -> DataFrame:
    """Alerts when a sensor's level has not fallen for ``delay`` seconds.

    Per sensor, in (epoch_s, seq) order with the previous level starting at
    0: a reading below the previous level is falling, otherwise rising.  A
    rising reading arms a timer at t + delay when none is armed; a falling
    one cancels it.  The timer fires unless a falling reading at or before
    its deadline comes first; the end of input fires every armed timer.

    Which timer is armed depends on all that came before, but only a timer of
    the last ``delay`` seconds can be.  So every time chunk is folded once for
    each timer that it may be entered with, the small table of outcomes is
    chained per sensor, and then each chunk gives its alerts on its own.  A
    chunk holds at most one entry per second, however busy the sensor.
    Returns ``id``, ``armed_ts`` and ``alert_ts``.
    """
    rows = readings.where(F.col("vc").isNotNull()).select("id", "epoch_s", "seq", "vc")
    rows = rows.withColumn("_chunk", F.floor(F.col("epoch_s") / F.lit(chunk)).cast("long"))
    place = F.row_number().over(Window.partitionBy("id", "_chunk").orderBy("epoch_s", "seq"))
    rows = _row_before(rows, F.col("vc"), "_vc").withColumn("_place", place)
    fall = F.max(F.when(F.col("vc") < F.coalesce("_vc", F.lit(0)), F.col("_place")))
    seconds = rows.groupBy("id", "_chunk", "epoch_s").agg(fall.alias("_fall"), F.max("_place").alias("_last")).select(
        "id", "_chunk",
        F.struct("epoch_s", F.col("_fall").isNotNull().alias("falls"), F.coalesce(F.col("_last") > F.col("_fall"), F.lit(True)).alias("rises")).alias("_second"),
    )
    begin = F.col("_chunk") * chunk
    entries = F.array(F.lit(None).cast("long"), *(begin - i for i in range(1, delay + 1)))
    chunks = seconds.groupBy("id", "_chunk").agg(F.array_sort(F.collect_list("_second")).alias("_seconds")).withColumns({
        "_exits": F.transform(entries, lambda armed: _fold(F.col("_seconds"), armed, delay, False)), "_entry": F.lit(None).cast("long"),
    })

    def enter(before: dict, now: dict) -> dict:
        start = now["_chunk"] * chunk
        armed = before["_entry"]
        armed = before["_exits"][0 if armed is None else before["_chunk"] * chunk - armed]
        return now | {"_entry": armed if armed is not None and armed + delay >= start else None}

    entered = running_fold(chunks.select("id", "_chunk", "_exits", "_entry"), "id", ["_chunk"], enter).select("id", "_chunk", "_entry")
    followed = F.lead("_entry").over(Window.partitionBy("id").orderBy("_chunk"))
    outcome = (
        chunks.drop("_exits", "_entry").join(entered.withColumn("_passed_on", followed), ["id", "_chunk"])
        .select("id", "_passed_on", _fold(F.col("_seconds"), F.col("_entry"), delay, True).alias("_end"))
    )
    # a timer that the next chunk is entered with is decided there
    last = F.when(F.col("_passed_on").isNull(), F.col("_end.armed"))
    return outcome.select("id", F.explode(F.array_compact(F.array_append("_end.fired", last))).alias("armed")).select(
        "id",
        F.timestamp_seconds("armed").alias("armed_ts"),
        F.timestamp_seconds(F.col("armed") + F.lit(delay)).alias("alert_ts"),
    )
