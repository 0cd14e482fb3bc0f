"""Streams decided by event time alone, in whatever order their rows arrive.

Late rows correct what was reported before, and a stop or restart changes
nothing.  The results equal those of the batch jobs over the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.detect import failure_alerts
from tidemark.operators.eventtime import with_watermark_before
from tidemark.streaming import carried as carried_tables
from tidemark.streaming.jobs import use_rocksdb
from tidemark.streaming.processors import RisingLevels


def _clock(carried: carried_tables.Tables, *rows: DataFrame) -> int | None:
    """The greatest event time so far, with that of ``rows``."""
    times = carried["clock"].select("epoch_s")
    for more in rows:
        times = times.unionByName(more.select("epoch_s"))
    return times.agg(F.max("epoch_s")).first()[0]


def _at(spark: SparkSession, now: int | None) -> DataFrame:
    return spark.createDataFrame([(now,)], "epoch_s long")


# ------------------------------------------------------------ login bursts

_LOGIN_STATE = {"clock": "epoch_s long", "failures": "user_id long, event_type string, epoch_s long, seq long"}
FAILURE_ALERTS = "user_id long, first_ts timestamp, last_ts timestamp, last_seq long"


def start_login_failures(
    logins: DataFrame, output: str, checkpoint: str, n: int = 2, within: int = 2, delay: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Repeated-failure alerts in ``output/alerts``, decided once ``delay`` seconds of event time have passed.

    A row is late if it is more than ``delay`` behind the newest of all rows
    that arrived before it, whatever their user and type.  Late failures go to
    ``output/late`` and raise nothing.  ``finish_login_failures`` decides the
    failures still waiting at the end of the input.
    """

    def step(batch, carried):
        spark = batch.sparkSession
        before = _clock(carried)
        now = _clock(carried, batch)
        seen = with_watermark_before(batch, "epoch_s", delay, "seq")
        late = F.col("epoch_s") < F.greatest("wm", F.lit(None if before is None else before - delay).cast("long"))
        failures = seen.where("event_type = 'fail'").withColumn("late", F.coalesce(late, F.lit(False)))
        columns = ["user_id", "event_type", "epoch_s", "seq"]
        waiting = carried["failures"].unionByName(failures.where("not late").select(columns))
        decided = F.lit(None if now is None else now - delay)
        # what was decided before is only looked back at
        new = F.lit(True) if before is None else F.col("last_ts") >= F.timestamp_seconds(F.lit(before - delay))
        alerts = failure_alerts(waiting, n, within).where(new & (F.col("last_ts") < F.timestamp_seconds(decided)))
        return (
            {"alerts": alerts, "late": failures.where("late").select(columns)},
            {"clock": _at(spark, now), "failures": waiting.where(F.col("epoch_s") >= decided - within)},
        )

    return carried_tables.start(logins, output, checkpoint, step, _LOGIN_STATE, trigger=trigger)


def finish_login_failures(spark: SparkSession, output: str, n: int = 2, within: int = 2, delay: int = 10) -> None:
    """Decide the failures that still wait for earlier ones."""

    def rest(carried):
        undecided = F.timestamp_seconds(F.lit((_clock(carried) or 0) - delay))
        return {"alerts": failure_alerts(carried["failures"], n, within).where(F.col("last_ts") >= undecided)}

    carried_tables.finish(spark, output, rest, _LOGIN_STATE)


# ---------------------------------------------------------- order timeouts

_ORDER = "order_id long, create_s long, pay_s long"
_ORDER_STATE = {"clock": "epoch_s long", "unpaid": _ORDER}
ORDER_STATUSES = "order_id long, create_ts timestamp, pay_ts timestamp, status string"


def _order_tables(orders: DataFrame, timeout: int, grace: int) -> carried_tables.Tables:
    """The statuses of ``orders``, and what of them goes to the timeout output and what was paid after the grace period."""
    gap = F.col("pay_s") - F.col("create_s")
    status = (
        F.when(F.col("create_s").isNull(), "pay_without_create").when(gap <= timeout, "paid")
        .when(gap <= timeout + grace, "paid_late").otherwise("unpaid")
    )
    judged = orders.withColumn("status", status)
    shown = lambda rows, pay: rows.select(
        "order_id", F.timestamp_seconds("create_s").alias("create_ts"), F.timestamp_seconds(pay).alias("pay_ts"), "status"
    )
    statuses = shown(judged, F.when(F.col("status") != "unpaid", F.col("pay_s")))
    return {
        "statuses": statuses,
        "timeouts": statuses.where(F.col("status").isin("unpaid", "paid_late")),
        "paid_after_grace": shown(judged.where((F.col("status") == "unpaid") & F.col("pay_s").isNotNull()), F.col("pay_s")),
    }


def start_order_timeout(
    orders: DataFrame, output: str, checkpoint: str, timeout: int = 900, grace: int = 3600, trigger: dict | None = None
) -> StreamingQuery:
    """The status of every order, kept right however late its rows arrive.

    An order is reported unpaid once event time passes its timeout, and again
    with its new status if rows arrive later: the latest row of an order in
    ``output/statuses`` counts (``read_order_statuses``).  Unpaid and late
    orders also go to ``output/timeouts``, payments beyond the grace period to
    ``output/paid_after_grace``.  The first create and pay of every order stay
    in the query's state; only unpaid orders within their timeout are carried.
    ``finish_order_timeout`` reports these at the end of the input.
    """
    time_of = lambda kind: F.min(F.when(F.col("event_type") == kind, F.col("epoch_s")))
    times = orders.where(F.col("event_type").isin("create", "pay")).groupBy("order_id").agg(
        time_of("create").alias("create_s"), time_of("pay").alias("pay_s"), F.max("epoch_s").alias("epoch_s")
    )

    def step(batch, carried):
        now = _clock(carried, batch)
        changed = batch.select("order_id", "create_s", "pay_s")
        known = changed.where("pay_s IS NOT NULL")
        unpaid = changed.where("pay_s IS NULL").unionByName(carried["unpaid"].join(changed, "order_id", "left_anti"))
        due = F.col("create_s") + timeout < F.lit(now)
        return _order_tables(known.unionByName(unpaid.where(due)), timeout, grace), {
            "clock": _at(batch.sparkSession, now), "unpaid": unpaid.where(~due)
        }

    return carried_tables.start(times, output, checkpoint, step, _ORDER_STATE, "update", trigger)


def finish_order_timeout(spark: SparkSession, output: str, timeout: int = 900, grace: int = 3600) -> None:
    """Report the orders that are unpaid at the end of the input."""
    carried_tables.finish(spark, output, lambda carried: _order_tables(carried["unpaid"], timeout, grace), _ORDER_STATE)


def read_order_statuses(spark: SparkSession, output: str) -> DataFrame:
    """The latest status of every order that has one."""
    return carried_tables.read(spark, output, "statuses", ORDER_STATUSES, ["order_id"])


# ---------------------------------------------------- payment reconciliation

_SIDE = "epoch_s long, seq long, is_pay boolean, order_id long, pay_channel string"
_OUTCOME = "tx_id string, order_id long, pay_s long, receipt_s long, pay_channel string, due long"
_RECONCILE_STATE = {"clock": "epoch_s long", "open": _OUTCOME}
RECONCILED = "status string, tx_id string, order_id long, pay_ts timestamp, receipt_ts timestamp, pay_channel string"


def match_in_order(rows: str, max_lag: int) -> Column:
    """Matches and unmatched rows of one ``tx_id``, from the array ``rows`` of its pays and receipts.

    In order of event time each row takes the longest-waiting row of the other
    side that is at most ``max_lag`` seconds older, or waits itself.  ``due`` is
    when an unmatched row is given up.
    """
    row = T.StructType.fromDDL(_SIDE + ", place int")
    pair = T.StructType([T.StructField("first", row), T.StructField("second", row)])
    nobody = F.lit(None).cast(row)

    def take(state, r):
        able = lambda w: (w["is_pay"] != r["is_pay"]) & (w["epoch_s"] >= r["epoch_s"] - max_lag)
        partner = F.get(F.filter(state["waiting"], able), F.lit(0))
        alone = F.array_append(state["waiting"], r)
        others = F.filter(state["waiting"], lambda w: w["place"] != partner["place"])
        return F.struct(
            F.when(partner.isNull(), alone).otherwise(others).alias("waiting"),
            F.when(partner.isNull(), state["pairs"]).otherwise(
                F.array_append(state["pairs"], F.struct(partner.alias("first"), r.alias("second")).cast(pair))
            ).alias("pairs"),
        )

    placed = F.transform(F.array_sort(rows), lambda r, i: F.struct(*(r[c] for c in row.names[:-1]), i.alias("place")).cast(row))
    start = F.struct(F.array().cast(T.ArrayType(row)).alias("waiting"), F.array().cast(T.ArrayType(pair)).alias("pairs"))
    alone = lambda state: F.transform(state["waiting"], lambda w: F.struct(w.alias("first"), nobody.alias("second")).cast(pair))
    outcomes = F.aggregate(placed, start, take, lambda state: F.concat(state["pairs"], alone(state)))

    def shown(o):
        side = lambda is_pay: F.when(o["first"]["is_pay"] == is_pay, o["first"]).otherwise(o["second"])
        pay, receipt = side(True), side(False)
        return F.struct(
            pay["order_id"].alias("order_id"), pay["epoch_s"].alias("pay_s"), receipt["epoch_s"].alias("receipt_s"),
            receipt["pay_channel"].alias("pay_channel"),
            F.when(o["second"].isNull(), o["first"]["epoch_s"] + max_lag).alias("due"),
        )

    return F.transform(outcomes, shown)


def _outcomes(rows: DataFrame) -> carried_tables.Tables:
    """The rows of each status as a table of its own."""
    status = F.when(F.col("due").isNull(), "matched").when(F.col("pay_s").isNotNull(), "no_receipt").otherwise("no_payment")
    shown = rows.select(
        status.alias("status"), "tx_id", "order_id", F.timestamp_seconds("pay_s").alias("pay_ts"),
        F.timestamp_seconds("receipt_s").alias("receipt_ts"), "pay_channel",
    )
    return {name: shown.where(F.col("status") == name) for name in ("matched", "no_receipt", "no_payment")}


def start_reconcile(
    orders: DataFrame, receipts: DataFrame, output: str, checkpoint: str, max_lag: int = 1800, trigger: dict | None = None
) -> StreamingQuery:
    """Match pays and receipts on transaction id, first in, first out, within ``max_lag`` seconds of event time.

    A late row can change earlier matches, so the query's state keeps the rows
    of every transaction on disk, and all outcomes of a transaction are written
    anew when one changes: the latest count (``read_reconciled``).  A row is given
    up once event time passes the lag; until then it is carried.  The outputs are
    ``matched``, ``no_receipt`` and ``no_payment`` below ``output``.
    ``finish_reconcile`` gives up the rest at the end of the input.
    """
    use_rocksdb(orders.sparkSession)
    has_tx = F.col("tx_id") != ""
    pays = orders.where((F.col("event_type") == "pay") & has_tx).select(
        "tx_id", F.struct("epoch_s", "seq", F.lit(True).alias("is_pay"), "order_id", F.lit(None).cast("string").alias("pay_channel")).alias("row")
    )
    others = receipts.where(has_tx).select(
        "tx_id", F.struct("epoch_s", "seq", F.lit(False).alias("is_pay"), F.lit(None).cast("long").alias("order_id"), "pay_channel").alias("row")
    )
    rows = pays.unionByName(others).groupBy("tx_id").agg(F.collect_list("row").alias("rows"), F.max("row.epoch_s").alias("epoch_s"))
    changed = rows.select("tx_id", match_in_order("rows", max_lag).alias("changed"), "epoch_s")

    def step(batch, carried):
        now = _clock(carried, batch)
        held = lambda o: F.coalesce(o["due"] >= F.lit(now), F.lit(False))
        given_up = lambda o: ~held(o) & o["due"].isNotNull()
        waiting = carried["open"].groupBy("tx_id").agg(
            F.collect_list(F.struct("order_id", "pay_s", "receipt_s", "pay_channel", "due")).alias("waiting")
        )
        # one join that reads the batch once: Spark computes a batch's second use in a query anew, with all its state
        known = batch.join(waiting, "tx_id", "full_outer").withColumn("outcomes", F.coalesce("changed", "waiting"))
        ripe = known.where(F.col("changed").isNotNull() | F.exists("outcomes", given_up))
        still = known.where(F.exists("outcomes", held))
        return _outcomes(ripe.select("tx_id", F.inline(F.filter("outcomes", lambda o: ~held(o))))), {
            "clock": _at(batch.sparkSession, now), "open": still.select("tx_id", F.inline("outcomes"))
        }

    return carried_tables.start(changed, output, checkpoint, step, _RECONCILE_STATE, "update", trigger)


def finish_reconcile(spark: SparkSession, output: str) -> None:
    """Report the rows without a partner at the end of the input."""
    carried_tables.finish(spark, output, lambda carried: _outcomes(carried["open"]), _RECONCILE_STATE)


def read_reconciled(spark: SparkSession, output: str) -> DataFrame:
    """The latest outcome of every pay and receipt that has one."""
    return carried_tables.read(spark, output, ("matched", "no_receipt", "no_payment"), RECONCILED, ["tx_id"])


# ------------------------------------------------------------ windows by runs

_WINDOW_STATE = {"clock": "epoch_s long", "open": "id string, start long, n long"}
RUN_WINDOWS = "run_day date, id string, window_start timestamp, window_end timestamp, count long"


def start_window_run(
    readings: DataFrame, output: str, checkpoint: str, run_day: str, size: int = 5, trigger: dict | None = None
) -> StreamingQuery:
    """Readings per sensor and window of ``size`` seconds, in runs that each read what has arrived.

    A reading counts while the newest event time before it, of any run, lies
    before its window's end.  A run brings out all windows that it added to, the
    last ones too, without moving the watermark: a later run may add more, and
    counts go on from the windows that are still open.
    """

    def step(batch, carried):
        before, now = _clock(carried), _clock(carried, batch)
        start = F.col("epoch_s") - F.pmod("epoch_s", F.lit(size))
        seen = with_watermark_before(batch.select("id", "epoch_s", "seq"), "epoch_s", 0, "seq").withColumn("start", start)
        newest = F.greatest("wm", F.lit(before).cast("long"))
        added = seen.where(newest.isNull() | (newest < F.col("start") + size)).groupBy("id", "start").agg(F.count("*").alias("n"))
        total = carried["open"].withColumn("new", F.lit(False)).unionByName(added.withColumn("new", F.lit(True)))
        total = total.groupBy("id", "start").agg(F.sum("n").alias("n"), F.max("new").alias("new"))
        counts = total.where("new").select(
            F.lit(run_day).cast("date").alias("run_day"), "id", F.timestamp_seconds("start").alias("window_start"),
            F.timestamp_seconds(F.col("start") + size).alias("window_end"), F.col("n").alias("count"),
        )
        return {"windows": counts}, {"clock": _at(batch.sparkSession, now), "open": total.where(F.col("start") + size > now).drop("new")}

    return carried_tables.start(readings, output, checkpoint, step, _WINDOW_STATE, trigger=trigger)


def read_run_windows(spark: SparkSession, output: str) -> DataFrame:
    """Every run's windows with their counts at its end."""
    return carried_tables.read(spark, output, "windows", RUN_WINDOWS, ["run_day", "id", "window_start"])


# -------------------------------------------------------- rising water levels

_TIMERS = "id string, piece long, fired array<bigint>, open long"
_LEVEL_STATE = {"clock": "epoch_s long", "open": _TIMERS}


def _with_open(timers: DataFrame) -> DataFrame:
    return timers.select("id", "piece", F.array_compact(F.array_append("fired", F.col("open"))).alias("fired"))


def start_rising_levels(
    readings: DataFrame, output: str, checkpoint: str, delay: int = 5, trigger: dict | None = None
) -> StreamingQuery:
    """Alerts when a sensor's level has not fallen for ``delay`` seconds, in whatever order readings arrive.

    Readings and timers are in keyed state.  A timer that nothing after it has
    decided is carried and fires once event time, of all sensors, passes its
    deadline.  Late readings correct alerts: a sensor's latest rows in
    ``output/alerts`` count (``read_rising_levels``).  ``finish_rising_levels``
    fires the timers still armed at the end of the input.
    """
    use_rocksdb(readings.sparkSession)
    timers = readings.where("vc IS NOT NULL").select("id", "epoch_s", "seq", "vc").groupBy("id").transformWithStateInPandas(
        statefulProcessor=RisingLevels(delay), outputStructType=T.StructType.fromDDL(f"{_TIMERS}, epoch_s long"),
        outputMode="Append", timeMode="None",
    )

    def step(batch, carried):
        now = _clock(carried, batch)
        changed = batch.drop("epoch_s")
        waiting = carried["open"].join(changed.select("id").distinct(), "id", "left_anti")
        due = F.coalesce(F.col("open") + delay < F.lit(now), F.lit(True))
        timers = changed.unionByName(waiting)
        # what is not due shows without its open timer
        shown = _with_open(timers.where(due)).unionByName(changed.where(~due).select("id", "piece", "fired"))
        return {"alerts": shown}, {"clock": _at(batch.sparkSession, now), "open": timers.where(~due)}

    return carried_tables.start(timers, output, checkpoint, step, _LEVEL_STATE, trigger=trigger)


def finish_rising_levels(spark: SparkSession, output: str) -> None:
    """Fire the timers that are armed at the end of the input."""
    carried_tables.finish(spark, output, lambda carried: {"alerts": _with_open(carried["open"])}, _LEVEL_STATE)


def read_rising_levels(spark: SparkSession, output: str, delay: int = 5) -> DataFrame:
    """The alerts as they stand: ``id``, ``armed_ts`` and ``alert_ts``."""
    rows = carried_tables.read(spark, output, "alerts", "id string, piece long, fired array<bigint>", ["id", "piece"])
    return rows.select("id", F.explode("fired").alias("armed")).select(
        "id", F.timestamp_seconds("armed").alias("armed_ts"), F.timestamp_seconds(F.col("armed") + delay).alias("alert_ts")
    )
