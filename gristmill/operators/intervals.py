"""Sweeps over overlapping time intervals, cut into ranges that run in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristmill.functions.scalar import from_wall_micros, wall_micros

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def _floor(at: str | Column, unit: int) -> Column:
    at = F.col(at) if isinstance(at, str) else at
    return at - F.pmod(at, F.lit(unit))


def peak_by_hour(intervals: DataFrame, start: str, length_us: str, amount: str) -> DataFrame:
    """Per clock hour ``hour_start, peak, peak_at, most``: the greatest sum of ``amount`` held at once.

    An interval holds its amount from ``start`` for ``length_us`` microseconds, the end excluded; one
    without length or amount holds nothing. ``peak_at`` is the earliest instant of the hour with that
    sum, and ``most`` the greatest number of intervals at one instant. Hours in which nothing is held
    are left out; intervals count in every hour that they reach.

    Starts and ends are first combined by instant. Each minute then starts from the load that the
    minutes before it leave, so all minutes are swept in parallel, and none has more than 60 million
    instants however many intervals there are. Only the minutes' totals are summed in one task.
    """
    held = intervals.where((F.col(length_us) > 0) & (F.col(amount) > 0)).select(
        wall_micros(start).alias("start"), (wall_micros(start) + F.col(length_us)).alias("end"), F.col(amount).alias("amount"))

    def change(at, amount, count) -> Column:
        return F.struct(at.alias("at"), amount.cast("long").alias("amount"), F.lit(count).cast("long").alias("count"))

    # The load at the full hour counts as well, in each hour that an interval goes on into.
    first, last = _floor("start", HOUR) + HOUR, _floor(F.col("end") - 1, HOUR)
    hours = F.when(first <= last, F.sequence(first, last, F.lit(HOUR).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    changes = F.concat(F.array(change(F.col("start"), F.col("amount"), 1), change(F.col("end"), -F.col("amount"), -1)),
                       F.transform(hours, lambda at: change(at, F.lit(0), 0)))
    instants = (held.select(F.inline(changes)).groupBy("at").agg(F.sum("amount").alias("amount"), F.sum("count").alias("count"))
                .withColumn("minute", _floor("at", MINUTE)))

    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = instants.groupBy("minute").agg(F.sum("amount").alias("amount"), F.sum("count").alias("count")).select(
        "minute", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("amount", "count")])
    within = Window.partitionBy("minute").orderBy("at")
    loads = instants.join(carried, "minute").select(
        "at", *[(F.col(f"{c}_before") + F.sum(c).over(within)).alias(c) for c in ("amount", "count")])
    return (loads.groupBy(_floor("at", HOUR).alias("hour"))
            .agg(F.min(F.struct((-F.col("amount")).alias("less"), "at")).alias("peak"), F.max("count").alias("most")).where("most > 0")
            .select(from_wall_micros("hour").alias("hour_start"), (-F.col("peak.less")).alias("peak"),
                    from_wall_micros("peak.at").alias("peak_at"), "most"))


def session_parts(runs: DataFrame, idle_us: int) -> DataFrame:
    """Totals of ``runs`` per session id, slot of ``idle_us`` and statement, from which :func:`sessions` finds sessions.

    Runs of one slot start less than the idle time apart, so they always share a session. Parts of
    separate sets of runs can be put together by union, whatever the order in which runs came.
    A run without a start is left out; a missing or negative duration counts as 0.
    """
    timed = runs.where(F.col("ts").isNotNull()).withColumns({
        "start": wall_micros("ts"), "took": F.greatest(F.coalesce("elapsed_us", F.lit(0)), F.lit(0))})
    return timed.groupBy("session_id", _floor("start", idle_us).alias("slot"), "query_id").agg(
        F.min("start").alias("start"), F.max(F.col("start") + F.col("took")).alias("end"), F.count(F.lit(1)).alias("runs"),
        F.count_if("spilled").alias("spills"), F.sum("took").alias("elapsed_us"), F.max("granted_kb").alias("max_granted_kb"))


def sessions(parts: DataFrame, idle_us: int) -> DataFrame:
    """One row per session, from its :func:`session_parts`.

    A session of a ``session_id`` ends when no run starts within ``idle_us`` after the latest end
    so far. The only ordered scan is over one row per session id and slot, so its length follows
    the calendar and not the number of runs.
    """
    order = Window.partitionBy("session_id").orderBy("slot")
    latest = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    slots = (parts.groupBy("session_id", "slot").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .withColumn("begins", F.when(latest.isNull() | (F.col("start") > latest + idle_us), F.col("start")))
             .select(F.col("session_id").alias("of_id"), F.col("slot").alias("of_slot"), F.max("begins").over(order).alias("session_start")))
    own = parts["session_id"].eqNullSafe(slots["of_id"]) & (parts["slot"] == slots["of_slot"])
    totals = [F.max("end").alias("end"), *[F.sum(c).alias(c) for c in ("runs", "spills", "elapsed_us")],
              F.max("max_granted_kb").alias("max_granted_kb")]
    # Statements are combined first, so that counting them needs no set per session.
    found = (parts.join(slots, own).groupBy("session_id", "session_start", "query_id").agg(*totals)
             .groupBy("session_id", "session_start").agg(F.count("query_id").alias("statements"), *totals))
    return found.select("session_id", from_wall_micros("session_start").alias("session_start"), from_wall_micros("end").alias("session_end"),
                        "runs", "statements", "spills", "elapsed_us", "max_granted_kb")
