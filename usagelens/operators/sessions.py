"""Visits: the clicks of one user without a long pause between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.session import saved

USER = ("client", "account_id", "user_id")
LONGEST_PAUSE = dt.timedelta(minutes=30)
#: Clicks are put in order within slots of time that are this many times the longest pause.
PAUSES_IN_SLOT = 24


def user_sessions(events: DataFrame, pause: dt.timedelta = LONGEST_PAUSE) -> DataFrame:
    """One row per session: its first and last click, its different events and its different modules.

    A click more than ``pause`` after the user's last one starts a new session.  Clicks without a
    user or a time belong to none; a null account is an account of its own.

    A monitoring user can click more than all others together, so clicks are put in order within
    slots of time only, which is the one time that they are all shuffled.  Most sessions lie within a slot
    and are complete then.  Only those so close to an edge that they may run on are joined and counted
    again, from the different events and modules of each part.
    """
    longest = max(pause // dt.timedelta(microseconds=1), 0)
    length = max(PAUSES_IN_SLOT * longest, 3_600_000_000)
    at = F.unix_micros("event_ts")
    clicks = events.where("user_id IS NOT NULL AND event_ts IS NOT NULL").select(*USER, "event_id", "module", at.alias("at"))

    def first_of_run(order: Window, start: str, last: str):
        """The start of the run that a row belongs to."""
        before = F.lag(last).over(order)
        starts = F.when(before.isNull() | (F.col(start) - before > longest), F.col(start))
        return starts, lambda name: F.last(name, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))

    clicks = clicks.withColumn("slot", F.floor(F.col("at") / F.lit(length)))
    starts, carried = first_of_run(Window.partitionBy(*USER, "slot").orderBy("at"), "at", "at")
    clicks = clicks.withColumn("opens", starts).withColumn("part", carried("opens"))
    parts = clicks.groupBy(*USER, "slot", "part").agg(
        F.max("at").alias("last"), F.collect_set("event_id").alias("event_ids"), F.collect_set("module").alias("module_names")
    )
    runs_on = (F.col("part") - F.col("slot") * length < longest) | ((F.col("slot") + 1) * length - F.col("last") <= longest)
    counts = F.size("event_ids").cast("long").alias("events"), F.size("module_names").cast("long").alias("modules")
    values = [F.when(runs_on, F.col(c)).alias(c) for c in ("event_ids", "module_names")]
    parts = saved(parts.select(*USER, "part", "last", *counts, *values), "session_parts")
    complete = parts.where("event_ids IS NULL").select(*USER, F.col("part").alias("session"), "last", "events", "modules")

    # a user has at most two such parts in a slot, however many the clicks
    parts = parts.where("event_ids IS NOT NULL").select(*USER, "part", "last", "event_ids", "module_names")
    starts, carried = first_of_run(Window.partitionBy(*USER).orderBy("part"), "part", "last")
    chained = parts.select(*USER, "part", "last").withColumn("opens", starts).withColumn("session", carried("opens"))
    chained = chained.select(*[F.col(c).alias(f"of_{c}") for c in (*USER, "part")], "session")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in (*USER, "part")]
    null = F.lit(None)
    events_and_modules = F.concat(
        F.transform("event_ids", lambda e: F.struct(e.alias("event_id"), null.cast("string").alias("module"))),
        F.transform("module_names", lambda m: F.struct(null.cast("long").alias("event_id"), m.alias("module"))),
    )
    joined = parts.join(chained, same).select(*USER, "session", "last", F.inline_outer(events_and_modules)).groupBy(*USER, "session").agg(
        F.max("last").alias("last"), F.count_distinct("event_id").alias("events"), F.count_distinct("module").alias("modules")
    )
    return complete.unionByName(joined).select(
        *USER, F.timestamp_micros("session").alias("session_start"), F.timestamp_micros("last").alias("session_end"), "events", "modules"
    )
