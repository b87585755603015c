"""Data-quality and monitoring reports per client-day of the event history.

All of them aggregate with algebraic functions (count, sum, min, max) after map-side
partial aggregation, so a client-day holding a large share of all rows is reduced on each
executor before it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import DEFAULT_RETENTION_DAYS, as_date
from usagelens.functions.dates import utc_midnight
from usagelens.operators.filters import filter_expired

DAY_KEYS = ("client", "event_date")


def duplicate_delivery_report(events: DataFrame) -> DataFrame:
    """Repeated rows and re-delivered events per client-day.

    ``repeated_rows`` is rows minus distinct whole rows (nulls equal); ``redelivered_events``
    counts event ids seen under two or more files of the same client-day.  Rows are counted by
    event id first; whole rows are compared only where an id repeats.
    """
    keys = [*DAY_KEYS, "event_id"]
    per_event = events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), (F.min("file_path") < F.max("file_path")).alias("redelivered")
    )
    again = per_event.where("rows > 1").select(*[F.col(c).alias(f"again_{c}") for c in keys])
    same = [F.col(c).eqNullSafe(F.col(f"again_{c}")) for c in keys]
    whole = events.join(again, same, "left_semi").groupBy(*events.columns).agg((F.count(F.lit(1)) - 1).alias("repeats"))
    counts = per_event.groupBy(*DAY_KEYS).agg(
        F.sum("rows").alias("rows"),
        F.count("event_id").alias("distinct_events"),
        F.lit(0).cast("long").alias("repeated_rows"),
        F.count_if("redelivered").alias("redelivered_events"),
    )
    repeats = whole.groupBy(*DAY_KEYS).agg(F.sum("repeats").alias("repeated_rows"))
    both = counts.unionByName(repeats, allowMissingColumns=True)
    return both.groupBy(*DAY_KEYS).agg(*[F.sum(c).alias(c) for c in counts.columns[2:]])


def late_event_report(events: DataFrame) -> DataFrame:
    """How far event times stray from their day folder, per client-day.

    ``late``: before 00:00 UTC of the folder day; ``ahead``: at or after 00:00 UTC of the
    next day; ``max_late_hours``: the largest gap of a late row, in hours.
    """
    start = utc_midnight("event_date")
    end = utc_midnight(F.date_add("event_date", 1))
    ts = F.col("event_ts")
    is_late = ts < start
    gap_hours = (F.unix_micros(start) - F.unix_micros(ts)) / F.lit(3_600_000_000.0)
    return events.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ts.isNull(), F.lit(1))).alias("null_ts"),
        F.count(F.when(is_late, F.lit(1))).alias("late"),
        F.count(F.when(ts >= end, F.lit(1))).alias("ahead"),
        F.max(F.when(is_late, gap_hours)).cast("double").alias("max_late_hours"),
    )


def history_partition_inventory(events: DataFrame) -> DataFrame:
    """Rows, distinct files and event-time range per client-day."""
    return events.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_path").alias("files"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def expired_client_days(events: DataFrame, as_of, retention_days: int = DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Client-days older than the retention, with their row counts: what must be deleted."""
    return filter_expired(events, as_of, retention_days).groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("rows"))


def history_expiry_plan(events: DataFrame, as_of, retention_days: int = DEFAULT_RETENTION_DAYS) -> DataFrame:
    """What a rewrite of the history would ``drop`` and ``keep``, per client-day, with row counts."""
    start = as_date(as_of) - dt.timedelta(days=int(retention_days))
    days = events.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    action = F.when(F.col("event_date") < F.lit(start), "drop").otherwise("keep")
    return days.select(*DAY_KEYS, action.alias("action"), "rows")


def history_gaps(
    events: DataFrame, landed: DataFrame, as_of, retention_days: int = DEFAULT_RETENTION_DAYS
) -> DataFrame:
    """Stretches of days without data per client, and how many of them landed events could fill.

    A client's history is looked at from its first day with data, or from the start of the
    retained year if that is later, to the day before the run date.  Every step works on
    distinct client-days, at most one for each client and calendar day.
    """
    t = F.lit(as_date(as_of))
    days = events.where(F.col("event_date") < t).select(*DAY_KEYS).distinct()
    following = F.lead("event_date").over(Window.partitionBy("client").orderBy("event_date"))
    gaps = days.select(
        "client",
        F.greatest(F.date_add("event_date", 1), F.date_sub(t, retention_days)).alias("gap_from"),
        F.date_sub(F.coalesce(following, t), 1).alias("gap_to"),
    ).where("gap_from <= gap_to")
    missing = gaps.withColumn("event_date", F.explode(F.sequence("gap_from", "gap_to")))
    fillable = landed.select(*DAY_KEYS).distinct().withColumn("landed", F.lit(True))
    return missing.join(fillable, list(DAY_KEYS), "left").groupBy("client", "gap_from", "gap_to").agg(
        F.count(F.lit(1)).alias("days"), F.count("landed").alias("landed_days")
    )


def pending_client_days(landing: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """Client-days with landed files waiting, and what the history holds for them.

    ``landing`` has ``file_path, client, event_date`` (valid folders only); ``events`` is the
    history with the same columns.  The history is first narrowed to the client-days that
    have landed files (a semi join, which prunes partitions of a partitioned history), so
    the work follows the size of the landing, not of the year.
    """
    pairs = landing.select(*DAY_KEYS).distinct()
    relevant = events.join(pairs, list(DAY_KEYS), "left_semi")
    history_rows = relevant.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("history_rows"))
    known_paths = relevant.select("file_path").distinct().withColumn("in_history", F.lit(True))
    files = landing.select("file_path", *DAY_KEYS).join(known_paths, "file_path", "left")
    per_day = files.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("in_history"), F.lit(1))).alias("redelivered_files"),
    )
    return (
        per_day.join(history_rows, list(DAY_KEYS), "left")
        .select(
            *DAY_KEYS,
            "files",
            "redelivered_files",
            F.coalesce("history_rows", F.lit(0)).cast("long").alias("history_rows"),
            (F.col("event_date") < F.lit(as_date(as_of))).alias("due"),
        )
    )


def field_presence_by_day(objects: DataFrame) -> DataFrame:
    """Which top-level keys the event objects of each client-day hold, and how often.

    ``objects`` has ``client, event_date, content`` (one JSON object per row).  Each object
    contributes its keys plus one null marker, so totals and per-key counts come from a
    single aggregation; a window over the small result spreads the total to every key.
    """
    keys = F.array_distinct(F.json_object_keys("content"))
    tagged = objects.select(*DAY_KEYS, F.explode(F.concat(keys, F.array(F.lit(None).cast("string")))).alias("field"))
    counts = tagged.groupBy(*DAY_KEYS, "field").agg(F.count(F.lit(1)).alias("objects"))
    per_day = Window.partitionBy(*DAY_KEYS)
    with_total = counts.withColumn("total", F.max(F.when(F.col("field").isNull(), F.col("objects"))).over(per_day))
    return with_total.where(F.col("field").isNotNull()).select(*DAY_KEYS, "field", "objects", "total")
