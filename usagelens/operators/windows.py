"""Reporting windows: tagging rows with the windows that contain them, and coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.config import DEFAULT_WINDOWS, as_date, check_windows
from usagelens.functions.dates import in_trailing_window, windows_containing


def assign_windows(
    df: DataFrame, as_of, windows=DEFAULT_WINDOWS, bounds: str = "default", day_col: str = "event_date"
) -> DataFrame:
    """One row per input row and window holding its day, with ``window_days`` and ``window_start``.

    Rows are first restricted to the longest window, then exploded only into the windows
    that contain them (no join with a window table).
    """
    t = as_date(as_of)
    ws = check_windows(windows)
    inside = df.where(in_trailing_window(day_col, t, ws[-1], bounds))
    tagged = inside.withColumn("window_days", F.explode(windows_containing(day_col, t, ws, bounds)))
    return tagged.withColumn("window_start", F.date_sub(F.lit(t), F.col("window_days")))


def window_coverage(df: DataFrame, as_of, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Days with data for every client (with any valid data) and window.

    Distinct ``(client, day)`` pairs are computed first (map-side pre-aggregated), then each
    client's days are counted per window in one small aggregation; clients without data
    in a window get 0.
    """
    t = as_date(as_of)
    ws = check_windows(windows)
    days = df.select("client", "event_date").distinct()
    age = F.datediff(F.lit(t), F.col("event_date"))
    counts = days.groupBy("client").agg(
        *[F.count(F.when((age >= 1) & (age <= n), F.lit(1))).alias(f"w{n}") for n in ws]
    )
    pairs = F.array(*[F.struct(F.lit(n).alias("window_days"), F.col(f"w{n}").alias("days_with_data")) for n in ws])
    return counts.select("client", F.inline(pairs)).select(
        "client", F.col("window_days").cast("int"), F.col("days_with_data").cast("long")
    )


def window_start(as_of, days: int) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=int(days))
