"""Constants and declared schemas shared by the whole library."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Reporting windows, in days, that every usage metric is computed for.
DEFAULT_WINDOWS: tuple[int, ...] = (1, 3, 7, 14, 30, 90, 180, 365)

# How many days of history are kept before the run date.
DEFAULT_RETENTION_DAYS = 365

# Run date used when a job is not given one explicitly.
DEFAULT_AS_OF = dt.date(2026, 2, 1)

# Payload fields of an event that the metrics group and count.
PAYLOAD_COLUMNS = ("account_id", "user_id", "module", "activity")

# Canonical event-history row: where it came from, the day it belongs to and its payload.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("client", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("module", T.StringType()),
        T.StructField("activity", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("file_path", T.StringType()),
    ]
)
HISTORY_COLUMNS = tuple(f.name for f in HISTORY_SCHEMA.fields)

# Keys of a JSON event object that ingestion reads; every value is first taken as text so
# that a wrongly typed value never turns a well-formed object into a malformed one.
EVENT_JSON_KEYS = ("event_id", "user_id", "account_id", "module", "activity", "ts")

# Columns of the saved CSV history, in the order its header lists them.
SNAPSHOT_COLUMNS = ("account_id", "activity", "module", "user_id", "date", "client", "to_date")

# Long-form usage report.
REPORT_COLUMNS = ("client", "window_days", "metric", "account_id", "user_id", "module", "value")

# Metric names used in the long-form report and as report folder names.
METRIC_ACTIVITIES = "activities"
METRIC_MODULES = "modules"
METRIC_UNIQUES = "uniques"


def as_date(value) -> dt.date:
    """Accept a date, datetime or ISO ``yyyy-MM-dd`` string and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def check_windows(windows, retention_days: int = DEFAULT_RETENTION_DAYS) -> tuple[int, ...]:
    """Validate a window list: positive whole days, none longer than the retention."""
    out = tuple(sorted({int(n) for n in windows}))
    if not out:
        raise ValueError("at least one window is required")
    if out[0] < 1:
        raise ValueError(f"windows must be at least one day long, got {out[0]}")
    if out[-1] > retention_days:
        raise ValueError(f"window of {out[-1]} days is longer than the {retention_days}-day retention")
    return out
