"""Event rows that already carry their minute file's path.

The client and the day of an event always come from its file's folders, never from its
payload.  Rows whose day folder is not a real date are not events of any day and are left
out of every history-based computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.config import HISTORY_COLUMNS
from usagelens.functions.paths import client_folder, day_folder, folder_date


def tag_date_folder(events: DataFrame, name: str = "date_str") -> DataFrame:
    """Add the day-folder name exactly as written."""
    return events.withColumn(name, day_folder("file_path"))


def tag_client(events: DataFrame, name: str = "client") -> DataFrame:
    """Add the client-folder name exactly as written (not decoded, trimmed or folded)."""
    return events.withColumn(name, client_folder("file_path"))


def parse_event_date(events: DataFrame, name: str = "event_date") -> DataFrame:
    """Add the folder day as a date and drop rows whose folder is not a date."""
    return events.withColumn(name, folder_date(day_folder("file_path"))).where(F.col(name).isNotNull())


def valid_events(events: DataFrame) -> DataFrame:
    """Events of valid day folders, with ``client`` and ``event_date`` added."""
    return parse_event_date(tag_client(events))


def as_history(events: DataFrame) -> DataFrame:
    """Canonical history rows (client, event_date, event_id, payload, event_ts, file_path)."""
    return valid_events(events).select(*HISTORY_COLUMNS)
