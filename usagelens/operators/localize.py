"""Days in each client's own time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions.dates import local_date

UTC = "UTC"


def localize_event_date(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``time_zone`` (the client's zone, 'UTC' when unknown) and ``local_date``.

    ``zones`` has one row per client (``client, time_zone``), matched by exact name.  It is
    broadcast when its size check passes.  ``local_date`` is the calendar date of the UTC
    instant ``event_ts`` in that zone, daylight saving and odd offsets included; null when
    ``event_ts`` is null.
    """
    z = zones.select("client", F.col("time_zone").alias("_zone"))
    joined = events.join(z, "client", "left")
    tz = F.coalesce(F.col("_zone"), F.lit(UTC))
    return (
        joined.withColumn("time_zone", tz)
        .withColumn("local_date", F.when(F.col("event_ts").isNotNull(), local_date("event_ts", tz)))
        .drop("_zone")
    )


def events_by_local_day(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Events re-dated to their client's local day; rows without ``event_ts`` are dropped."""
    localized = localize_event_date(events.where(F.col("event_ts").isNotNull()), zones)
    return localized.withColumn("event_date", F.col("local_date")).drop("local_date", "time_zone")
