"""Compaction of many small minute files into a columnar table by client and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.config import HISTORY_COLUMNS, HISTORY_SCHEMA
from usagelens.sinks.layout import balanced_for_write

PARTITION_COLUMNS = ("client", "event_date")


def write_compacted(events: DataFrame, path: str) -> None:
    """Write parsed events as Parquet partitioned by client and day.

    Rows are range-partitioned by client-day, so each client-day gets a few files instead
    of one per minute, and a very large client-day is split over several tasks.
    Only the client-days present are replaced, so re-running a compaction for some days
    leaves the others alone.
    """
    df = balanced_for_write(events.select(*HISTORY_COLUMNS), PARTITION_COLUMNS, ("event_id",))
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS)
