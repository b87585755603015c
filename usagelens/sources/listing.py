"""Which clients and client-days have data.

Listings are computed from the data's own paths as a distributed ``distinct``, instead of
walking folders on the driver, and only valid day folders count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.config import as_date
from usagelens.functions.paths import client_folder, day_folder, folder_date
from usagelens.session import glob_matches


def _client_days(paths: DataFrame) -> DataFrame:
    return paths.select(
        client_folder("file_path").alias("client"),
        folder_date(day_folder("file_path")).alias("event_date"),
    ).where(F.col("event_date").isNotNull())


def stored_files(spark: SparkSession, root: str) -> DataFrame:
    """``file_path`` of every minute file under ``<root>/<client>/<day>/``, for the listings below.

    Spark lists the folders in parallel, and no file is opened.  A tree without files gives no rows.
    """
    pattern = f"{root.rstrip('/')}/*/*/*"
    if not glob_matches(spark, pattern):
        return spark.createDataFrame([], "file_path STRING")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(F.col("path").alias("file_path"))


def list_clients(*path_frames: DataFrame) -> DataFrame:
    """Distinct client names of valid day folders, exactly as written."""
    frames = [_client_days(p.select("file_path")).select("client") for p in path_frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def list_client_dates(*path_frames: DataFrame, first_day, last_day) -> DataFrame:
    """Distinct ``(client, event_date)`` with data in ``[first_day, last_day]``."""
    lo, hi = as_date(first_day), as_date(last_day)
    frames = [
        _client_days(p.select("file_path")).where(F.col("event_date").between(F.lit(lo), F.lit(hi)))
        for p in path_frames
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()
