"""Raw minute files: reading, framing, parsing, validation and quarantine.

The input is a DataFrame of files with ``file_path`` and ``body`` (the file's UTF-8 text)
and optionally ``modified_ts``.  :func:`read_minute_files` builds it from a folder tree;
a table of landed files can be used as is.  Each file is processed within its own row, so
parsing scales with the number of files and never groups a client's data into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.config import HISTORY_COLUMNS, PAYLOAD_COLUMNS, as_date
from usagelens.functions import jsonunits as J
from usagelens.functions.paths import client_folder, day_folder, decode_uri_path, folder_date
from usagelens.session import glob_matches

QUARANTINE_COLUMNS = ("file_path", "line_no", "reason", "content")
VALIDATION_COLUMNS = ("file_path", "client", "day_folder", "framing", "status", "events", "bad_units")


def read_minute_files(spark: SparkSession, root: str, clients=None, days=None) -> DataFrame:
    """Read minute files under ``<root>/<client>/<day>/`` as ``(file_path, body, modified_ts)``.

    Only the listed clients and days are globbed when given, so a daily run lists one day
    of folders instead of the whole year.  Each file becomes one row (``wholetext``); the
    path is decoded back to the names written on storage.  Days without files give no rows.
    """
    client_glob = "*" if not clients else "{" + ",".join(_glob_escape(c) for c in clients) + "}"
    day_glob = "*" if not days else "{" + ",".join(as_date(d).isoformat() for d in days) + "}"
    pattern = f"{root.rstrip('/')}/{client_glob}/{day_glob}/*"
    if not glob_matches(spark, pattern):
        return spark.createDataFrame([], "file_path STRING, body STRING, modified_ts TIMESTAMP")
    raw = spark.read.option("wholetext", "true").text(pattern)
    return raw.select(
        decode_uri_path(F.col("_metadata.file_path")).alias("file_path"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("modified_ts"),
    )


def _glob_escape(name: str) -> str:
    return "".join("\\" + ch if ch in "{}[]*?,\\" else ch for ch in name)


def with_units(files: DataFrame, texts: bool = False) -> DataFrame:
    """Add ``client``, ``day_folder``, ``event_date`` (null if invalid), ``framing`` and ``units``."""
    return (
        files.withColumn("client", client_folder("file_path"))
        .withColumn("day_folder", day_folder("file_path"))
        .withColumn("event_date", folder_date(F.col("day_folder")))
        .withColumn("framing", J.framing("body"))
        .withColumn("units", J.units("body", "framing", texts))
    )


def parsed_units(files: DataFrame, carry=()) -> DataFrame:
    """Events and bad content of files in valid day folders, one row each, from one parse.

    :func:`events_of` and :func:`bad_units` take their rows from it.  ``carry`` names columns of the files to keep.
    """
    df = with_units(files).where(F.col("event_date").isNotNull())
    unit = df.select(*carry, "client", "event_date", "file_path", "framing", F.explode("units").alias("u"))
    # the text of an event is in its fields by now
    return unit.select(*carry, "client", "event_date", "file_path", "framing", "u.unit_no", "u.ok", "u.parsed", F.when(~F.col("u.ok"), F.col("u.content")).alias("content"))


def events_of(units: DataFrame) -> DataFrame:
    """Typed event rows, in the history's columns.

    Keys missing or null give null; numbers in text fields keep their decimal text;
    ``event_ts`` is the ``ts`` text read as a UTC instant.  Values are not trimmed or
    case-folded.
    """
    texts = [F.col(f"parsed.{c}") for c in PAYLOAD_COLUMNS]
    event_id = F.expr("try_cast(parsed.event_id AS BIGINT)").alias("event_id")
    rows = units.where("ok").select("client", "event_date", event_id, *texts, J.utc_instant(F.col("parsed.ts")).alias("event_ts"), "file_path")
    return rows.select(*HISTORY_COLUMNS)


def bad_units(units: DataFrame) -> DataFrame:
    """Content that could not be parsed, one row per bad line or unparsable array."""
    reason = F.when(F.col("framing") == J.FRAMING_ARRAY, F.lit("unparsable_array")).otherwise(F.lit("bad_line"))
    return units.where("NOT ok").select("file_path", F.col("unit_no").alias("line_no"), reason.alias("reason"), "content")


def parse_events(files: DataFrame) -> DataFrame:
    """The events of files in valid day folders (see :func:`events_of`)."""
    return events_of(parsed_units(files))


def event_objects(files: DataFrame, valid_folders_only: bool = True) -> DataFrame:
    """Raw JSON text of every event object, with ``file_path``, ``client`` and ``event_date``."""
    df = with_units(files, texts=True)
    if valid_folders_only:
        df = df.where(F.col("event_date").isNotNull())
    return df.select(
        "file_path",
        "client",
        "event_date",
        F.explode(F.filter("units", lambda u: u.getField("ok"))).alias("u"),
    ).select("file_path", "client", "event_date", F.col("u.content").alias("content"))


def quarantine(files: DataFrame) -> DataFrame:
    """What :func:`bad_units` finds in the files; those in invalid folders and empty ones are not quarantined."""
    return bad_units(parsed_units(files))


def validate(files: DataFrame) -> DataFrame:
    """One row per file: framing, event count, bad units and a status.

    Status, in order of precedence: ``bad_folder`` (day folder is not a date), ``empty``,
    ``unparsable`` (no event, some bad unit), ``partial`` (both), otherwise ``ok``.
    Computed within each file's row: no shuffle.
    """
    df = with_units(files)
    events = F.size(F.filter("units", lambda u: u.getField("ok"))).cast("long")
    bad = F.size(F.filter("units", lambda u: ~u.getField("ok"))).cast("long")
    df = df.withColumn("events", events).withColumn("bad_units", bad)
    status = (
        F.when(F.col("event_date").isNull(), F.lit("bad_folder"))
        .when(F.col("framing") == J.FRAMING_EMPTY, F.lit("empty"))
        .when((F.col("events") == 0) & (F.col("bad_units") > 0), F.lit("unparsable"))
        .when((F.col("events") > 0) & (F.col("bad_units") > 0), F.lit("partial"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("status", status).select(*VALIDATION_COLUMNS)


def files_of_day(files: DataFrame, client: str, day) -> DataFrame:
    """The files of one client's one day folder; names match exactly."""
    return files.where(
        (client_folder("file_path") == F.lit(client)) & (day_folder("file_path") == F.lit(as_date(day).isoformat()))
    )


def files_of_date_range(files: DataFrame, first_day, last_day) -> DataFrame:
    """The files of every client's valid day folders in ``[first_day, last_day]``."""
    day = folder_date(day_folder("file_path"))
    return files.where(day.between(F.lit(as_date(first_day)), F.lit(as_date(last_day))))
