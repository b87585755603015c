"""The CSV history saved by an earlier run.

Two entry points: :func:`parse_snapshot_lines` for a table of ``(file_path, line_no,
line)`` and :func:`read_snapshot_csv` for headed CSV files on storage.  Both keep
well-formed rows, drop malformed ones, and return every column as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.config import SNAPSHOT_COLUMNS
from usagelens.functions import csvline

# Options that make Spark's CSV reader keep padding and read doubled quotes as RFC 4180
# does.  The reader turns an empty unquoted field into the null marker and then any field
# equal to the marker into null; a marker that cannot occur in text (a NUL character)
# therefore keeps a quoted empty field as the empty string.  Column pruning should be off
# (see usagelens.session) so that which rows are dropped as malformed does not depend on
# the columns selected.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",  # a quoted value may hold line breaks
}


def snapshot_schema(columns=SNAPSHOT_COLUMNS) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def parse_snapshot_lines(lines: DataFrame, columns=SNAPSHOT_COLUMNS) -> DataFrame:
    """Rows of CSV files given line by line.

    Line 1 of each file is its header and names the columns; a file without one has the
    standard columns.  Every other line is parsed on its own; it yields a row only when it is
    well formed and has as many fields as its header.
    """
    parsed = lines.where(csvline.is_well_formed("line")).select("file_path", "line_no", csvline.fields("line").alias("f"))
    named = F.transform("f", lambda name: F.trim(name)).alias("names")
    headers = parsed.where("line_no = 1").select("file_path", named).dropDuplicates(["file_path"])
    rows = parsed.where("line_no > 1").join(headers, "file_path", "left")
    rows = rows.select("f", F.coalesce("names", F.array(*[F.lit(c) for c in columns])).alias("names"))
    return rows.where(F.size("f") == F.size("names")).select(
        *[F.get("f", F.array_position("names", c).cast("int") - 1).alias(c) for c in columns]
    )


def read_snapshot_csv(spark: SparkSession, path: str, columns=SNAPSHOT_COLUMNS) -> DataFrame:
    """Read headed CSV files with Spark's codec, dropping malformed rows."""
    reader = spark.read.schema(snapshot_schema(columns)).option("mode", "DROPMALFORMED")
    for k, v in CSV_OPTIONS.items():
        if v is not None:
            reader = reader.option(k, v)
    return reader.csv(path)
