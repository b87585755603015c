"""Streaming inputs: raw minute files in a folder tree, or a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.paths import decode_uri_path


def minute_file_stream(spark: SparkSession, root: str, max_files_per_trigger: int = 10_000) -> DataFrame:
    """New minute files under ``<root>/<client>/<day>/`` as ``(file_path, body, modified_ts)``.

    Spark's file source takes files in modification-time order and remembers which it has
    seen in the checkpoint, so a file is read once however late it arrives.
    """
    raw = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(f"{root.rstrip('/')}/*/*/*")
    )
    return raw.select(
        decode_uri_path(F.col("_metadata.file_path")).alias("file_path"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("modified_ts"),
    )


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_bytes_per_trigger: int = 8 << 30) -> DataFrame:
    """A table folder (``<name>.parquet`` files) read as a stream of its files.

    Every micro-batch has a fixed cost, so batches are bounded by their size and not by their
    number of files: a table in many small part files takes no more batches than one in a few.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    # a pattern matches a single file as well as a folder of part files
    pattern = f"{tables_dir.rstrip('/')}/{name}.parque[t]"
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(pattern)
    )
