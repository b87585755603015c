"""Session settings and the shared work folder.

Jobs that write (history, reports, exports, streaming checkpoints) put their outputs under
the folder the cluster names in ``spark.checkpoint.dir``, which must be on shared storage
so that any executor can read what another wrote and a restarted job finds its progress.
A folder of our own is set only when none is configured and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library is designed for.  Adaptive execution re-plans joins from runtime
# sizes (broadcasting only what turns out to be small), splits skewed join partitions,
# and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.csv.parser.columnPruning.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or from ``spark.checkpoint.dir``.  When neither is set
    and Spark runs in local mode (tests, a laptop), a fresh local folder is made and set.
    On a cluster an unset folder is an error: a machine-local folder would be lost with
    its machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="usagelens-checkpoint-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a path pattern."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
    return [status.getPath().toString() for status in statuses or []]


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path pattern."""
    return bool(matching_paths(spark, pattern))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run's outputs under the checkpoint root."""
    return f"{checkpoint_root(spark)}/usagelens/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh work folder, and read back.

    Cuts the lineage like a checkpoint.  A checkpoint keeps plain rows, though, which take many times
    the space of compressed columns, and readers of a few columns would still read all of them.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
