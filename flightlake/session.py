"""Session-level helpers: where to put intermediate tables and how to keep them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library is planned against; callers apply them to their own session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables, as the session names it.

    Uses the SparkContext checkpoint folder, falling back to ``spark.checkpoint.dir``.
    A session running in local mode (one machine) without either gets a new temporary
    folder; on a cluster the setting is required, because a machine-local folder would
    not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flightlake-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder for intermediate tables: set spark.checkpoint.dir "
        "(or SparkContext.setCheckpointDir) to a folder every executor can reach."
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for a table this run writes itself."""
    return f"{shared_dir(spark)}/flightlake-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Cuts the lineage: later actions read the stored rows instead of recomputing them,
    and a lost executor costs a re-read, never a different answer. The table is deleted
    when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, its lineage cut.

    Spark removes the files when nothing refers to them any more, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
