"""Stored tables that are replaced as a whole, so that readers only ever see a complete version.

A table's folder has two places. A new version goes to the one that is not in use, and
counts from the moment its marker file exists. Tables written together are marked together,
after the last of them is complete: a job that stops before leaves all of them as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLACES = ("a", "b")
MARKER = "_version-"


def _versions(spark: SparkSession, path: str) -> dict[str, int]:
    """The version number in each complete place of the table at ``path``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/{MARKER}*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or ()
    return {f.getPath().getParent().getName(): int(f.getPath().getName()[len(MARKER) :]) for f in found}


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def is_stored(spark: SparkSession, path: str) -> bool:
    return bool(_versions(spark, path))


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(f"{path}/{max(versions, key=versions.get)}")


def replace_tables(spark: SparkSession, tables: dict[str, DataFrame], partition_by: dict[str, str] | None = None) -> None:
    """Write a new version of each table (path to rows), then switch all of them to it.

    The rows may come from the version in use. A table in ``partition_by`` gets one folder
    for each value of its column, and a large value is spread over several tasks.
    """
    markers = []
    for path, df in tables.items():
        versions = _versions(spark, path)
        used = max(versions, key=versions.get, default=PLACES[1])
        place = f"{path}/{PLACES[1 - PLACES.index(used)]}"
        column = (partition_by or {}).get(path)
        writer = (df.hint("rebalance", column) if column else df).write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "static")  # empties the place, its old marker too
        (writer.partitionBy(column) if column else writer).parquet(place)
        markers.append(f"{place}/{MARKER}{max(versions.values(), default=0) + 1}")
    for marker in markers:
        file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(marker)
        file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(file).close()
