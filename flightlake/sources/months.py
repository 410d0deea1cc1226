"""Tables of monthly records that are brought up to date batch by batch.

A batch writes the months it touches anew, each to a folder of its own beside the earlier ones,
so its cost depends on those months and not on the table. It counts from the moment its marker
exists: a batch that stops before leaves the table as it was, and doing it again replaces
what it has written. Tables changed together may share the markers of one of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch_id"
MARKER = "_complete-"
Month = tuple[int | None, int | None]


def _paths(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or ()
    return [f.getPath().toString() for f in found]


def _folder(month: Month) -> str:
    year, number = ("__HIVE_DEFAULT_PARTITION__" if part is None else part for part in month)
    return f"year={year}/month={number}"


def _completed(spark: SparkSession, table: str) -> set[int]:
    return {int(path.rpartition(MARKER)[2]) for path in _paths(spark, f"{table}/{MARKER}*")}


def _read(spark: SparkSession, table: str, schema: StructType, batches: set[int], months: list[Month] | None = None) -> DataFrame:
    """The rows of ``months`` (all by default) as ``batches`` left them: the newest of their folders for each month."""
    wanted = "year=*/month=*" if months is None else "{" + ",".join(map(_folder, months)) + "}"
    newest: dict[str, int] = {}
    for path in _paths(spark, f"{table}/{wanted}/{BATCH}=*") if months != [] else ():
        month, _, batch = path.rpartition(f"/{BATCH}=")
        if int(batch) in batches:
            newest[month] = max(int(batch), newest.get(month, 0))
    if not newest:
        return spark.createDataFrame([], schema)
    folders = [f"{month}/{BATCH}={batch}" for month, batch in newest.items()]
    return spark.read.schema(schema).option("basePath", table).parquet(*folders).select(*schema.names)


def _write(rows: DataFrame, batch_id: int, table: str) -> None:
    writer = rows.withColumn(BATCH, F.lit(batch_id)).write.partitionBy("year", "month", BATCH)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)


def complete(spark: SparkSession, table: str, batch_id: int) -> None:
    """Let the batch count in ``table`` and in all tables that share its markers."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/{MARKER}{batch_id}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()


def upsert_months(
    batch: DataFrame, batch_id: int, table: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge ``batch`` into the months it touches; ``merge`` gets their stored and new rows and returns those to keep.

    Batch ids must rise, and the same id must stand for the same rows. Rows without year or month are left out.
    """
    spark = batch.sparkSession
    dated = batch.where("year is not null and month is not null")
    months = [(r.year, r.month) for r in dated.select("year", "month").distinct().collect()]
    if months:
        earlier = {done for done in _completed(spark, table) if done < batch_id}
        held = _read(spark, table, schema, earlier, months)
        _write(merge(held.unionByName(dated.select(*schema.names))), batch_id, table)
    complete(spark, table, batch_id)


def next_batch(spark: SparkSession, table: str) -> int:
    """An id above those of all batches, so that nothing a stopped one has left behind ever counts."""
    written = (int(path.rpartition("=")[2]) for path in _paths(spark, f"{table}/year=*/month=*/{BATCH}=*"))
    return 1 + max((*written, *_completed(spark, table)), default=-1)


def replace_months(rows: DataFrame, months: list[Month], batch_id: int, table: str) -> None:
    """Write ``rows`` as all that ``months`` hold once the batch is complete; a month without rows is empty then."""
    spark = rows.sparkSession
    _write(rows.hint("rebalance", "year", "month"), batch_id, table)
    for month in months:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/{_folder(month)}/{BATCH}={batch_id}")
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def read_batch(spark: SparkSession, table: str, schema: StructType, batch_id: int) -> DataFrame:
    """What one batch has written, complete or not."""
    return _read(spark, table, schema, {batch_id})


def read_months(
    spark: SparkSession, table: str, schema: StructType, months: list[Month] | None = None, markers: str | None = None
) -> DataFrame:
    """The table, or some of its months, as its complete batches left it; empty before the first.

    ``markers`` is the table whose markers count, if not its own.
    """
    return _read(spark, table, schema, _completed(spark, markers or table), months)
