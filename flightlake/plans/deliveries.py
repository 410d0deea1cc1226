"""Deliveries loaded, replaced and withdrawn in stored bronze and silver statistics.

Both tables are kept by month. A repeated row has the year and month of its original, so each
month can be cleaned by itself, and a delivery costs as much as the months that it touches,
however many others are stored. Bronze and silver change together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.operators.clean import clean_statistics
from flightlake.plans.layers import Layout
from flightlake.schemas import RAW_COLUMNS, RAW_SCHEMA, SILVER_COLUMNS, STATS_SCHEMA
from flightlake.sources import months

TABLE = "statistics_by_month"
SILVER_SCHEMA = T.StructType(
    [T.StructField(f.name, T.IntegerType() if f.name == "arr_flights" else f.dataType) for f in STATS_SCHEMA]
    + [T.StructField("date", T.DateType())]
)


def read_bronze(spark: SparkSession, layout: Layout, only: list[months.Month] | None = None) -> DataFrame:
    """The delivered rows as they came, of all months or ``only`` some."""
    return months.read_months(spark, layout.path("bronze", TABLE), RAW_SCHEMA, only)


def read_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """The cleaned statistics of all deliveries that bronze holds."""
    silver, bronze = layout.path("silver", TABLE), layout.path("bronze", TABLE)
    return months.read_months(spark, silver, SILVER_SCHEMA, markers=bronze)


def _replace(spark: SparkSession, layout: Layout, files: DataFrame, rows: DataFrame) -> None:
    """Let ``rows`` take the place of everything that the deliveries in ``files`` brought."""
    named = files.select(F.col("source_file").alias("_file")).distinct()
    of_these = F.col("source_file").eqNullSafe(F.col("_file"))
    stored = read_bronze(spark, layout).select("year", "month", "source_file").join(named, of_these, "left_semi")
    touched = stored.select("year", "month").union(rows.select("year", "month")).distinct()
    only = [(r.year, r.month) for r in touched.collect()]
    if not only:
        return
    kept = read_bronze(spark, layout, only).join(named, of_these, "left_anti").unionByName(rows.select(*RAW_COLUMNS))
    bronze, silver = layout.path("bronze", TABLE), layout.path("silver", TABLE)
    batch_id = months.next_batch(spark, bronze)
    months.replace_months(kept, only, batch_id, bronze)
    cleaned = clean_statistics(months.read_batch(spark, bronze, RAW_SCHEMA, batch_id)).select(*SILVER_COLUMNS)
    months.replace_months(cleaned, only, batch_id, silver)
    months.complete(spark, bronze, batch_id)


def load_deliveries(spark: SparkSession, layout: Layout, rows: DataFrame) -> None:
    """Add the delivered ``rows`` to bronze and silver.

    A delivery, known by its ``source_file``, that is stored already is replaced by its new
    rows, so loading it again changes nothing. One load at a time: two at once may undo each other.
    """
    _replace(spark, layout, rows, rows)


def withdraw_delivery(spark: SparkSession, layout: Layout, source_file: str | None) -> None:
    """Take a delivery out of bronze and silver as if it had never arrived.

    A row that another delivery brought too stays, and so do the other versions of a record
    that this one corrected. Withdrawing it again changes nothing, loading it again restores it.
    """
    _replace(spark, layout, spark.createDataFrame([(source_file,)], "source_file string"), spark.createDataFrame([], RAW_SCHEMA))
