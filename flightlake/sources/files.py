"""File sources and sinks: Parquet tables, CSV deliveries and year-partitioned layouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.session import materialize
from flightlake.schemas import (
    AIRPORT_LOOKUP_SCHEMA,
    CARRIER_DIM_SCHEMA,
    CARRIER_LOOKUP_SCHEMA,
    RAW_SCHEMA,
    STATS_SCHEMA,
)
from flightlake.sources.versions import read_version, replace_tables

# Declared schema of each input table, by its table name.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "arrival_stats": RAW_SCHEMA,
    "carrier_lookup": CARRIER_LOOKUP_SCHEMA,
    "airport_lookup": AIRPORT_LOOKUP_SCHEMA,
    "carrier_ids": CARRIER_DIM_SCHEMA,
}

CSV_ROWS = 100_000  # about 20 MB of statistics


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table, projecting it onto its declared column order and types.

    A table already stored with the declared names and types is returned as read.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    schema = INPUT_SCHEMAS.get(name)
    if schema is None:
        return df
    stored = [(f.name, f.dataType) for f in df.schema.fields]
    if stored == [(f.name, f.dataType) for f in schema.fields]:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with the columns and types it is stored with."""
    return spark.read.parquet(table_path(base_dir, name))


def read_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw inputs: arrival statistics, carrier lookup, airport lookup."""
    return (
        read_table(spark, base_dir, "arrival_stats"),
        read_table(spark, base_dir, "carrier_lookup"),
        read_table(spark, base_dir, "airport_lookup"),
    )


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    """Quoted text may hold commas, doubled quotes, backslashes and line breaks; padding is kept."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
        .option("emptyValue", "")
    )


def read_delivery_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = STATS_SCHEMA,
    infer_schema: bool = False,
) -> DataFrame:
    """Read delivered statistics from CSV files with a header line.

    With ``schema`` the declared raw types are applied and no inference pass runs; with
    ``infer_schema=True`` Spark samples the files for types instead. Padding, tabs and line breaks
    inside values are kept, and both an empty field and an empty quoted string read as NULL.
    As a record may span lines, a file is read by one task; deliveries are many files.
    """
    reader = _csv_reader(spark)
    if infer_schema or schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def write_delivery_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header and quoted values, as they are; NULL and empty text look the same.

    No file gets more than ``CSV_ROWS`` rows, as one task has to read it whole.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", CSV_ROWS)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def ingest_changed_layouts(
    spark: SparkSession, paths: list[str], out: str, unreadable: str, schema: T.StructType = STATS_SCHEMA
) -> DataFrame:
    """Load CSV deliveries of several layouts into one table at ``out``, and lines that are no record into ``unreadable``.

    Each path holds files of one layout, which their header tells: names count without case and
    padding, in any order. Declared columns that a layout lacks are NULL, unknown ones are dropped.
    A line with too few or too many fields, or with text where a number belongs, is kept whole
    in ``unreadable``, with its ``path``. Returns the table, in its declared columns and types.
    """
    types, line = {f.name.lower(): f for f in schema.fields}, "_unreadable"
    parts = []
    for path in paths:
        header = [name.strip().lower() for name in _csv_reader(spark).csv(path).columns]
        fields = [types[name] if name in types else T.StructField(f"_{i}", T.StringType()) for i, name in enumerate(header)]
        reader = _csv_reader(spark).option("columnNameOfCorruptRecord", line)
        rows = reader.schema(T.StructType([*fields, T.StructField(line, T.StringType())])).csv(path)
        own = {f.name for f in fields}
        columns = [F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        parts.append(rows.select(*columns, line, F.lit(path).alias("_path")))
    read = materialize(reduce(DataFrame.unionByName, parts), "layouts")
    lines = read.where(F.col(line).isNotNull()).select(F.col("_path").alias("path"), F.regexp_replace(line, r"[\r\n]+$", "").alias("line"))
    replace_tables(spark, {out: read.where(F.col(line).isNull()).select(*schema.names), unreadable: lines})
    return read_version(spark, out)


def overwrite_parquet(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` to a Parquet folder, replacing whatever the folder held.

    The rows are computed and stored aside first, so a job that fails leaves the folder as
    it was. Writes in parallel by default; ``single_file`` funnels the last stage through one task
    and is only meant for small tables.
    """
    out = materialize(df.coalesce(1) if single_file else df, "next")
    out.write.mode("overwrite").parquet(path)


def write_partitioned_by_year(df: DataFrame, path: str, column: str = "year") -> None:
    """Write rows as Parquet with one folder per ``column`` value (NULL in its own folder).

    Rows are clustered by the partition column first, so each task writes few folders; a
    large year is spread over several tasks.
    """
    materialize(df, "next").hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(path)


def read_partitioned(
    spark: SparkSession, path: str, columns: list[str] | tuple[str, ...], column: str = "year"
) -> DataFrame:
    """Read a partitioned folder back with the original column order.

    Partition discovery moves the partition column to the end and may guess its type, so
    the declared order is restored; filters on the partition column prune folders.
    """
    df = spark.read.option("basePath", path).parquet(path)
    return df.select(*columns)
