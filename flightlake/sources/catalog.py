"""Layer databases in the Spark catalog, and publishing one table to two stores."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.plans.layers import BRONZE_TABLES, GOLD_TABLES, SILVER_TABLES
from flightlake.schemas import (
    AIRPORT_LOOKUP_SCHEMA,
    CARRIER_LOOKUP_SCHEMA,
    FACT_COLUMNS,
    RAW_SCHEMA,
)

LAYERS = {"bronze": BRONZE_TABLES, "silver": SILVER_TABLES, "gold": GOLD_TABLES}

_STATS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields[:21])
_CARRIER_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CARRIER_LOOKUP_SCHEMA.fields)
_AIRPORT_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in AIRPORT_LOOKUP_SCHEMA.fields)
_FACT_TYPES = {
    "flight_id": "bigint", "year": "int", "month": "int", "airport_id": "bigint", "carrier_id": "bigint",
    "arr_flights": "int", "arr_delay": "double", "arr_del15": "int", "arr_cancelled": "int",
    "arr_diverted": "int", "total_delay": "double", "on_time_flag": "int", "date": "date",
}

# Column definitions of every layer table.
TABLE_DDL = {
    ("bronze", "raw_dataset"): _STATS_DDL,
    ("bronze", "carrier_lookup"): _CARRIER_DDL,
    ("bronze", "airport_lookup"): _AIRPORT_DDL,
    ("silver", "cleaned_dataset"): _STATS_DDL.replace("arr_flights double", "arr_flights int") + ", date date",
    ("silver", "cleaned_carrier_lookup"): _CARRIER_DDL,
    ("silver", "cleaned_airport_lookup"): _AIRPORT_DDL,
    ("gold", "dim_carrier"): "carrier_id bigint, carrier string, carrier_name string",
    ("gold", "dim_airport"): "airport_id bigint, airport string, airport_name string",
    ("gold", "fact_flight_performance"): ", ".join(f"{c} {_FACT_TYPES.get(c, 'double')}" for c in FACT_COLUMNS),
}


def create_layer_tables(spark: SparkSession, base: str, prefix: str = "") -> None:
    """Create the three layer databases and their nine empty typed Parquet tables, if absent.

    Every database and table lives under ``base``; nothing existing is replaced. ``prefix``
    goes before the database names, to keep several sets of layers apart.
    """
    for layer, tables in LAYERS.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{layer} LOCATION '{base}/{layer}'")
        for table in tables:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {prefix}{layer}.{table} ({TABLE_DDL[(layer, table)]}) USING parquet "
                f"LOCATION '{base}/{layer}/{table}'"
            )


def describe_layer_tables(spark: SparkSession, prefix: str = "") -> DataFrame:
    """One row for each column of each layer table, with the number of rows the table holds."""
    parts = []
    for layer, tables in LAYERS.items():
        for name in tables:
            table = spark.table(f"{prefix}{layer}.{name}")
            columns = F.array(*(
                F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"))
                for i, f in enumerate(table.schema.fields, 1)
            ))
            counted = table.agg(F.count(F.lit(1)).alias("table_rows"))
            parts.append(counted.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.inline(columns), "table_rows"))
    return reduce(DataFrame.unionByName, parts).select("layer", "table_name", "position", "column_name", "data_type", "table_rows")


def catalog_table_sink(spark: SparkSession, layer: str, table: str, base: str) -> Callable[[DataFrame], None]:
    """A writer that replaces ``<layer>.<table>`` in the catalog, stored under ``base``."""

    def write(df: DataFrame) -> None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{base}/{layer}'")
        df.write.mode("overwrite").option("path", f"{base}/{layer}/{table}").saveAsTable(f"{layer}.{table}")

    return write


def publish_dual(
    spark: SparkSession, df: DataFrame, parquet_path: str, write_table: Callable[[DataFrame], None]
) -> DataFrame:
    """Write ``df`` to Parquet first, then feed the table writer from that Parquet copy.

    The input is computed once, so both copies hold the same rows even when ``df`` would
    differ between evaluations. A failed table write leaves the Parquet copy in place.
    Returns the Parquet copy.
    """
    df.write.mode("overwrite").parquet(parquet_path)
    stored = spark.read.parquet(parquet_path)
    write_table(stored)
    return stored
