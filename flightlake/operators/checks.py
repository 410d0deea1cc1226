"""Integrity checks of the gold star; each returns the violations as rows, none meaning clean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.schemas import DIM_WIDTHS


def duplicate_codes(df: DataFrame, code: str, source: str) -> DataFrame:
    """Non-NULL codes held by two or more distinct rows of ``df``: source, code, n_rows."""
    return (
        df.distinct()
        .filter(F.col(code).isNotNull())
        .groupBy(F.col(code).alias("code"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select(F.lit(source).alias("source"), "code", "n_rows")
    )


def check_unique_keys(
    silver: DataFrame,
    silver_carriers: DataFrame,
    silver_airports: DataFrame,
    dim_carrier: DataFrame,
    dim_airport: DataFrame,
) -> DataFrame:
    """Codes held by more than one distinct row of a dimension or of a lookup restricted to silver's codes."""
    carrier_codes = silver.select(F.col("carrier").alias("_code")).distinct()
    airport_codes = silver.select(F.col("airport").alias("_code")).distinct()
    carriers_used = silver_carriers.join(carrier_codes, F.col("carrier") == F.col("_code"), "left_semi")
    airports_used = silver_airports.join(airport_codes, F.col("iata_code") == F.col("_code"), "left_semi")
    return (
        duplicate_codes(carriers_used, "carrier", "carrier_lookup")
        .unionByName(duplicate_codes(airports_used, "iata_code", "airport_lookup"))
        .unionByName(duplicate_codes(dim_carrier.select("carrier", "carrier_name"), "carrier", "dim_carrier"))
        .unionByName(duplicate_codes(dim_airport.select("airport", "airport_name"), "airport", "dim_airport"))
    )


def check_foreign_keys(fact: DataFrame, dim_carrier: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Non-NULL fact ids with no dimension row: fk_column, missing_id, rows."""

    def missing(fk: str, dim: DataFrame) -> DataFrame:
        ids = dim.select(F.col(fk).alias("_id")).distinct()
        return (
            fact.filter(F.col(fk).isNotNull())
            .groupBy(F.col(fk).alias("missing_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .join(ids, F.col("missing_id") == F.col("_id"), "left_anti")
            .select(F.lit(fk).alias("fk_column"), F.col("missing_id").cast("long"), "rows")
        )

    return missing("carrier_id", dim_carrier).unionByName(missing("airport_id", dim_airport))


def conform_to_schema(
    dim_carrier: DataFrame, dim_airport: DataFrame, widths: dict[str, dict[str, int]] = DIM_WIDTHS
) -> DataFrame:
    """Dimension text values longer than their declared width (in characters); NULL never violates."""
    tables = {"dim_carrier": dim_carrier, "dim_airport": dim_airport}
    out = None
    for table, columns in widths.items():
        df = tables[table]
        for column, width in columns.items():
            part = (
                df.select(F.col(column).alias("value"))
                .distinct()
                .withColumn("length", F.char_length("value").cast("int"))
                .filter(F.col("length") > width)
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "length")
            )
            out = part if out is None else out.unionByName(part)
    return out


def unmatched_lookup_codes(silver: DataFrame, silver_carriers: DataFrame, silver_airports: DataFrame) -> DataFrame:
    """Silver codes missing from the cleaned lookups (exact comparison): kind, code, rows, flights.

    Silver is aggregated per code first, so only one row per code meets the lookup.
    """

    def unmatched(kind: str, code: str, lookup: DataFrame, lookup_code: str) -> DataFrame:
        known = lookup.select(F.col(lookup_code).alias("_code")).filter(F.col("_code").isNotNull()).distinct()
        return (
            silver.filter(F.col(code).isNotNull())
            .groupBy(F.col(code).alias("code"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("arr_flights").cast("long").alias("flights"))
            .join(known, F.col("code") == F.col("_code"), "left_anti")
            .select(F.lit(kind).alias("kind"), "code", "rows", "flights")
        )

    return unmatched("carrier", "carrier", silver_carriers, "carrier").unionByName(
        unmatched("airport", "airport", silver_airports, "iata_code")
    )


def measure_consistency_check(raw: DataFrame, count_tolerance: float = 0.05, minutes_tolerance: float = 0.5) -> DataFrame:
    """Rows whose cause counts miss arr_del15 or whose cause minutes miss arr_delay.

    A gap is NULL when any of its six terms is NULL; repeated rows are reported each time.
    """
    count_gap = (
        F.col("carrier_ct") + F.col("weather_ct") + F.col("nas_ct") + F.col("security_ct") + F.col("late_aircraft_ct")
    ) - F.col("arr_del15")
    minutes_gap = (
        F.col("carrier_delay")
        + F.col("weather_delay")
        + F.col("nas_delay")
        + F.col("security_delay")
        + F.col("late_aircraft_delay")
    ) - F.col("arr_delay")
    return (
        raw.select(
            "year", "month", "carrier", "airport", "source_file", "received_at",
            count_gap.alias("count_gap"), minutes_gap.alias("minutes_gap"),
        )
        .filter((F.abs("count_gap") > count_tolerance) | (F.abs("minutes_gap") > minutes_tolerance))
    )

