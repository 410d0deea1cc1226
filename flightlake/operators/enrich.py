"""Canonical names from the cleaned lookups, and the enriched rows the gold star is built from.

Lookups are de-duplicated on the whole row, not on the code, so a code listed with two
names matches twice and doubles its rows; the unique-key check reports such codes
before a star is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions import to_whole_int
from flightlake.operators.derive import ON_TIME_THRESHOLD, add_derived_fields
from flightlake.schemas import FACT_INT_MEASURES


def enrich_carrier_name(silver: DataFrame, carrier_lookup: DataFrame) -> DataFrame:
    """Left-join each row to every distinct lookup row with the same carrier code.

    ``carrier_name`` becomes the lookup's name when matched and not NULL, else the row's
    own. NULL codes match nothing.
    """
    lookup = (
        carrier_lookup.select(F.col("carrier").alias("_lk_carrier"), F.col("carrier_name").alias("_lk_name"))
        .distinct()
    )
    joined = silver.join(lookup, F.col("carrier") == F.col("_lk_carrier"), "left")
    return joined.withColumn("carrier_name", F.coalesce("_lk_name", "carrier_name")).drop("_lk_carrier", "_lk_name")


def enrich_airport_name(silver: DataFrame, airport_lookup: DataFrame) -> DataFrame:
    """Left-join each row to every distinct lookup row whose ``iata_code`` equals its airport code.

    ``airport_name`` becomes the lookup's name when matched and not NULL, else the row's
    own; ``iso_country`` comes from the match, NULL when unmatched. A code listed under two
    countries yields two rows. The airport list grows with the data, so Spark decides by its
    size whether to broadcast it; where the join shuffles, adaptive execution splits hub
    airports that skew it.
    """
    lookup = airport_lookup.select(
        F.col("iso_country").alias("_lk_country"),
        F.col("name").alias("_lk_name"),
        F.col("iata_code").alias("_lk_code"),
    ).distinct()
    lookup = lookup.filter(F.col("_lk_code").isNotNull())
    joined = silver.join(lookup, F.col("airport") == F.col("_lk_code"), "left")
    return (
        joined.withColumn("airport_name", F.coalesce("_lk_name", "airport_name"))
        .withColumn("iso_country", F.col("_lk_country"))
        .drop("_lk_country", "_lk_name", "_lk_code")
    )


def enriched_rows(
    silver: DataFrame,
    silver_carriers: DataFrame,
    silver_airports: DataFrame,
    threshold: float = ON_TIME_THRESHOLD,
) -> DataFrame:
    """Silver rows with on_time_flag and total_delay, named from both cleaned lookups."""
    return (
        silver.transform(add_derived_fields, threshold)
        .transform(enrich_carrier_name, silver_carriers)
        .transform(enrich_airport_name, silver_airports)
    )


def fact_rows(enriched: DataFrame) -> DataFrame:
    """The rows the gold fact holds: enriched rows with both codes, whole-number counts as int.

    One row per enriched row, with codes and names as enriched. Reports read this shape,
    so a name shared by two codes merges while a code is never doubled by a join back
    to a dimension.
    """
    return enriched.filter(F.col("carrier").isNotNull() & F.col("airport").isNotNull()).withColumns(
        {c: to_whole_int(c) for c in FACT_INT_MEASURES}
    )
