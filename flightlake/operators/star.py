"""The gold star: carrier and airport dimensions and the keyed fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.enrich import fact_rows
from flightlake.operators.keys import assign_dimension_ids, dense_ids
from flightlake.schemas import FACT_COLUMNS


def build_dim_carrier(enriched: DataFrame) -> DataFrame:
    """Distinct (carrier, carrier_name) of the enriched rows; NULL code or name is a member too."""
    return enriched.select("carrier", "carrier_name").distinct()


def build_dim_airport(enriched: DataFrame) -> DataFrame:
    """Distinct (airport, airport_name) of the enriched rows; NULL code or name is a member too."""
    return enriched.select("airport", "airport_name").distinct()


def key_dim_carrier(dim: DataFrame) -> DataFrame:
    """carrier_id 1..n over carrier members ordered by code, then name, NULL last."""
    return assign_dimension_ids(dim, "carrier", "carrier_name", "carrier_id")


def key_dim_airport(dim: DataFrame) -> DataFrame:
    """airport_id 1..n over airport members ordered by code, then name, NULL last."""
    return assign_dimension_ids(dim, "airport", "airport_name", "airport_id")


def surrogate_key_table(dim_carrier: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Both keyed dimensions in one shape: dimension, id, code, name."""
    return dim_carrier.select(
        F.lit("carrier").alias("dimension"),
        F.col("carrier_id").alias("id"),
        F.col("carrier").alias("code"),
        F.col("carrier_name").alias("name"),
    ).unionByName(
        dim_airport.select(
            F.lit("airport").alias("dimension"),
            F.col("airport_id").alias("id"),
            F.col("airport").alias("code"),
            F.col("airport_name").alias("name"),
        )
    )


def build_fact(
    enriched: DataFrame,
    dim_carrier: DataFrame,
    dim_airport: DataFrame,
    own_member: bool = False,
    repeatable: bool = True,
) -> DataFrame:
    """Keyed fact: enriched rows with both codes, joined by code to every member holding it.

    A code held by two members doubles its rows; a clean star has one member per code.
    With ``own_member`` the name must agree too, so that each row meets its own member only.
    ``flight_id`` is dense from 1. If ``repeatable`` it follows the order of the stored
    columns, so identical rows are the only ones whose ids can swap between runs; without
    it the rows are numbered where they lie, which saves sorting them.
    """
    carriers = dim_carrier.select("carrier_id", F.col("carrier").alias("_dim_carrier"), F.col("carrier_name").alias("_c"))
    airports = dim_airport.select("airport_id", F.col("airport").alias("_dim_airport"), F.col("airport_name").alias("_a"))
    same_carrier, same_airport = F.col("carrier") == F.col("_dim_carrier"), F.col("airport") == F.col("_dim_airport")
    if own_member:
        same_carrier &= F.col("carrier_name").eqNullSafe(F.col("_c"))
        same_airport &= F.col("airport_name").eqNullSafe(F.col("_a"))
    rows = fact_rows(enriched)
    joined = rows.join(carriers, same_carrier).join(airports, same_airport)
    payload = [c for c in FACT_COLUMNS if c != "flight_id"]
    keyed = dense_ids(joined.select(*payload), payload if repeatable else [], "flight_id")
    return keyed.select(*FACT_COLUMNS)
