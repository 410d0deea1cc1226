"""Schemas of the raw feed, the lookups and the three layers.

The raw feed is the monthly arrival statistics of the reporting agency: one row
is one carrier's arrivals at one airport in one month, not a single flight.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five delay causes, in the order every report lists them.
CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
CAUSE_COUNTS = tuple(f"{c}_ct" for c in CAUSES)
CAUSE_MINUTES = tuple(f"{c}_delay" for c in CAUSES)

# Delay columns the raw feed must carry before anything is ingested.
REQUIRED_DELAY_COLUMNS = ("arr_delay",) + CAUSE_MINUTES

_MEASURES = (
    ["arr_flights", "arr_del15"]
    + list(CAUSE_COUNTS)
    + ["arr_cancelled", "arr_diverted", "arr_delay"]
    + list(CAUSE_MINUTES)
)

# The 21 statistic columns, in delivery order.
STAT_COLUMNS = (
    "year",
    "month",
    "carrier",
    "carrier_name",
    "airport",
    "airport_name",
    *_MEASURES,
)

# Delivery bookkeeping added by the feed to every row.
DELIVERY_COLUMNS = ("source_file", "received_at")
RAW_COLUMNS = STAT_COLUMNS + DELIVERY_COLUMNS

# Natural grain of the feed; nothing enforces it.
NATURAL_KEY = ("year", "month", "carrier", "airport")


def _field(name: str) -> T.StructField:
    if name in ("year", "month"):
        return T.StructField(name, T.IntegerType(), True)
    if name in ("carrier", "carrier_name", "airport", "airport_name", "source_file"):
        return T.StructField(name, T.StringType(), True)
    if name == "received_at":
        return T.StructField(name, T.TimestampType(), True)
    return T.StructField(name, T.DoubleType(), True)


STATS_SCHEMA = T.StructType([_field(c) for c in STAT_COLUMNS])
RAW_SCHEMA = T.StructType([_field(c) for c in RAW_COLUMNS])

CARRIER_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("carrier", T.StringType(), True),
        T.StructField("carrier_name", T.StringType(), True),
    ]
)
AIRPORT_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("iso_country", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("iata_code", T.StringType(), True),
    ]
)
CARRIER_DIM_SCHEMA = T.StructType(
    [
        T.StructField("carrier_id", T.LongType(), False),
        T.StructField("carrier", T.StringType(), True),
        T.StructField("carrier_name", T.StringType(), True),
    ]
)

# Silver keeps the statistic columns, with arr_flights as int, plus the month's first day.
SILVER_COLUMNS = STAT_COLUMNS + ("date",)

# Measures the gold fact stores as whole numbers (fractions dropped).
FACT_INT_MEASURES = ("arr_flights", "arr_del15", "arr_cancelled", "arr_diverted")

# Columns of the gold fact, in stored order.
FACT_COLUMNS = (
    "flight_id",
    "year",
    "month",
    "airport_id",
    "carrier_id",
    "arr_flights",
    "arr_delay",
    "arr_del15",
    *CAUSE_COUNTS,
    *CAUSE_MINUTES,
    "arr_cancelled",
    "arr_diverted",
    "total_delay",
    "on_time_flag",
    "date",
)

# Declared text widths of the gold dimensions, in characters.
DIM_WIDTHS = {
    "dim_carrier": {"carrier": 50, "carrier_name": 50},
    "dim_airport": {"airport": 50, "airport_name": 255},
}
