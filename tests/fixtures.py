"""Hand-written statistics rows covering every cleaning and star rule.

All rows are made up for the tests. Each has carrier_name 'own carrier' and
airport_name 'own field'; measures not listed are 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flightlake.schemas import AIRPORT_LOOKUP_SCHEMA, CARRIER_LOOKUP_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

RECEIVED = dt.datetime(2021, 3, 10, 8, 0, 0)

# (year, month, carrier, airport, arr_flights, arr_del15, arr_delay, carrier_delay, weather_delay)
EDGE_ROWS = [
    (2020, 1, "AA", "JFK", 100, 10, 300, 200, 100),  # kept, named from both lookups
    (2020, 1, "AA", "JFK", 100, 10, 300, 200, 100),  # exact repeat, dropped
    (2020, 1, " aa ", "JFK", 100, 10, 300, 200, 100),  # differs only in padding and case: kept
    (2020, 2, "AA", "JFK", None, 0, 0, 0, 0),  # no arrival count: dropped
    (2020, 3, "AA", "JFK", -1, 0, 0, 0, 0),  # negative arrivals: dropped
    (2020, 4, "AA", "JFK", 10, 1, None, 0, 0),  # no delay: dropped
    (2020, 5, "AA", "JFK", 10, 0, -5, 0, 0),  # negative delay: dropped
    (2020, 6, "ZZ", "JFK", 0, 0, 0, 0, 0),  # no lookup name, zero arrivals
    (2020, 7, "AA", "JFK", 10, 1, 15, 15, None),  # on-time boundary, missing weather minutes
    (2020, 13, "AA", "JFK", 10, 0, 14, 14, 0),  # month 13: no date, kept
    (1999, 8, "AA", "jfk", 20, 2, 40, 40, 0),  # lower-case airport misses the lookup
    (2020, 9, None, "JFK", 10, 1, 20, 20, 0),  # no carrier: silver only
]


def raw_row(year, month, carrier, airport, flights, del15, delay, carrier_delay, weather_delay, source="f1.csv"):
    values = {c: 0.0 for c in RAW_COLUMNS}
    values.update(
        year=year,
        month=month,
        carrier=carrier,
        carrier_name="own carrier",
        airport=airport,
        airport_name="own field",
        arr_flights=None if flights is None else float(flights),
        arr_del15=float(del15),
        arr_delay=None if delay is None else float(delay),
        carrier_delay=float(carrier_delay),
        weather_delay=None if weather_delay is None else float(weather_delay),
        source_file=source,
        received_at=RECEIVED,
    )
    return tuple(values[c] for c in RAW_COLUMNS)


def edge_raw(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame([raw_row(*r) for r in (rows or EDGE_ROWS)], RAW_SCHEMA)


def edge_carriers(spark: SparkSession, extra=()) -> DataFrame:
    return spark.createDataFrame([("aa", "Alpha Air"), ("aa", "Alpha Air"), *extra], CARRIER_LOOKUP_SCHEMA)


def edge_airports(spark: SparkSession, extra=()) -> DataFrame:
    return spark.createDataFrame([("us", "Main Field", "JFK"), *extra], AIRPORT_LOOKUP_SCHEMA)
