"""Expected delays add up to the delayed arrivals of every carrier and every airport."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightlake import queries
from flightlake.operators.effects import carrier_airport_excess_delay


def test_expected_delays_add_up(spark, sf_dir):
    fitted = queries.carrier_airport_excess_delay(spark, sf_dir)
    for key in ("carrier", "airport"):
        for r in fitted.groupBy(key).agg(F.sum("expected").alias("e"), F.sum("delayed_flights").alias("d")).collect():
            assert abs(r.e - r.d) <= max(0.001 * r.d, 0.5)
        assert fitted.groupBy(key).agg(F.count_distinct(f"{key}_factor").alias("n")).filter("n > 1").isEmpty()


def test_carrier_without_late_arrivals_has_none_expected(spark):
    # Made-up counts: two carriers at two airports, one of them never late.
    rows = [("A", "X", 100, 10.0), ("A", "Y", 50, 20.0), ("B", "X", 80, 0.0), ("B", "Y", 10, None), ("A", "X", 5, -3.0)]
    silver = spark.createDataFrame(rows, "carrier string, airport string, arr_flights int, arr_del15 double")
    found = {(r.carrier, r.airport): r for r in carrier_airport_excess_delay(silver).collect()}
    assert found["B", "X"].expected == found["B", "Y"].expected == 0
    assert found["A", "X"].expected == pytest.approx(10, abs=0.5)


def test_a_carrier_never_late_where_others_are_needs_few_passes(spark):
    # Made-up counts: only A is late at X and only B at Y, so A's part at Y nears nothing without end.
    rows = [("A", "X", 2000, 1000.0), ("A", "Y", 2000, 0.0), ("B", "Y", 2000, 1000.0)]
    silver = spark.createDataFrame(rows, "carrier string, airport string, arr_flights int, arr_del15 double")
    found = {(r.carrier, r.airport): r.expected for r in carrier_airport_excess_delay(silver).collect()}
    assert found["A", "Y"] <= 1 and found["A", "X"] == pytest.approx(1000, abs=1) and found["B", "Y"] == pytest.approx(1000, abs=1)
