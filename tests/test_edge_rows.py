"""The cleaning, enrichment, star and report rules on hand-written edge rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightlake.operators import checks, derive, reports, star
from flightlake.operators.enrich import enriched_rows, fact_rows
from flightlake.operators.profile import MissingColumnsError, validate_columns
from flightlake.plans.layers import build_gold_star, silver_tables
from tests.fixtures import edge_airports, edge_carriers, edge_raw


@pytest.fixture()
def silver(spark):
    return silver_tables(edge_raw(spark), edge_carriers(spark), edge_airports(spark))


def test_derived_fields_on_integer_input(spark):
    df = spark.createDataFrame(
        [(14, 3, None, 1, None, 4), (61, 30, 7, None, 11, 13), (15, None, None, None, None, None)],
        "arr_delay int, carrier_delay int, weather_delay int, nas_delay int, security_delay int, late_aircraft_delay int",
    )
    out = derive.add_derived_fields(df).orderBy("arr_delay").collect()
    assert [(r.on_time_flag, r.total_delay) for r in out] == [(1, 8), (0, 0), (0, 61)]
    assert isinstance(out[0].total_delay, int)


def test_on_time_flag_boundary_and_null(spark):
    df = spark.createDataFrame([(14.99,), (15.0,), (None,)], "arr_delay double")
    flags = [r.on_time_flag for r in derive.derive_on_time_flag(df).collect()]
    assert flags == [1, 0, 0]


def test_silver_rows(silver):
    rows, carriers, airports = silver
    got = rows.orderBy("year", "month", "carrier").collect()
    assert len(got) == 7
    assert {r.carrier for r in got} == {"AA", "ZZ", None}
    month13 = [r for r in got if r.month == 13][0]
    assert month13.date is None
    assert [r for r in got if r.airport == "jfk"][0].airport == "jfk"
    assert carriers.collect()[0].carrier_name == "ALPHA AIR"
    assert airports.collect()[0].iata_code == "JFK"


def test_enrichment_and_dimensions(silver):
    enriched = enriched_rows(*silver)
    assert enriched.count() == 7
    dim_c = {tuple(r) for r in star.build_dim_carrier(enriched).collect()}
    dim_a = {tuple(r) for r in star.build_dim_airport(enriched).collect()}
    assert dim_c == {("AA", "ALPHA AIR"), ("ZZ", "OWN CARRIER"), (None, "OWN CARRIER")}
    assert dim_a == {("JFK", "MAIN FIELD"), ("jfk", "OWN FIELD")}
    assert fact_rows(enriched).count() == 6


def test_reports(silver):
    facts = fact_rows(enriched_rows(*silver))
    assert reports.delayed_flight_percentage(facts).first()[0] == pytest.approx(2300 / 240)
    assert reports.avg_delay_per_delayed_flight(facts).first()[0] == pytest.approx(655 / 23)
    a = reports.yearly_delay_trend(facts).filter("year = 2020").first()
    b = reports.yearly_delay_trend_rowwise(facts).filter("year = 2020").first()
    assert a.total_delay_minutes == 614 and b.total_delay_minutes == 614
    assert a.average_delay_per_delayed_flight == 29.95
    assert b.average_delay_per_delayed_flight == 29.24
    assert reports.yearly_delay_trend(facts).filter("year = 1999").count() == 0
    by_carrier = {r.carrier_name: r.delay_percentage for r in reports.delay_rate_by_carrier(facts).collect()}
    assert by_carrier["OWN CARRIER"] is None
    ordered = [r.carrier_name for r in reports.delay_rate_by_carrier(facts).collect()]
    assert ordered[-1] == "OWN CARRIER"


def test_gold_star_keys(spark, silver):
    gold = build_gold_star(spark, *silver)
    carriers = gold.dim_carrier.orderBy("carrier_id").collect()
    assert [(r.carrier_id, r.carrier) for r in carriers] == [(1, "AA"), (2, "ZZ"), (3, None)]
    fact = gold.fact.collect()
    assert sorted(r.flight_id for r in fact) == list(range(1, 7))
    assert checks.check_foreign_keys(gold.fact, gold.dim_carrier, gold.dim_airport).count() == 0
    assert checks.conform_to_schema(gold.dim_carrier, gold.dim_airport).count() == 0


def test_code_listed_twice_doubles_rows_and_is_reported(spark):
    silver = silver_tables(edge_raw(spark), edge_carriers(spark, [("AA", "Other Air")]), edge_airports(spark))
    enriched = enriched_rows(*silver)
    assert enriched.filter(F.col("carrier") == "AA").count() == 2 * 5
    dims = star.build_dim_carrier(enriched), star.build_dim_airport(enriched)
    found = {(r.source, r.code) for r in checks.check_unique_keys(*silver, *dims).collect()}
    assert ("carrier_lookup", "AA") in found and ("dim_carrier", "AA") in found


def test_airport_in_two_countries(spark):
    silver = silver_tables(edge_raw(spark), edge_carriers(spark), edge_airports(spark, [("ca", "Main Field", "JFK")]))
    enriched = enriched_rows(*silver)
    assert enriched.filter(F.col("airport") == "JFK").count() == 2 * 6
    dims = star.build_dim_carrier(enriched), star.build_dim_airport(enriched)
    found = {(r.source, r.code) for r in checks.check_unique_keys(*silver, *dims).collect()}
    assert ("airport_lookup", "JFK") in found
    assert ("dim_airport", "JFK") not in found


def test_long_carrier_name_is_reported(spark):
    long_name = "X" * 51
    silver = silver_tables(edge_raw(spark), edge_carriers(spark, [("ZZ", long_name)]), edge_airports(spark))
    enriched = enriched_rows(*silver)
    found = checks.conform_to_schema(star.build_dim_carrier(enriched), star.build_dim_airport(enriched)).collect()
    assert [(r.table_name, r.column_name, r.length) for r in found] == [("dim_carrier", "carrier_name", 51)]


def test_orphan_fact_id_is_reported(spark, silver):
    gold = build_gold_star(spark, *silver)
    orphan = gold.fact.limit(1).withColumn("carrier_id", F.lit(999).cast("long"))
    found = checks.check_foreign_keys(gold.fact.unionByName(orphan), gold.dim_carrier, gold.dim_airport).collect()
    assert [(r.fk_column, r.missing_id, r.rows) for r in found] == [("carrier_id", 999, 1)]


def test_missing_delay_column_fails(spark):
    with pytest.raises(MissingColumnsError) as err:
        validate_columns(edge_raw(spark).drop("nas_delay", "security_delay"))
    assert err.value.missing == ["nas_delay", "security_delay"]


def test_validate_columns_ignores_case(spark):
    out = validate_columns(edge_raw(spark).withColumnRenamed("arr_delay", "ARR_DELAY")).collect()
    assert [r.column_name for r in out][0] == "arr_delay"
    assert all(r.is_numeric for r in out)
