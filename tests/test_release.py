"""Released layer tables, declared types and carrier versions, on hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightlake.operators.clean import clean_statistics
from flightlake.plans import layers, release
from flightlake.plans.layers import Layout
from flightlake.sources.catalog import LAYERS
from tests.fixtures import EDGE_ROWS, edge_airports, edge_carriers, edge_raw


def held(spark, prefix):
    return {(layer, table): spark.table(f"{prefix}{layer}.{table}").count() for layer, tables in LAYERS.items() for table in tables}


def test_tables_change_together_and_survive_a_stop(spark, workdir, monkeypatch):
    prefix = f"t{workdir[-6:]}_".lower().replace("-", "_")
    inputs = edge_raw(spark), edge_carriers(spark), edge_airports(spark)
    first = release.release_layer_tables(spark, *inputs, workdir, prefix)
    counts = {(r["layer"], r["table_name"]): (r["rows_in"], r["rows_out"]) for r in first.collect()}
    before = held(spark, prefix)
    assert before == {name: out for name, (_, out) in counts.items()}
    assert before["bronze", "raw_dataset"] == len(EDGE_ROWS) and counts["gold", "dim_carrier"][0] == before["silver", "cleaned_dataset"]

    original, done = release.LayerRelease.fill, []
    for stop in (0, 4, 8):
        def fill(self, layer, table, rows, run, stop=stop):
            if len(done) == stop:
                raise OSError("stopped for the test")
            done.append(table)
            return original(self, layer, table, rows, run)

        done.clear()
        monkeypatch.setattr(release.LayerRelease, "fill", fill)
        with pytest.raises(OSError):
            release.release_layer_tables(spark, inputs[0].limit(3), *inputs[1:], workdir, prefix)
        assert held(spark, prefix) == before
    monkeypatch.setattr(release.LayerRelease, "fill", original)
    for _ in range(2):
        release.release_layer_tables(spark, *inputs, workdir, prefix)
        assert held(spark, prefix) == before
    release.release_layer_tables(spark, *(t.limit(0) for t in inputs), workdir, prefix)
    assert set(held(spark, prefix).values()) == {0}


def test_values_that_do_not_fit_are_listed(spark, workdir):
    raw = edge_raw(spark).withColumn("carrier_ct", F.expr("CASE month WHEN 1 THEN 2.5 WHEN 6 THEN double('NaN') WHEN 7 THEN -0.5 ELSE 3e9 END"))
    raw = raw.withColumn("airport_name", F.when(F.col("month") == 8, F.repeat(F.lit("é"), 256)).otherwise(F.repeat(F.lit("é"), 255)))
    layout = Layout(workdir)
    star = layers.build_gold_star(spark, *layers.silver_tables(raw, edge_carriers(spark), edge_airports(spark)))
    fact = layers.star_in_declared_types(spark, star, layout)
    assert dict(fact.dtypes)["carrier_ct"] == "int" and fact.count() == star.fact.count()
    assert {(r["month"], r["carrier_ct"]) for r in fact.collect()} == {(1, 3), (6, None), (7, -1), (13, None), (8, None)}
    rejects = {(r["table_name"], r["column_name"], r["value"]) for r in layers.read_layer(spark, layout, "gold", "rejects").collect()}
    assert rejects == {
        ("fact_flight_performance", "carrier_ct", "NaN"), ("fact_flight_performance", "carrier_ct", "3.0E9"), ("dim_airport", "airport_name", "É" * 256),
    }
    assert layers.read_layer(spark, layout, "gold", "dim_airport").count() == star.dim_airport.count()


def test_rows_stay_under_the_name_of_their_time(spark, workdir):
    raw = edge_raw(spark).withColumn("carrier_name", F.when(F.col("month") < 7, "Old").when(F.col("month") == 7, "New"))
    found = layers.star_with_carrier_versions(spark, raw, Layout(workdir))
    assert found.count() == clean_statistics(raw).filter("carrier IS NOT NULL").count()
    rows = {(r["year"], r["month"], r["carrier"]): (r["valid_from"], r["carrier_name"]) for r in found.collect()}
    assert rows == {
        (2020, 1, "AA"): (dt.date(2020, 1, 1), "OLD"), (2020, 6, "ZZ"): (dt.date(2020, 6, 1), "OLD"), (2020, 7, "AA"): (dt.date(2020, 7, 1), "NEW"),
        (2020, 13, "AA"): (None, None), (1999, 8, "AA"): (None, None),
    }
