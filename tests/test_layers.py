"""Layer jobs: bronze, silver and gold writes, failure before writing, repeatable re-runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flightlake.plans import layers
from flightlake.plans.layers import IntegrityError, Layout, StageError
from flightlake.sources.versions import replace_tables
from tests.fixtures import edge_airports, edge_carriers, edge_raw
from tests.support import assert_same_rows


def _inputs(spark, carriers_extra=()):
    return edge_raw(spark), edge_carriers(spark, carriers_extra), edge_airports(spark)


def _fact_without_ids(df):
    return [tuple(r) for r in df.drop("flight_id").collect()]


def test_bronze_keeps_rows_and_replaces(spark, workdir):
    layout = Layout(workdir)
    raw, carriers, airports = _inputs(spark)
    layers.bronze_ingest(spark, raw, carriers, airports, layout)
    out = layers.bronze_ingest(spark, raw, carriers, airports, layout)
    assert_same_rows(out.collect(), raw.collect())
    assert layers.read_layer(spark, layout, "bronze", "carrier_lookup").count() == 2


def test_bronze_fails_before_writing(spark, workdir):
    layout = Layout(workdir)
    raw, carriers, airports = _inputs(spark)
    with pytest.raises(ValueError, match="late_aircraft_delay"):
        layers.bronze_ingest(spark, raw.drop("late_aircraft_delay"), carriers, airports, layout)
    assert not os.path.exists(layout.path("bronze", "raw_dataset"))


def test_layered_run_and_rerun_give_same_tables(spark, workdir):
    layout = Layout(workdir)
    first = layers.layered_etl_run(spark, *_inputs(spark), layout)
    first_rows = sorted(_fact_without_ids(first))
    dims_first = sorted(tuple(r) for r in layers.read_layer(spark, layout, "gold", "dim_carrier").collect())
    second = layers.layered_etl_run(spark, *_inputs(spark), layout)
    assert sorted(_fact_without_ids(second)) == first_rows
    assert sorted(r.flight_id for r in second.collect()) == list(range(1, 7))
    dims_second = sorted(tuple(r) for r in layers.read_layer(spark, layout, "gold", "dim_carrier").collect())
    assert dims_first == dims_second


def test_restart_after_bronze_equals_single_run(spark, workdir, tmp_path):
    single = Layout(workdir)
    once = layers.layered_etl_run(spark, *_inputs(spark), single)
    restarted = Layout(str(tmp_path))
    layers.bronze_ingest(spark, *_inputs(spark), restarted)
    again = layers.layered_etl_run(spark, *_inputs(spark), restarted)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in again.collect())


def test_code_with_two_names_keeps_one_member_and_one_fact_row(spark, workdir):
    layout = Layout(workdir)
    fact = layers.layered_etl_run(spark, *_inputs(spark, [("AA", "Other Air")]), layout)
    assert fact.count() == 6
    gold = layers.read_gold(spark, layout)
    assert [(r.carrier_id, r.carrier) for r in gold.dim_carrier.orderBy("carrier_id").collect()] == [
        (1, "AA"), (2, "ZZ"), (3, None),
    ]
    assert {(r.source, r.code) for r in gold.ambiguous_codes.collect()} >= {("carrier_lookup", "AA"), ("dim_carrier", "AA")}


def test_repeated_member_stops_gold_before_writing(spark, workdir):
    layout = Layout(workdir)
    damaged = spark.createDataFrame([(1, "AA", "A"), (2, "AA", "B")], "carrier_id long, carrier string, carrier_name string")
    replace_tables(spark, {layout.path("gold", "dim_carrier"): damaged})
    with pytest.raises(StageError) as err:
        layers.layered_etl_run(spark, *_inputs(spark), layout)
    assert err.value.stage == "gold"
    assert isinstance(err.value.__cause__, IntegrityError)
    assert layers.read_layer(spark, layout, "silver", "cleaned_dataset").count() > 0
    assert not os.path.exists(layout.path("gold", "fact_flight_performance"))
    assert layers.read_layer(spark, layout, "gold", "dim_carrier").count() == 2


@pytest.mark.parametrize("stop_at", ["dim_carrier", "dim_airport", "fact_flight_performance"])
def test_stop_while_writing_gold_keeps_earlier_tables_and_ids(spark, workdir, stop_at, monkeypatch):
    layout = Layout(workdir)
    raw, carriers, airports = _inputs(spark)
    layers.layered_etl_run(spark, raw, carriers, airports, layout)
    grown = raw.unionByName(raw.limit(1).withColumn("carrier", F.lit("AB")))
    layers.layered_etl_run(spark, grown, carriers, airports, layout)
    before = sorted(tuple(r) for r in layers.read_gold(spark, layout).dim_carrier.na.fill("").collect())

    def stopping(session, tables, partition_by=None):
        broken = {p: df.withColumn("x", F.raise_error(F.lit("stopped"))) if p.endswith(stop_at) else df for p, df in tables.items()}
        replace_tables(session, broken, partition_by)

    with monkeypatch.context() as patched:
        patched.setattr(layers, "replace_tables", stopping)
        with pytest.raises(Exception, match="stopped"):
            layers.gold_star_build(spark, layout)
    assert layers.read_gold_fact(spark, layout).count() == 7
    again = layers.layered_etl_run(spark, grown, carriers, airports, layout)
    assert again.count() == 7
    assert sorted(tuple(r) for r in layers.read_gold(spark, layout).dim_carrier.na.fill("").collect()) == before


def test_stored_members_keep_their_ids(spark, workdir):
    layout = Layout(workdir)
    layers.layered_etl_run(spark, *_inputs(spark), layout)
    stored = {r.carrier: r.carrier_id for r in layers.read_layer(spark, layout, "gold", "dim_carrier").collect()}
    raw, carriers, airports = _inputs(spark)
    extra = raw.limit(1).withColumn("carrier", F.lit("AB")).withColumn("arr_delay", F.lit(1.0))
    layers.layered_etl_run(spark, raw.unionByName(extra), carriers, airports, layout)
    after = {r.carrier: r.carrier_id for r in layers.read_layer(spark, layout, "gold", "dim_carrier").collect()}
    assert {k: after[k] for k in stored} == stored
    assert after["AB"] == max(stored.values()) + 1


def test_gold_fact_partitioned_by_year(spark, workdir):
    layout = Layout(workdir)
    layers.layered_etl_run(spark, *_inputs(spark), layout)
    folders = sorted(os.listdir(layout.path("gold", "fact_flight_performance") + "/a"))
    assert "year=1999" in folders and "year=2020" in folders
    plan = layers.read_gold_fact(spark, layout).filter("year = 1999")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_quarantine_law(spark, workdir):
    raw = edge_raw(spark)
    quarantined = layers.quarantine_bad_rows(spark, raw, Layout(workdir))
    silver = layers.read_layer(spark, Layout(workdir), "silver", "cleaned_dataset")
    assert quarantined.count() + silver.count() == raw.count()
    reasons = sorted(r.reason for r in quarantined.collect())
    assert reasons == ["bad_delay", "bad_delay", "duplicate", "missing_flights", "negative_flights"]
