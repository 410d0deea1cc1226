"""Loading delivery by delivery and loading the history at once give the same tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightlake import queries
from flightlake.operators.clean import clean_statistics
from flightlake.operators.derive import add_derived_fields
from flightlake.operators.enrich import fact_rows
from flightlake.plans.incremental import IncrementalStore, delivery_order, load_deliveries, load_delivery, load_history
from flightlake.sources.files import read_inputs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_step_by_step_equals_one_pass(spark, small_dir, workdir):
    raw, carriers, airports = read_inputs(spark, small_dir)
    steps = delivery_order(raw).filter(F.col("step") <= 6).select("source_file", "step")
    raw = raw.join(F.broadcast(steps), "source_file")
    # One carrier loses its code, which gives it an id all the same.
    raw = raw.withColumn("carrier", F.when(F.col("carrier") != "AA", F.col("carrier")))
    stepwise, at_once = IncrementalStore(f"{workdir}/steps"), IncrementalStore(f"{workdir}/once")
    dim = load_deliveries(spark, raw, carriers, airports, stepwise)
    load_history(spark, raw.filter("step < 6"), carriers, airports, at_once)
    load_delivery(spark, raw.filter("step = 6"), carriers, airports, at_once)
    assert _rows(dim) == _rows(spark.read.parquet(at_once.dim_carrier).filter("carrier IS NOT NULL"))
    facts = [spark.read.parquet(store.fact) for store in (stepwise, at_once)]
    assert _rows(facts[0]) == _rows(facts[1].select(*facts[0].columns))
    expected = fact_rows(add_derived_fields(clean_statistics(raw)))
    assert _rows(facts[0].select(*expected.columns)) == _rows(expected)


def test_ids_follow_first_delivery(spark, sf_dir):
    dim = queries.monthly_incremental_load(spark, sf_dir).orderBy("carrier_id").collect()
    assert all(r.carrier is not None for r in dim)
    assert len({r.carrier_id for r in dim}) == len({(r.carrier, r.carrier_name) for r in dim}) == len(dim)
