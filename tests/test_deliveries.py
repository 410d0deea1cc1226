"""Deliveries loaded, replaced and withdrawn month by month, compared with cleaning all rows at once."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from flightlake.operators.clean import clean_statistics
from flightlake.plans import deliveries
from flightlake.plans.layers import Layout
from flightlake.sources import months
from tests.fixtures import edge_raw
from tests.support import assert_same_rows


def _from(rows, name, **changed):
    """``rows`` as another delivery brings them, with some columns ``changed``."""
    return rows.withColumn("source_file", F.lit(name)).withColumns(changed)


def test_withdrawn_delivery_leaves_no_trace(spark, workdir):
    layout, raw = Layout(workdir), edge_raw(spark)
    undated = _from(raw.limit(3), "f2.csv", year=F.lit(None).cast("int"))
    corrected = _from(raw, "f2.csv", arr_delay=F.col("arr_delay") + 1)
    second = _from(raw, "f2.csv").unionByName(corrected).unionByName(undated)
    own_month = _from(raw.limit(1), "f2.csv", year=F.lit(2031))
    second = second.unionByName(own_month)
    first_alone, both = clean_statistics(raw).collect(), clean_statistics(raw.unionByName(second)).collect()

    deliveries.load_deliveries(spark, layout, raw.unionByName(second))
    assert_same_rows(deliveries.read_silver(spark, layout).collect(), both)
    for _ in range(2):
        deliveries.withdraw_delivery(spark, layout, "f2.csv")
        assert_same_rows(deliveries.read_silver(spark, layout).collect(), first_alone)
    for _ in range(2):
        deliveries.load_deliveries(spark, layout, second)
        assert_same_rows(deliveries.read_silver(spark, layout).collect(), both)
    assert deliveries.read_bronze(spark, layout).count() == raw.count() + second.count()


def test_a_delivery_is_replaced_by_its_new_rows(spark, workdir):
    layout, raw = Layout(workdir), edge_raw(spark)
    deliveries.load_deliveries(spark, layout, raw)
    moved = raw.where("year = 2020").withColumn("arr_flights", F.lit(7.0))
    deliveries.load_deliveries(spark, layout, moved)
    assert_same_rows(deliveries.read_silver(spark, layout).collect(), clean_statistics(moved).collect())


def test_other_months_are_left_alone(spark, workdir):
    layout, raw = Layout(workdir), edge_raw(spark)
    deliveries.load_deliveries(spark, layout, raw)
    deliveries.load_deliveries(spark, layout, _from(raw.where("year = 1999"), "late.csv"))
    deliveries.withdraw_delivery(spark, layout, "late.csv")
    for layer in ("bronze", "silver"):
        written = {p.split("/")[-3] for p in glob.glob(f"{layout.path(layer, deliveries.TABLE)}/*/*/{months.BATCH}=[12]")}
        assert written == {"year=1999"}


@pytest.mark.parametrize("stop_at", ["bronze", "silver", "marker"])
def test_a_stop_leaves_both_tables_as_they_were(spark, workdir, monkeypatch, stop_at):
    layout, raw = Layout(workdir), edge_raw(spark)
    deliveries.load_deliveries(spark, layout, raw)
    before = deliveries.read_silver(spark, layout).collect()
    write = months.replace_months

    def stopping(rows, only, batch_id, table):
        if f"/{stop_at}/" in table:
            raise InterruptedError
        write(rows, only, batch_id, table)

    def stopped(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(months, "replace_months", stopping)
        patched.setattr(months, "complete", stopped)
        with pytest.raises(InterruptedError):
            deliveries.withdraw_delivery(spark, layout, "f1.csv")
    assert_same_rows(deliveries.read_silver(spark, layout).collect(), before)
    assert deliveries.read_bronze(spark, layout).count() == raw.count()
    # Another change afterwards doesn't bring the stopped one to light.
    late = _from(raw.where("year = 1999"), "late.csv", arr_delay=F.lit(1.0))
    both = clean_statistics(raw.unionByName(late)).collect()
    deliveries.load_deliveries(spark, layout, late)
    assert_same_rows(deliveries.read_silver(spark, layout).collect(), both)
