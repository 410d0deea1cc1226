"""Physical plans: lookups broadcast behind a size check, filters reach the scan, no Python in the rows' path."""

from __future__ import annotations

import pytest

from flightlake import queries


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name",
    [
        "delay_rate_by_carrier",
        "yearly_delay_trend",
        "latest_revision_per_key",
        "rolling_12m_airport_delay_rate",
        "top_delayed_airports_per_carrier",
        "cleaning_loss_by_file",
        "raw_profile",
    ],
)
def test_no_python_evaluation(spark, sf_dir, name):
    plan = _plan(getattr(queries, name)(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_lookups_are_broadcast(spark, sf_dir):
    plan = _plan(queries.delay_rate_by_carrier(spark, sf_dir))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_filters_reach_the_scan(spark, sf_dir):
    plan = _plan(queries.filter_corrupt_rows(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(arr_flights), IsNotNull(arr_delay), GreaterThanOrEqual(arr_flights,0.0)" in plan
    trend = _plan(queries.carrier_monthly_delay_rate(spark, sf_dir, "B4"))
    assert "GreaterThanOrEqual(arr_delay,0.0)" in trend


def test_projection_prunes_columns(spark, sf_dir):
    plan = _plan(queries.late_delivery_summary(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "carrier_delay" not in scan and "received_at" in scan


def test_top_k_is_limited_before_the_shuffle(spark, sf_dir):
    plan = _plan(queries.top_delayed_airports_per_carrier(spark, sf_dir))
    assert "WindowGroupLimit" in plan


def test_revision_pick_combines_map_side(spark, sf_dir):
    plan = _plan(queries.latest_revision_per_key(spark, sf_dir))
    assert "partial_max" in plan
