"""Queries without an exact answer, checked against brute-force results and their stated bounds."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from flightlake import queries
from flightlake.sql import expected_sql
from tests.support import duck_rows


def _facts_sql(select: str) -> str:
    """DuckDB SQL over the expected fact rows: ``select`` may use the ``facts`` CTE."""
    return expected_sql("delayed_flight_percentage").rsplit("\nSELECT", 1)[0] + "\n" + select


@pytest.fixture(scope="module")
def big_dir(data_root):
    return os.path.join(data_root, "sf0.1")


def test_approx_airports_within_bound(spark, sf_dir):
    got = {r.carrier: r for r in queries.approx_airports_per_carrier(spark, sf_dir).collect()}
    _, exact = duck_rows(
        _facts_sql("SELECT carrier, count(DISTINCT airport), count(*) FROM facts WHERE arr_flights > 0 GROUP BY carrier"),
        sf_dir,
    )
    assert set(got) == {r[0] for r in exact}
    for carrier, distinct, rows in exact:
        assert abs(got[carrier].approx_airports - distinct) <= 0.05 * distinct
        assert got[carrier].exact_rows == rows


def test_quantiles_within_rank_bound(spark, sf_dir):
    got = {r.carrier: r for r in queries.approx_delay_per_flight_quantiles(spark, sf_dir).collect()}
    _, values = duck_rows(_facts_sql("SELECT carrier, arr_delay / arr_del15 FROM facts WHERE arr_del15 > 0"), sf_dir)
    by_carrier = defaultdict(list)
    for carrier, v in values:
        by_carrier[carrier].append(v)
    assert set(got) == set(by_carrier)
    for carrier, vs in by_carrier.items():
        n = len(vs)
        assert got[carrier].n == n
        for q, p in ((0.5, got[carrier].p50), (0.9, got[carrier].p90), (0.99, got[carrier].p99)):
            below = sum(v < p for v in vs)
            at_most = sum(v <= p for v in vs)
            assert below <= q * n + 0.01 * n + 1e-9 and at_most >= q * n - 0.01 * n - 1e-9


def test_sampled_rate_is_off_by_no_more_than_chance(spark, big_dir):
    got = {r.carrier: r for r in queries.sampled_delay_rate_by_carrier(spark, big_dir).collect()}
    assert got == {r.carrier: r for r in queries.sampled_delay_rate_by_carrier(spark, big_dir).collect()}
    # The standard error of a ratio over a sample of a tenth of the rows: sqrt(0.9 / 0.1 * squared residuals) / flights.
    _, exact = duck_rows(
        _facts_sql(
            """SELECT carrier, count(*), 100.0 * any_value(rate),
                   100.0 * sqrt(9 * sum((coalesce(arr_del15, 0) - rate * arr_flights) ** 2)) / sum(arr_flights)
               FROM (SELECT *, sum(arr_del15) OVER c / sum(arr_flights) OVER c AS rate FROM facts WINDOW c AS (PARTITION BY carrier))
               GROUP BY carrier"""
        ),
        big_dir,
    )
    large = [row for row in exact if row[1] >= 2000]
    assert large
    for carrier, rows, rate, error in large:
        assert abs(got[carrier].est_delay_percentage - rate) <= 4 * error
        assert abs(got[carrier].sample_rows - 0.1 * rows) <= 5 * (0.09 * rows) ** 0.5


def test_components_match_union_find(spark, sf_dir):
    got = {r.airport: (r.component, r.component_size) for r in queries.carrier_airport_components(spark, sf_dir).collect()}
    _, pairs = duck_rows(
        _facts_sql(
            "SELECT DISTINCT airport, carrier, year, month FROM facts "
            "WHERE arr_flights > 0 AND year IS NOT NULL AND month IS NOT NULL"
        ),
        sf_dir,
    )
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_in_group = {}
    for airport, carrier, year, month in pairs:
        find(airport)
        key = (carrier, year, month)
        if key in first_in_group:
            a, b = find(first_in_group[key]), find(airport)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_in_group[key] = airport
    members = defaultdict(list)
    for airport in parent:
        members[find(airport)].append(airport)
    expected = {a: (min(ms), len(ms)) for ms in members.values() for a in ms}
    assert got == expected


def test_components_of_a_chain(spark):
    # A made-up chain of airports linked pairwise: labels must travel the whole chain.
    rows = [(f"A{i:02d}", f"G{i}") for i in range(12)] + [(f"A{i + 1:02d}", f"G{i}") for i in range(12)]
    rows += [("Z1", "H"), ("Z2", "H")]
    from flightlake.operators.graph import connected_components

    out = connected_components(spark.createDataFrame(rows, "airport string, grp string"), "airport", "grp").collect()
    labels = {r.airport: r.component for r in out}
    assert {labels[f"A{i:02d}"] for i in range(13)} == {"A00"}
    assert labels["Z2"] == "Z1"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_year(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = queries.delay_rate_forecast(spark, tables).collect()
    _, prev = duck_rows(
        _facts_sql(
            "SELECT carrier, month, 100.0 * sum(arr_del15) / NULLIF(sum(arr_flights), 0), "
            "(SELECT sum(f2.arr_flights) FROM facts f2 WHERE f2.carrier = facts.carrier AND f2.month = facts.month "
            " AND f2.year = 2024) FROM facts WHERE year = 2023 AND month BETWEEN 1 AND 12 GROUP BY carrier, month"
        ),
        tables,
    )
    last_year = {(c, m): (p, w) for c, m, p, w in prev}
    model_err = base_err = weight = 0.0
    for r in got:
        assert 0 <= r.forecast_percentage <= 100
        ly = last_year.get((r.carrier, r.month))
        if r.actual_percentage is None or ly is None or ly[0] is None or not ly[1]:
            continue
        w = float(ly[1])
        model_err += w * abs(r.forecast_percentage - r.actual_percentage)
        base_err += w * abs(ly[0] - r.actual_percentage)
        weight += w
    assert weight > 0
    assert model_err < base_err


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_model_beats_carrier_rate(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = queries.delay_rate_model(spark, tables).collect()
    _, rates = duck_rows(
        _facts_sql(
            "SELECT carrier, sum(arr_del15) / sum(arr_flights) FROM facts "
            "WHERE arr_flights > 0 AND year < 2024 GROUP BY carrier"
        ),
        tables,
    )
    carrier_rate = dict(rates)
    model = base = weight = 0.0
    for r in got:
        assert 0.0 <= r.predicted_rate <= 1.0
        w = r.arr_flights
        model += w * (r.predicted_rate - r.actual_rate) ** 2
        base += w * (carrier_rate.get(r.carrier, 0.0) - r.actual_rate) ** 2
        weight += w
    assert weight > 0
    assert (model / weight) ** 0.5 < (base / weight) ** 0.5


def test_clusters_cover_each_airport_once(spark, sf_dir):
    got = queries.airport_cause_clusters(spark, sf_dir).collect()
    airports = [r.airport for r in got]
    assert len(airports) == len(set(airports)) > 0
    for r in got:
        assert 0 <= r.cluster < 4
        shares = [r.carrier_share, r.weather_share, r.nas_share, r.security_share, r.late_aircraft_share]
        assert sum(shares) == pytest.approx(1.0)


def test_raw_profile_agrees_with_parts(spark, sf_dir):
    whole = {r.column_name: r for r in queries.raw_profile(spark, sf_dir).collect()}
    assert [whole[c].position for c in whole] == sorted(whole[c].position for c in whole)
    nulls = {r.column_name: r.null_count for r in queries.profile_null_counts(spark, sf_dir).collect()}
    stats = {r.column_name: r for r in queries.profile_numeric_stats(spark, sf_dir).collect()}
    samples = queries.profile_distinct_sample(spark, sf_dir).orderBy("column_name", "rank").collect()
    rows = queries.profile_row_count(spark, sf_dir).first().row_count
    schema = {r.column_name: r for r in queries.profile_schema(spark, sf_dir).collect()}
    for name, r in whole.items():
        assert r.row_count == rows
        assert r.null_count == nulls.get(name)
        assert r.data_type == schema[name].data_type and r.nullable == schema[name].nullable
        if name in stats:
            assert (r.min_value, r.max_value) == (stats[name].min_value, stats[name].max_value)
            assert r.avg_value == pytest.approx(stats[name].avg_value)
        else:
            assert r.min_value is None
    for column in ("carrier", "airport"):
        assert whole[column].sample_values == [s.value for s in samples if s.column_name == column]
    assert whole["carrier"].sample_values[0] is None


def test_profile_schema(spark, sf_dir):
    rows = queries.profile_schema(spark, sf_dir).collect()
    assert [r.position for r in rows] == list(range(1, 24))
    types = {r.column_name: r.data_type for r in rows}
    assert types["year"] == "int" and types["received_at"] == "timestamp" and types["arr_delay"] == "double"
