"""Reports and SQL over the gold star agree with the reports over the raw inputs."""

from __future__ import annotations

import json

from flightlake import queries
from flightlake.plans import gold_sql
from tests.support import assert_same_rows


def test_suite_equals_the_single_reports(spark, small_dir):
    # These inputs hold codes with two names, which must not count a flight twice.
    suite = queries.gold_report_suite(spark, small_dir).collect()
    for report in gold_sql.SUITE:
        expected = getattr(queries, report.__name__)(spark, small_dir).toJSON().collect()
        got = [json.loads(r.result) for r in sorted(suite, key=lambda r: r.position) if r.report == report.__name__]
        assert_same_rows([tuple(sorted(r.items())) for r in got], [tuple(sorted(json.loads(r).items())) for r in expected])


def test_sql_with_parameters(spark, small_dir):
    reach = queries.gold_sql(spark, small_dir).collect()
    one = queries.gold_sql(spark, small_dir, "SELECT sum(arr_flights) AS n FROM fact_flight_performance").first()
    assert sum(r.flights or 0 for r in reach) == one.n
