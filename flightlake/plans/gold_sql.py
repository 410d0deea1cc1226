"""The gold star under fixed names: SQL of the caller's own, and the nine fixed reports in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators import reports
from flightlake.plans.layers import GoldStar

SUITE = (
    reports.delayed_flight_percentage,
    reports.delay_rate_by_carrier,
    reports.delay_rate_by_airport,
    reports.carrier_monthly_delay_rate,
    reports.delay_counts_by_cause,
    reports.delay_minutes_by_cause,
    reports.avg_delay_per_delayed_flight,
    reports.yearly_delay_trend,
    reports.cancellations_by_carrier_year,
)

# How many airports each carrier code serves, and with how many flights.
CARRIER_REACH = """
    FROM fact_flight_performance
    JOIN dim_carrier USING (carrier_id)
    SELECT carrier, count(DISTINCT airport_id) AS airports, sum(arr_flights) AS flights
    GROUP BY carrier
"""


def gold_sql(spark: SparkSession, star: GoldStar, text: str, args: dict | None = None) -> DataFrame:
    """Register the gold tables as session views, then run SQL with named parameters over them."""
    star.dim_carrier.createOrReplaceTempView("dim_carrier")
    star.dim_airport.createOrReplaceTempView("dim_airport")
    star.fact.createOrReplaceTempView("fact_flight_performance")
    return spark.sql(text, args=args or None)


def named_facts(star: GoldStar) -> DataFrame:
    """Fact rows with the codes and names of their members in place of the ids."""
    return star.fact.join(star.dim_carrier, "carrier_id").join(star.dim_airport, "airport_id")


def gold_report_suite(star: GoldStar) -> DataFrame:
    """All nine reports one after another, delivered as one table: report, position, row as JSON.

    ``position`` increases along each report's own row order (it is unique, not dense), so
    no report is funnelled through one task to be numbered.
    """
    facts = named_facts(star)
    parts = []
    for report in SUITE:
        rows = report(facts)
        parts.append(rows.select(
            F.lit(report.__name__).alias("report"),
            F.monotonically_increasing_id().alias("position"),
            F.to_json(F.struct(*rows.columns)).alias("result"),
        ))
    return reduce(DataFrame.unionByName, parts)
