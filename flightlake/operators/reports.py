"""The nine fixed punctuality reports, over fact rows.

Fact rows are enriched rows with both codes, counts as int (``enrich.fact_rows``), one
per enriched row. Rates are ratios of sums, never means of per-row ratios, because a row
is a monthly total. Every report is one partial-then-final aggregation; only the small
final result is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions import percentage, sum_or_null
from flightlake.schemas import CAUSE_COUNTS, CAUSE_MINUTES, CAUSES


def rate_columns(delayed: str = "arr_del15", flights: str = "arr_flights") -> list[Column]:
    """delayed_flights, total_flights (both bigint) and delay_percentage (NULL over 0 flights)."""
    d = F.sum(delayed).cast("long")
    n = F.sum(flights).cast("long")
    return [d.alias("delayed_flights"), n.alias("total_flights"), percentage(d, n).alias("delay_percentage")]


def delayed_flight_percentage(facts: DataFrame) -> DataFrame:
    """One row: 100 * sum(arr_del15) / sum(arr_flights) over all fact rows."""
    return facts.agg(percentage(F.sum("arr_del15"), F.sum("arr_flights")).alias("delayed_flight_percentage"))


def delay_rate_by_carrier(facts: DataFrame) -> DataFrame:
    """Rate per carrier name, worst first; codes sharing a name merge, ties by name."""
    return (
        facts.groupBy("carrier_name")
        .agg(*rate_columns())
        .orderBy(F.col("delay_percentage").desc_nulls_last(), F.col("carrier_name").asc_nulls_last())
    )


def delay_rate_by_airport(facts: DataFrame) -> DataFrame:
    """Rate per airport name, worst first; codes sharing a name merge, ties by name."""
    return (
        facts.groupBy("airport_name")
        .agg(*rate_columns())
        .orderBy(F.col("delay_percentage").desc_nulls_last(), F.col("airport_name").asc_nulls_last())
    )


def carrier_monthly_delay_rate(facts: DataFrame, carrier: str = "AA") -> DataFrame:
    """Month-by-month rate of one cleaned carrier code, in time order; an absent code gives no rows.

    The code filter is a plain equality, so it is pushed below the aggregation.
    """
    return (
        facts.filter(F.col("carrier") == F.lit(carrier))
        .groupBy("year", "month")
        .agg(*rate_columns())
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def delay_counts_by_cause(facts: DataFrame) -> DataFrame:
    """One row: the sum of each cause's late-arrival count."""
    return facts.agg(*[F.sum(ct).alias(f"{c}_delay_count") for c, ct in zip(CAUSES, CAUSE_COUNTS)])


def delay_minutes_by_cause(facts: DataFrame) -> DataFrame:
    """One row: the sum of each cause's delay minutes."""
    return facts.agg(*[F.sum(m).alias(f"{c}_delay_minutes") for c, m in zip(CAUSES, CAUSE_MINUTES)])


def avg_delay_per_delayed_flight(facts: DataFrame) -> DataFrame:
    """One row: sum(arr_delay) / sum(arr_del15) over rows with arr_del15 > 0."""
    delayed = facts.filter(F.col("arr_del15") > 0)
    return delayed.agg(
        F.try_divide(F.sum("arr_delay").cast("double"), F.sum("arr_del15").cast("double")).alias(
            "avg_delay_per_delayed_flight"
        )
    )


def yearly_delay_trend(facts: DataFrame, first_year: int = 2000, rowwise_average: bool = False) -> DataFrame:
    """Per year from ``first_year``: cause minutes, cause-attributed delayed arrivals, average delay.

    ``total_delay_minutes`` and ``total_delayed_flights`` skip a row when any of its five
    terms is NULL. The average divides by sum(arr_del15); its numerator is the five
    column sums added up (each skipping NULLs), or with ``rowwise_average`` the
    row-complete ``total_delay_minutes``. Rounded to 2 places, half away from zero.
    """
    minutes = sum_or_null(list(CAUSE_MINUTES))
    counts = sum_or_null(list(CAUSE_COUNTS))
    total_minutes = F.sum(minutes)
    if rowwise_average:
        numerator = total_minutes
    else:
        numerator = sum_or_null([F.sum(m) for m in CAUSE_MINUTES])
    average = F.round(F.try_divide(numerator.cast("double"), F.sum("arr_del15").cast("double")), 2)
    return (
        facts.filter(F.col("year") >= first_year)
        .groupBy("year")
        .agg(
            total_minutes.cast("double").alias("total_delay_minutes"),
            F.sum(counts).cast("double").alias("total_delayed_flights"),
            average.alias("average_delay_per_delayed_flight"),
        )
        .orderBy("year")
    )


def yearly_delay_trend_rowwise(facts: DataFrame, first_year: int = 2000) -> DataFrame:
    """As ``yearly_delay_trend``, with the average's numerator counting only row-complete minutes."""
    return yearly_delay_trend(facts, first_year, rowwise_average=True)


def cancellations_by_carrier_year(facts: DataFrame) -> DataFrame:
    """Cancelled and diverted arrivals per (carrier, carrier_name, year), by year then code."""
    return (
        facts.groupBy("carrier", "carrier_name", "year")
        .agg(
            F.sum("arr_cancelled").cast("long").alias("total_cancellations"),
            F.sum("arr_diverted").cast("long").alias("total_diversions"),
        )
        .orderBy(
            F.col("year").asc_nulls_first(),
            F.col("carrier").asc_nulls_first(),
            F.col("carrier_name").asc_nulls_first(),
        )
    )
