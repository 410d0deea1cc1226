"""Punctuality analytics over fact rows: rates by key, shares, ranks, rolling windows and rollups.

Every job aggregates first, so windows and joins run over one row per group (a carrier,
an airport-month, ...) instead of over raw rows, and the hot carrier or hub airports are
reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import percentage, ratio, valid_month
from flightlake.operators.reports import rate_columns
from flightlake.schemas import CAUSE_MINUTES, CAUSES
from flightlake.session import stored


def delay_rate_by_carrier_year(facts: DataFrame) -> DataFrame:
    """Rate per (carrier, year); NULL year is a group of its own."""
    return facts.groupBy("carrier", "year").agg(*rate_columns())


def delay_rate_by_country(facts: DataFrame) -> DataFrame:
    """Rate per airport country from the lookup; unmatched airports form the NULL group."""
    return facts.groupBy("iso_country").agg(*rate_columns())


def monthly_seasonality(facts: DataFrame) -> DataFrame:
    """Delay and cancellation rates per calendar month 1-12, across all years."""
    n = F.sum("arr_flights").cast("long")
    c = F.sum("arr_cancelled").cast("long")
    return (
        facts.filter(F.col("month").between(1, 12))
        .groupBy("month")
        .agg(*rate_columns(), c.alias("cancelled"), percentage(c, n).alias("cancel_percentage"))
    )


def cancellation_rate_by_airport_year(facts: DataFrame) -> DataFrame:
    """Cancellation and diversion rates per (airport, airport_name, year)."""
    n = F.sum("arr_flights").cast("long")
    c = F.sum("arr_cancelled").cast("long")
    d = F.sum("arr_diverted").cast("long")
    return facts.groupBy("airport", "airport_name", "year").agg(
        n.alias("flights"),
        c.alias("cancelled"),
        d.alias("diverted"),
        percentage(c, n).alias("cancel_percentage"),
        percentage(d, n).alias("divert_percentage"),
    )


def cause_minutes_pivot_by_year(facts: DataFrame) -> DataFrame:
    """Delay minutes per year, one column per cause (NULLs skipped)."""
    return facts.groupBy("year").agg(*[F.sum(m).alias(f"{c}_minutes") for c, m in zip(CAUSES, CAUSE_MINUTES)])


def cause_share_by_carrier(facts: DataFrame) -> DataFrame:
    """Each carrier's minutes per cause and the cause's share of the carrier's five totals."""
    wide = facts.groupBy("carrier").agg(*[F.sum(m).alias(f"_m_{c}") for c, m in zip(CAUSES, CAUSE_MINUTES)])
    causes = F.array(*[F.struct(F.lit(c).alias("cause"), F.col(f"_m_{c}").alias("minutes")) for c in CAUSES])
    long = wide.select("carrier", F.inline(causes))
    total = F.sum(F.coalesce("minutes", F.lit(0.0))).over(Window.partitionBy("carrier"))
    return long.select("carrier", "cause", "minutes", ratio("minutes", total).alias("share"))


def dominant_cause_by_airport(facts: DataFrame) -> DataFrame:
    """Per airport, the cause with most delay minutes (ties to the earlier cause) and its share."""
    sums = facts.groupBy("airport").agg(*[F.sum(m).alias(c) for c, m in zip(CAUSES, CAUSE_MINUTES)])
    filled = [F.coalesce(F.col(c), F.lit(0.0)) for c in CAUSES]
    total = filled[0]
    for x in filled[1:]:
        total = total + x
    best = F.greatest(*filled)
    pick = None
    for c, x in zip(reversed(CAUSES), reversed(filled)):
        pick = F.when(x == best, F.lit(c)) if pick is None else F.when(x == best, F.lit(c)).otherwise(pick)
    has_minutes = best > 0
    return sums.select(
        "airport",
        F.when(has_minutes, pick).alias("dominant_cause"),
        F.when(has_minutes, ratio(best, total)).alias("dominant_share"),
        total.alias("total_minutes"),
    )


def top_delayed_airports_per_carrier(facts: DataFrame, k: int = 5, min_flights: int = 1000) -> DataFrame:
    """Per carrier, its ``k`` airports with the highest delay rate among pairs with enough arrivals.

    The rank filter lets Spark keep only the top ``k`` per carrier inside each partition
    before the shuffle, so a carrier flying to many airports never lands whole on one task.
    """
    pairs = facts.groupBy("carrier", "airport").agg(*rate_columns()).filter(F.col("total_flights") >= min_flights)
    w = Window.partitionBy("carrier").orderBy(F.col("delay_percentage").desc_nulls_last(), F.col("airport").asc())
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("carrier", F.col("rank").cast("int"), "airport", "delayed_flights", "total_flights", "delay_percentage")
    )


def yoy_carrier_delay_change(facts: DataFrame) -> DataFrame:
    """Per (carrier, year): delay percentage, the previous year's, and the change."""
    yearly = delay_rate_by_carrier_year(facts.filter(F.col("year").isNotNull())).select(
        "carrier", "year", "delay_percentage"
    )
    prev = yearly.select(
        F.col("carrier").alias("_p_carrier"),
        (F.col("year") + 1).alias("_p_year"),
        F.col("delay_percentage").alias("prev_percentage"),
    )
    joined = yearly.join(
        prev, (F.col("carrier") == F.col("_p_carrier")) & (F.col("year") == F.col("_p_year")), "left"
    )
    return joined.select(
        "carrier",
        "year",
        "delay_percentage",
        "prev_percentage",
        (F.col("delay_percentage") - F.col("prev_percentage")).alias("change"),
    )


def rolling_12m_airport_delay_rate(facts: DataFrame) -> DataFrame:
    """Per (airport, year, month): the rate over that month and the 11 calendar months before it.

    The window runs over one row per airport-month, at most one per calendar month.
    """
    monthly = (
        facts.filter(valid_month())
        .groupBy("airport", "year", "month")
        .agg(F.sum("arr_flights").cast("long").alias("_n"), F.sum("arr_del15").cast("long").alias("_d"))
        .withColumn("_m", F.col("year") * 12 + F.col("month") - 1)
    )
    w = Window.partitionBy("airport").orderBy("_m").rangeBetween(-11, 0)
    n = F.sum("_n").over(w)
    d = F.sum("_d").over(w)
    return monthly.select(
        "airport",
        "year",
        "month",
        n.alias("flights_12m"),
        d.alias("delayed_12m"),
        percentage(d, n).alias("delay_percentage_12m"),
    )


def delay_rollup_year_carrier(facts: DataFrame) -> DataFrame:
    """Rates per (year, carrier), per year and overall in one result, told apart by ``level``."""
    agg = facts.rollup("year", "carrier").agg(*rate_columns(), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, F.lit("year_carrier"))
        .when(F.col("_gid") == 1, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    return agg.select(
        level.alias("level"), "year", "carrier", "delayed_flights", "total_flights", "delay_percentage"
    )


def carrier_market_share_by_airport(facts: DataFrame) -> DataFrame:
    """Each carrier's share of an airport's arrivals per year (NULL year left out)."""
    per = (
        facts.filter(F.col("year").isNotNull())
        .groupBy("airport", "year", "carrier")
        .agg(F.sum("arr_flights").cast("long").alias("flights"))
    )
    total = F.sum("flights").over(Window.partitionBy("airport", "year"))
    return per.select("airport", "year", "carrier", "flights", ratio("flights", total).alias("share"))


def airport_carrier_concentration(facts: DataFrame) -> DataFrame:
    """Per (airport, year): number of carriers, Herfindahl index of their arrivals, top carrier."""
    per = (
        facts.filter(F.col("year").isNotNull())
        .groupBy("airport", "year", "carrier")
        .agg(F.sum("arr_flights").cast("long").alias("flights"))
    )
    total = F.sum("flights").over(Window.partitionBy("airport", "year"))
    shares = per.withColumn("_total", total).filter(F.col("_total") > 0)
    share = F.col("flights") / F.col("_total")
    return shares.groupBy("airport", "year").agg(
        F.count(F.lit(1)).cast("long").alias("carriers"),
        F.sum(share * share).alias("hhi"),
        F.min_by("carrier", F.struct((-F.col("flights")).alias("f"), F.col("carrier").alias("c"))).alias(
            "top_carrier"
        ),
    )


def airports_served_per_carrier_year(facts: DataFrame) -> DataFrame:
    """Distinct airports and distinct (airport, month) pairs per (carrier, year), flights > 0."""
    return (
        facts.filter(F.col("arr_flights") > 0)
        .groupBy("carrier", "year")
        .agg(
            F.count_distinct("airport").alias("airports"),
            F.count_distinct(F.when(F.col("airport").isNotNull(), F.struct("airport", "month"))).alias("airport_months"),
        )
    )


def carrier_rank_by_year(facts: DataFrame) -> DataFrame:
    """Carriers ranked within each year from the lowest delay percentage; ties share a rank."""
    yearly = (
        facts.filter(F.col("year").isNotNull())
        .groupBy("year", "carrier")
        .agg(*rate_columns())
        .filter(F.col("total_flights") > 0)
    )
    w = Window.partitionBy("year").orderBy(F.col("delay_percentage").asc())
    return yearly.withColumn("rank", F.rank().over(w).cast("int"))


def cancellation_spikes(facts: DataFrame, min_months: int = 12, threshold: float = 3.0) -> DataFrame:
    """Airport-months whose cancellation rate lies more than ``threshold`` deviations above the airport's mean."""
    monthly = (
        facts.filter(F.col("year").isNotNull() & F.col("month").between(1, 12))
        .groupBy("airport", "year", "month")
        .agg(F.sum("arr_cancelled").alias("_c"), F.sum("arr_flights").alias("_n"))
        .filter(F.col("_n") > 0)
        .withColumn("cancel_rate", ratio("_c", "_n"))
    )
    stats = monthly.groupBy(F.col("airport").alias("_a")).agg(
        F.count(F.lit(1)).alias("_months"), F.avg("cancel_rate").alias("_mean"), F.stddev_pop("cancel_rate").alias("_sd")
    ).filter((F.col("_months") >= min_months) & (F.col("_sd") > 0))
    z = (F.col("cancel_rate") - F.col("_mean")) / F.col("_sd")
    return (
        monthly.join(stats, F.col("airport") == F.col("_a"))
        .withColumn("z", z)
        .filter(F.col("z") > threshold)
        .select("airport", "year", "month", "cancel_rate", "z")
    )


def airport_delay_shrunk_rate(facts: DataFrame) -> DataFrame:
    """Per airport rate shrunk toward the overall rate (beta-binomial, method of moments).

    The overall mean m, the flight-weighted variance v and the prior strength s are
    aggregates over the per-airport rows, which are stored first.
    """
    per = stored(
        facts.groupBy("airport")
        .agg(F.sum("arr_flights").cast("long").alias("flights"), F.sum("arr_del15").cast("long").alias("delayed"))
        .filter(F.col("flights") > 0)
        .withColumn("raw_rate", ratio("delayed", "flights"))
    )
    m_row = per.agg(ratio(F.sum("delayed"), F.sum("flights")).alias("m")).first()
    m = m_row["m"] if m_row else None
    if m is None:
        return per.select("airport", "flights", "delayed", "raw_rate", F.col("raw_rate").alias("shrunk_rate"))
    v = per.agg(ratio(F.sum(F.col("flights") * (F.col("raw_rate") - m) ** 2), F.sum("flights")).alias("v")).first()["v"]
    if v is None or v == 0:
        shrunk = F.lit(float(m))
    else:
        s = m * (1 - m) / v - 1
        if s > 0:
            shrunk = (F.col("delayed") + F.lit(s * m)) / (F.col("flights") + F.lit(s))
        else:
            shrunk = F.col("raw_rate")
    return per.select("airport", "flights", "delayed", "raw_rate", shrunk.cast("double").alias("shrunk_rate"))


def approx_airports_per_carrier(facts: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct airports per carrier, with its exact row count."""
    return (
        facts.filter(F.col("arr_flights") > 0)
        .groupBy("carrier")
        .agg(
            F.approx_count_distinct("airport", relative_sd).cast("double").alias("approx_airports"),
            F.count(F.lit(1)).alias("exact_rows"),
        )
    )


def approx_delay_per_flight_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of minutes per delayed arrival per carrier (rank error about 1/accuracy)."""
    value = F.col("arr_delay") / F.col("arr_del15")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return (
        facts.filter(F.col("arr_del15") > 0)
        .groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("carrier", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def sampled_delay_rate_by_carrier(facts: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Delay percentage per carrier estimated from a Bernoulli sample of its rows; one seed draws one sample."""
    sample = facts.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("sample_rows"),
        percentage(F.sum("arr_del15"), F.sum("arr_flights")).alias("est_delay_percentage"),
    )


def cause_trend_by_carrier_year(facts: DataFrame) -> DataFrame:
    """Each carrier's delay minutes per cause and year, with the cause's share of that year's minutes.

    One row per (carrier, year, cause); NULL year is a group of its own. Shows which causes
    move a carrier's delays from one year to the next.
    """
    wide = facts.groupBy("carrier", "year").agg(*[F.sum(m).alias(f"_m_{c}") for c, m in zip(CAUSES, CAUSE_MINUTES)])
    causes = F.array(*[F.struct(F.lit(c).alias("cause"), F.col(f"_m_{c}").alias("minutes")) for c in CAUSES])
    long = wide.select("carrier", "year", F.inline(causes))
    total = F.sum(F.coalesce("minutes", F.lit(0.0))).over(Window.partitionBy("carrier", "year"))
    return long.select("carrier", "year", "cause", "minutes", ratio("minutes", total).alias("share"))


def delay_rate_by_carrier_airport_month(facts: DataFrame) -> DataFrame:
    """Rate per (carrier, airport, year, month), the finest grain of the feed, for drill-down."""
    return facts.groupBy("carrier", "airport", "year", "month").agg(*rate_columns())
