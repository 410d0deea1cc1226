"""Carrier and airport effects on punctuality: ranks at an airport, expected delays, yearly change.

All work on silver rows with both codes, each counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import percentage, to_whole_int
from flightlake.session import stored

TOLERANCE = 0.0005  # of a carrier's or airport's delayed arrivals
TOLERATED_FLIGHTS = 0.25
UPDATES_PER_PASS = 4


def _counted(silver: DataFrame) -> DataFrame:
    delayed = F.coalesce(to_whole_int("arr_del15"), F.lit(0))
    return silver.filter(F.col("carrier").isNotNull() & F.col("airport").isNotNull()).withColumn("arr_del15", delayed)


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("arr_flights").cast("long").alias("total_flights"), F.sum("arr_del15").cast("long").alias("delayed_flights")
    )


def carrier_delay_percentile_by_airport(silver: DataFrame) -> DataFrame:
    """Where each carrier's rate ranks among all at an airport: 0 is the most punctual, 100 the least.

    Carriers with equal rates share a percentile; a carrier alone at its airport has none.
    """
    rates = _sums(_counted(silver), "airport", "carrier").filter("total_flights > 0")
    rates = rates.withColumn("delay_percentage", percentage("delayed_flights", "total_flights"))
    there = Window.partitionBy("airport")
    return rates.withColumns({
        "carriers": F.count(F.lit(1)).over(there),
        "percentile": F.percent_rank().over(there.orderBy("delay_percentage")) * 100,
    }).withColumn("percentile", F.when(F.col("carriers") > 1, F.col("percentile")))


def carrier_airport_excess_delay(silver: DataFrame) -> DataFrame:
    """Late arrivals that carrier and airport together lead one to expect, and the excess over them.

    Expected are total_flights * carrier_factor * airport_factor. The factors are scaled in
    turn until the expected arrivals of every carrier and every airport sum to the delayed ones.
    Where this nears its end only slowly, as with a carrier that is never late at an airport where
    others are, each pass goes on in the direction of the last one, further each time that this helps.
    """
    rows = _counted(silver).withColumn("arr_del15", F.greatest("arr_del15", F.lit(0)))
    cells = stored(_sums(rows, "carrier", "airport").filter("total_flights > 0"))

    def scaled(key: str, other: str, factors: DataFrame) -> DataFrame:
        """The factor of each ``key`` that makes its sum right, given those of ``other``."""
        weight = F.sum(F.col("total_flights") * F.col(f"{other}_factor"))
        factor = F.coalesce(F.try_divide(F.sum("delayed_flights").cast("double"), weight), F.lit(0.0))
        return cells.join(factors, other).groupBy(key).agg(factor.alias(f"{key}_factor"))

    reached = cells.select("carrier").distinct().withColumns({"carrier_factor": F.lit(1.0), "_before": F.lit(1.0)})
    push, least = 0, float("inf")
    while True:
        # A factor stays within what a double holds, however far the last change is carried on.
        further = F.pow(F.coalesce(F.try_divide("carrier_factor", "_before"), F.lit(1.0)), F.lit(float(push)))
        onward = F.col("carrier_factor") * F.least(F.greatest(further, F.lit(1e-6)), F.lit(1e6))
        carriers = reached.select("carrier", onward.alias("carrier_factor"))
        for _ in range(UPDATES_PER_PASS):
            airports = scaled("airport", "carrier", carriers)
            carriers = scaled("carrier", "airport", airports)
        carriers = stored(carriers)
        airports = stored(scaled("airport", "carrier", carriers))
        expected = F.col("total_flights") * F.col("carrier_factor") * F.col("airport_factor")
        fitted = cells.join(carriers, "carrier").join(airports, "airport").withColumn("expected", expected)
        # The airports' sums are right after their own update; the carriers' tell how far the two agree.
        sums = fitted.groupBy("carrier").agg(F.sum("expected").alias("e"), F.sum("delayed_flights").alias("d"))
        gap = F.abs(F.col("e") - F.col("d"))
        off, total = sums.agg(F.count_if(gap > F.greatest(F.col("d") * TOLERANCE, F.lit(TOLERATED_FLIGHTS))), F.sum(gap)).first()
        if not off:
            break
        if total < least:
            before = reached.select("carrier", F.col("carrier_factor").alias("_before"))
            reached, least, push = stored(carriers.join(before, "carrier")), total, 2 * push + 1
        elif push:
            push = 0
        else:
            least = float("inf")  # rounding alone made it worse; go on from here
    return fitted.select(
        "carrier", "airport", "total_flights", "delayed_flights", "carrier_factor", "airport_factor", "expected",
        (F.col("delayed_flights") - F.col("expected")).alias("excess"),
    )


def delay_change_decomposition(silver: DataFrame) -> DataFrame:
    """Each year's change in the delay percentage, split into changed rates and shifted traffic.

    A carrier at an airport adds its mean share times the change of its rate to
    ``rate_effect``, and its mean rate times the change of its share to ``mix_effect``. One
    absent from a year has no share there and the rate of the other year.
    """
    rows = _counted(silver).filter(F.col("year").isNotNull() & (F.col("arr_flights") != 0))
    pairs = stored(_sums(rows, "year", "carrier", "airport"))
    years = pairs.groupBy("year").agg(F.sum("total_flights").alias("n"), F.sum("delayed_flights").alias("d"))
    share_of_year = pairs.join(years, "year").select(
        "year", "carrier", "airport",
        F.struct((F.col("total_flights") / F.col("n")).alias("s"), percentage("delayed_flights", "total_flights").alias("r")).alias("now"),
    )
    following = share_of_year.select((F.col("year") + 1).alias("year"), "carrier", "airport", F.col("now").alias("before"))
    s, s0 = F.coalesce("now.s", F.lit(0.0)), F.coalesce("before.s", F.lit(0.0))
    r, r0 = F.coalesce("now.r", "before.r"), F.coalesce("before.r", "now.r")
    effects = share_of_year.join(following, ["year", "carrier", "airport"], "full").groupBy("year").agg(
        F.sum((s + s0) / 2 * (r - r0)).alias("rate_effect"), F.sum((r + r0) / 2 * (s - s0)).alias("mix_effect")
    )
    rates = years.select("year", percentage("d", "n").alias("delay_percentage"))
    previous = rates.select((F.col("year") + 1).alias("year"), F.col("delay_percentage").alias("prev_percentage"))
    change = (F.col("delay_percentage") - F.col("prev_percentage")).alias("change")
    return rates.join(previous, "year").join(effects, "year").select(
        "year", "delay_percentage", "prev_percentage", change, "rate_effect", "mix_effect"
    )
