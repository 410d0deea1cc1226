"""Lasting shifts in a carrier's delays, distinct airports over any period, and how certain a ranking is."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.functions import percentage, to_whole_int
from flightlake.session import stored
from flightlake.sources.versions import read_version, replace_tables

ROUNDING = 1e-9  # costs that differ by less, relative to the larger, count as equal
SKETCH_BITS = 14  # 16,384 registers of half a byte, for errors of under 1 %
RESAMPLES = 2000


def best_cuts(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where the cheapest division of a series into segments of ``least`` or more values cuts it.

    A division costs the squared distances from each segment's mean, and ``penalty`` for each
    segment. Of equal costs the fewest segments count, then the earlier cuts.
    """
    n, centred = len(values), values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    # The best division of what follows each place: cost, segments, next cut.
    best: dict[int, tuple[float, int, int]] = {n: (0.0, 0, n)}
    for start in [*range(n - least, least - 1, -1), 0]:
        for end in [*range(start + least, n - least + 1), n]:
            inside = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cost, segments = max(inside, 0.0) + penalty + best[end][0], best[end][1] + 1
            held = best.get(start)
            if held is None:
                best[start] = cost, segments, end
                continue
            equal = abs(cost - held[0]) <= ROUNDING * max(abs(cost), abs(held[0]))
            if (segments, end) < held[1:] if equal else cost < held[0]:
                best[start] = cost, segments, end
    cuts, at = [], best[0][2]
    while at < n:
        cuts.append(at)
        at = best[at][2]
    return cuts


def carrier_delay_shifts(summary: DataFrame, least: int = 12) -> DataFrame:
    """The periods in which a carrier's monthly delay percentage stays at one level.

    ``summary`` has a row for each carrier and month. A series is cut only where that lowers the
    squared distances from each period's mean by more than the noise between neighbouring months
    would (its mean square times the logarithm of the months). Periods have ``least`` or more months; series
    under twice that stay whole. Each carrier's series has one value for each month of the calendar at most.
    """

    def segments(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["year", "month"], ignore_index=True)
        values = rows.delay_percentage.to_numpy(float)
        cuts = best_cuts(values, least, math.log(len(values)) * np.mean(np.diff(values) ** 2)) if len(values) >= 2 * least else []
        starts, ends = [0, *cuts], [*cuts, len(values)]
        means = pd.Series([values[a:b].mean() for a, b in zip(starts, ends, strict=True)])
        first, last = rows.iloc[starts].reset_index(), rows.iloc[[b - 1 for b in ends]].reset_index()
        return pd.DataFrame({
            "carrier": first.carrier, "from_year": first.year, "from_month": first.month, "to_year": last.year, "to_month": last.month,
            "months": np.subtract(ends, starts), "mean_percentage": means, "change": means.diff(),
        })

    known = summary.where("month BETWEEN 1 AND 12 AND year IS NOT NULL AND delay_percentage IS NOT NULL")
    found = known.select("carrier", "year", "month", "delay_percentage").groupBy("carrier").applyInPandas(
        segments,
        "carrier string, from_year int, from_month int, to_year int, to_month int, months int, mean_percentage double, change double",
    )
    return found.withColumn("change", F.when(~F.isnan("change"), F.col("change")))


def store_airport_sketches(spark: SparkSession, silver: DataFrame, path: str) -> DataFrame:
    """Keep one sketch of fixed size for each month: which airports were served, as far as counting them needs."""
    served = silver.where("arr_flights > 0 AND airport IS NOT NULL AND date IS NOT NULL")
    replace_tables(spark, {path: served.groupBy("date").agg(F.hll_sketch_agg("airport", F.lit(SKETCH_BITS)).alias("sketch"))})
    return read_version(spark, path)


def airports_in_periods(sketches: DataFrame) -> DataFrame:
    """The estimated number of distinct airports from each month to every later one, from the months' sketches alone.

    From each first month on, the sketches are united month by month, so that a period costs one union.
    """
    first = sketches.select(F.col("date").alias("from_month"))
    periods = first.join(sketches.withColumnRenamed("date", "to_month"), F.col("from_month") <= F.col("to_month"))
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    united = F.hll_union_agg("sketch").over(so_far)
    return periods.select("from_month", "to_month", F.hll_sketch_estimate(united).cast("double").alias("airports"))


def carrier_ranking_certainty(silver: DataFrame, least_months: int = 24, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """Each carrier's delay percentage and rank, with the range it could have had by the chance of which months there were.

    Months are drawn again and again, with replacement, as many as there are and for all carriers alike.
    ``low`` and ``high`` hold 95 % of a carrier's percentages; ``ahead_of_next`` is the share of draws in
    which it is more punctual than the next in rank. Draws work on one row for each carrier and month.
    """
    rows = silver.where("carrier IS NOT NULL AND airport IS NOT NULL AND date IS NOT NULL")
    sums = (F.sum("arr_flights").cast("long").alias("flights"), F.sum(F.coalesce(to_whole_int("arr_del15"), F.lit(0))).cast("long").alias("delayed"))
    monthly = stored(rows.groupBy("carrier", "date").agg(*sums))
    numbered = monthly.select("date").distinct().withColumn("number", F.row_number().over(Window.orderBy("date")) - 1)  # the months of the calendar
    months = numbered.count()
    totals = monthly.groupBy("carrier").agg(
        F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"), F.count_if(F.col("flights") > 0).alias("months")
    )
    ranked = stored(
        totals.where(F.col("months") >= least_months)
        .withColumn("delay_percentage", percentage("delayed", "flights"))
        .select("carrier", "delay_percentage", F.row_number().over(Window.orderBy("delay_percentage", "carrier")).alias("rank"))  # a row for each carrier
    )
    spark = silver.sparkSession
    draws = spark.range(resamples * months).select(
        F.floor(F.col("id") / months).alias("draw"), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(months, 1))).alias("number")
    )
    drawn = draws.groupBy("draw", "number").agg(F.count(F.lit(1)).alias("times")).join(numbered, "number").join(monthly, "date").join(ranked, "carrier")
    shares = drawn.groupBy("draw", "carrier", "rank").agg(
        percentage(F.sum(F.col("delayed") * F.col("times")), F.sum(F.col("flights") * F.col("times"))).alias("share")
    )
    following = F.lead("share").over(Window.partitionBy("draw").orderBy("rank"))
    ahead = F.when(following.isNotNull(), (F.col("share") < following).cast("double"))
    certainty = shares.withColumn("ahead", ahead).groupBy("carrier").agg(
        F.percentile("share", F.lit(0.025)).alias("low"), F.percentile("share", F.lit(0.975)).alias("high"), F.avg("ahead").alias("ahead_of_next")
    )
    return ranked.join(certainty, "carrier").select("carrier", "rank", "delay_percentage", "low", "high", "ahead_of_next")
