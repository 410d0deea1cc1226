"""Carrier name history as validity periods (a type-2 slowly changing dimension)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import clean_text, month_start


def carrier_name_history(raw: DataFrame) -> DataFrame:
    """One row per run of an unchanged carrier name across the carrier's reported months.

    A month's name is the name on most of its rows (ties to the smallest). Rows are first
    reduced to one per (carrier, month), so the window walks at most one row per calendar
    month per carrier.
    """
    rows = raw.select(
        clean_text("carrier").alias("carrier"),
        clean_text("carrier_name").alias("carrier_name"),
        "year",
        "month",
    ).filter(
        F.col("carrier").isNotNull()
        & F.col("carrier_name").isNotNull()
        & F.col("year").isNotNull()
        & F.col("month").between(1, 12)
    )
    counts = rows.groupBy("carrier", "year", "month", "carrier_name").agg(F.count(F.lit(1)).alias("_n"))
    monthly = counts.groupBy("carrier", "year", "month").agg(
        F.min_by("carrier_name", F.struct((-F.col("_n")).alias("n"), F.col("carrier_name").alias("name"))).alias(
            "carrier_name"
        )
    )
    by_month = Window.partitionBy("carrier").orderBy("year", "month")
    starts = (
        monthly.withColumn("_prev", F.lag("carrier_name").over(by_month))
        .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("carrier_name")))
        .withColumn("valid_from", month_start("year", "month"))
    )
    by_start = Window.partitionBy("carrier").orderBy("valid_from")
    return starts.select(
        "carrier",
        "carrier_name",
        "valid_from",
        F.lead("valid_from").over(by_start).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
