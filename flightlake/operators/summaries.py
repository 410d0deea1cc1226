"""Carrier summaries by the newest version of each record: kept up to date, and as they stood in earlier years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.functions import percentage, to_whole_int
from flightlake.operators.revisions import with_natural_key
from flightlake.schemas import NATURAL_KEY
from flightlake.sources.versions import read_version, replace_tables

SUMMARY_KEY = ("carrier", "year", "month")


def valid_versions(raw: DataFrame) -> DataFrame:
    """Delivered versions with a full natural key that the silver rules keep."""
    return with_natural_key(raw).filter((to_whole_int("arr_flights") >= 0) & (F.col("arr_delay").try_cast("double") >= 0))


def _newest() -> Column:
    """The latest version: by time received, then file, arrivals and delayed arrivals (NULL lowest)."""
    return F.max(F.struct("received_at", "source_file", "arr_flights", "arr_del15"))


def _counts(version: str) -> dict[str, Column]:
    return {
        "total_flights": to_whole_int(f"{version}.arr_flights").cast("long"),
        "delayed_flights": F.coalesce(to_whole_int(f"{version}.arr_del15"), F.lit(0)).cast("long"),
    }


def monthly_summary(raw: DataFrame) -> DataFrame:
    """Per (carrier, year, month): arrivals, delayed arrivals and their percentage, each record once."""
    newest = valid_versions(raw).groupBy(*NATURAL_KEY).agg(_newest().alias("_v")).withColumns(_counts("_v"))
    sums = newest.groupBy(*SUMMARY_KEY).agg(F.sum("total_flights").alias("total_flights"), F.sum("delayed_flights").alias("delayed_flights"))
    return sums.withColumn("delay_percentage", percentage("delayed_flights", "total_flights"))


def refresh_monthly_summary(spark: SparkSession, path: str, raw: DataFrame, arrived: DataFrame) -> DataFrame:
    """Bring the summary stored at ``path`` up to date after the rows ``arrived``, which ``raw`` holds too.

    Only months that occur in ``arrived`` are computed again; the others stay as stored.
    Returns the summary with each row's ``previous_percentage`` and a ``status``: 'new',
    'changed' or 'unchanged'.
    """
    columns = [*SUMMARY_KEY, "total_flights", "delayed_flights", "delay_percentage"]
    stored = read_version(spark, path).select(*columns)
    months = valid_versions(arrived).select("year", "month").distinct()
    fresh = monthly_summary(raw.join(months, ["year", "month"], "left_semi")).select(*columns)
    before = stored.select(*SUMMARY_KEY, F.struct("total_flights", "delayed_flights", "delay_percentage").alias("_before"))
    after = fresh.select(*SUMMARY_KEY, F.struct("total_flights", "delayed_flights", "delay_percentage").alias("_after"))
    both = before.join(after, list(SUMMARY_KEY), "full")
    same = F.col("_after").isNull() | (
        (F.col("_before.total_flights") == F.col("_after.total_flights"))
        & (F.col("_before.delayed_flights") == F.col("_after.delayed_flights"))
    )
    status = F.when(F.col("_before").isNull(), "new").when(same, "unchanged").otherwise("changed")
    now = F.when(status == "unchanged", F.col("_before")).otherwise(F.col("_after"))
    refreshed = both.select(
        *SUMMARY_KEY, now.alias("_now"), F.col("_before.delay_percentage").alias("previous_percentage"), status.alias("status")
    ).select(*SUMMARY_KEY, "_now.*", "previous_percentage", "status")
    replace_tables(spark, {path: refreshed})
    return read_version(spark, path)


def carrier_report_as_of(raw: DataFrame) -> DataFrame:
    """The yearly report per carrier as known at the end of each year in which rows were received.

    Each record counts by its latest version of the time. A version adds its counts in the
    year that brought it and takes those of the one before away, so running sums over these
    changes give every report without repeating the records for each year.
    """
    received = F.year(F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int")))  # in UTC
    dated = valid_versions(raw).withColumn("as_of_year", received)
    versions = dated.groupBy(*NATURAL_KEY, "as_of_year").agg(_newest().alias("_v")).withColumns(_counts("_v"))
    earlier = Window.partitionBy(*NATURAL_KEY).orderBy("as_of_year")
    change = {c: F.col(c) - F.lag(c, 1, 0).over(earlier) for c in ("total_flights", "delayed_flights")}
    changes = versions.withColumns(change).groupBy("carrier", "year", "as_of_year").agg(*(F.sum(c).alias(c) for c in change))

    years = dated.select(F.col("as_of_year").alias("_year")).distinct()  # one row a year, whatever the table's size
    first = changes.groupBy("carrier", "year").agg(F.min("as_of_year").alias("_first"))
    listed = first.join(F.broadcast(years), F.col("_year") >= F.col("_first")).select("carrier", "year", F.col("_year").alias("as_of_year"))
    so_far = Window.partitionBy("carrier", "year").orderBy("as_of_year")
    report = listed.join(changes, ["carrier", "year", "as_of_year"], "left").select(
        "as_of_year", "carrier", "year", *(F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in change)
    )
    return report.withColumn("delay_percentage", percentage("delayed_flights", "total_flights"))
