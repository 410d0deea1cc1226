"""Incremental loads: extending a stored carrier dimension and loading deliveries in received order.

Deliveries are the delivered files (``source_file``), ordered by their earliest
``received_at``, ties by file name. A carrier member first seen in a delivery gets the
next id after the current maximum; ids never change afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators.clean import (
    cast_and_drop_missing,
    derive_month_date,
    filter_corrupt_rows,
    normalize_all_strings,
    normalize_categoricals,
)
from flightlake.operators.derive import add_derived_fields
from flightlake.operators.enrich import enriched_rows, fact_rows
from flightlake.operators.keys import dense_ids, extend_dimension
from flightlake.schemas import STAT_COLUMNS
from flightlake.session import materialize


def incremental_carrier_dimension(stored: DataFrame, enriched: DataFrame) -> DataFrame:
    """Stored carrier dimension plus one row per enriched code it lacks (exact comparison).

    A new code takes one of its enriched names (the smallest). Stored rows are kept as
    they are, even for carriers that no longer report.
    """
    members = (
        enriched.filter(F.col("carrier").isNotNull())
        .groupBy("carrier")
        .agg(F.min("carrier_name").alias("carrier_name"))
    )
    return extend_dimension(stored, members, "carrier", "carrier_name", "carrier_id", match_on=("carrier",))


def delivery_order(raw: DataFrame) -> DataFrame:
    """One row per delivered file with its step number (1, 2, ...) in received order."""
    firsts = raw.groupBy("source_file").agg(F.min("received_at").alias("first_received_at"))
    return dense_ids(firsts, ["first_received_at", "source_file"], "step").select(
        "source_file", "first_received_at", "step"
    )


def clean_statistics_keeping(raw: DataFrame, extra: str) -> DataFrame:
    """Silver rules applied to rows without repeats, keeping column ``extra``."""
    return (
        raw.select(*STAT_COLUMNS, extra)
        .transform(cast_and_drop_missing)
        .transform(derive_month_date)
        .transform(normalize_categoricals)
        .transform(filter_corrupt_rows)
    )


@dataclass(frozen=True)
class IncrementalStore:
    """Folders of the incrementally loaded gold tables and of the raw rows loaded so far.

    The fact has one folder for each delivery that brought rows.
    """

    base: str

    @property
    def dim_carrier(self) -> str:
        return f"{self.base}/dim_carrier"

    @property
    def fact(self) -> str:
        return f"{self.base}/fact_rows"

    @property
    def loaded(self) -> str:
        return f"{self.base}/loaded_rows"


def _member_order() -> list[Column]:
    """Members of one delivery are numbered by code, NULL last, then name, NULL first."""
    return [F.col("carrier").asc_nulls_last(), F.col("carrier_name").asc_nulls_first()]


def _append_facts(silver: DataFrame, store: IncrementalStore) -> None:
    """Add the fact rows of ``silver`` to the folders of their ``delivery``."""
    facts = fact_rows(add_derived_fields(silver)).hint("rebalance", "delivery")
    facts.write.mode("append").partitionBy("delivery").parquet(store.fact)


def carrier_dimension(spark: SparkSession, store: IncrementalStore) -> DataFrame:
    """The stored carrier members that have a code."""
    return spark.read.parquet(store.dim_carrier).filter(F.col("carrier").isNotNull())


def load_history(
    spark: SparkSession, raw: DataFrame, carriers: DataFrame, airports: DataFrame, store: IncrementalStore
) -> DataFrame:
    """Load all deliveries of ``raw`` into an empty store in one pass; returns the carrier dimension.

    The tables are those that loading one delivery after the other gives: a row belongs to the
    first delivery that brought it, and a member is numbered in the first delivery that has it.
    ``load_delivery`` continues from there.
    """
    steps = delivery_order(raw).select("source_file", "step")
    first = F.min(F.struct("step", F.col("source_file").alias("delivery"))).alias("first")
    arrived = raw.select(*STAT_COLUMNS, "source_file").join(steps, "source_file")
    rows = materialize(arrived.groupBy(*STAT_COLUMNS).agg(first), "delivery-rows")
    silver = clean_statistics_keeping(rows, "first")
    enriched = enriched_rows(silver, normalize_all_strings(carriers), normalize_all_strings(airports))
    members = enriched.groupBy("carrier", "carrier_name").agg(F.min("first.step").alias("step"))
    dim = dense_ids(members, [F.col("step").asc(), *_member_order()], "carrier_id")
    dim.select("carrier_id", "carrier", "carrier_name").write.parquet(store.dim_carrier)
    _append_facts(silver.withColumn("delivery", F.col("first.delivery")).drop("first"), store)
    rows.select(*STAT_COLUMNS).write.parquet(store.loaded)
    return carrier_dimension(spark, store)


def load_delivery(
    spark: SparkSession,
    delivery: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    store: IncrementalStore,
    first: bool = False,
) -> None:
    """Load the rows of one file: skip those already loaded, append new carrier members and fact rows.

    A row is skipped when it equals an already loaded row in the 21 statistic columns.
    New members are numbered after the stored maximum, in ascending byte order of
    carrier with NULL last, then carrier_name with NULL first. Every write appends, so stored ids and
    fact rows are never rewritten.
    """
    stats = delivery.groupBy(*STAT_COLUMNS).agg(F.min("source_file").alias("delivery"))
    if not first:
        loaded = spark.read.parquet(store.loaded)
        cond = None
        for c in STAT_COLUMNS:
            e = F.col(c).eqNullSafe(F.col(f"_l_{c}"))
            cond = e if cond is None else cond & e
        stats = stats.join(loaded.select(*[F.col(c).alias(f"_l_{c}") for c in STAT_COLUMNS]), cond, "left_anti")
    stats = materialize(stats, "delivery-rows")
    silver = clean_statistics_keeping(stats, "delivery")
    enriched = enriched_rows(silver, normalize_all_strings(carriers), normalize_all_strings(airports))
    members = enriched.select("carrier", "carrier_name").distinct()
    order = _member_order()
    if first:
        dim = dense_ids(members, order, "carrier_id").select("carrier_id", "carrier", "carrier_name")
        new_members = dim
    else:
        stored = spark.read.parquet(store.dim_carrier)
        dim = extend_dimension(
            stored, members, "carrier", "carrier_name", "carrier_id", match_on=("carrier", "carrier_name"), order_by=order
        )
        dim = materialize(dim, "carrier-dimension")
        new_members = dim.join(stored.select("carrier_id"), "carrier_id", "left_anti")
    new_members.write.mode("append").parquet(store.dim_carrier)
    _append_facts(silver, store)
    stats.select(*STAT_COLUMNS).write.mode("append").parquet(store.loaded)


def load_deliveries(
    spark: SparkSession, raw: DataFrame, carriers: DataFrame, airports: DataFrame, store: IncrementalStore
) -> DataFrame:
    """Load every delivery of ``raw`` one at a time in received order; returns the carrier dimension.

    Meant for a handful of new deliveries per run; ``load_history`` loads many at once.
    """
    steps = [r["source_file"] for r in delivery_order(raw).orderBy("step").collect()]
    for i, name in enumerate(steps):
        load_delivery(spark, raw.filter(F.col("source_file") == name), carriers, airports, store, first=i == 0)
    return carrier_dimension(spark, store)
