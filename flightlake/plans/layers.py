"""Bronze, silver and gold layer jobs over Parquet folders.

Layout under a base folder::

    bronze/raw_dataset, bronze/carrier_lookup, bronze/airport_lookup
    silver/cleaned_dataset, silver/cleaned_carrier_lookup, silver/cleaned_airport_lookup
    gold/dim_carrier, gold/dim_airport, gold/fact_flight_performance (partitioned by year),
    gold/ambiguous_codes

Every job replaces its tables together once all are complete, so a re-run leaves one copy
and a job that stops leaves the earlier tables. ``read_layer`` reads a table. The gold
build keeps the ids of stored dimension members and only numbers new ones, so re-running
over the same silver gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators.checks import check_foreign_keys, check_unique_keys, duplicate_codes
from flightlake.operators.clean import clean_statistics, normalize_all_strings
from flightlake.operators.declared import GOLD_IDS, GOLD_TYPES, fit_to_types
from flightlake.operators.derive import add_derived_fields
from flightlake.operators.enrich import enriched_rows, fact_rows
from flightlake.operators.history import carrier_name_history
from flightlake.operators.keys import dense_ids, extend_dimension
from flightlake.operators.profile import validate_columns
from flightlake.operators.star import (
    build_dim_airport,
    build_dim_carrier,
    build_fact,
    key_dim_airport,
    key_dim_carrier,
)
from flightlake.schemas import FACT_COLUMNS, SILVER_COLUMNS
from flightlake.session import materialize, shared_dir
from flightlake.sources.versions import is_stored, read_version, replace_tables

BRONZE_TABLES = ("raw_dataset", "carrier_lookup", "airport_lookup")
SILVER_TABLES = ("cleaned_dataset", "cleaned_carrier_lookup", "cleaned_airport_lookup")
GOLD_TABLES = ("dim_carrier", "dim_airport", "fact_flight_performance")
MEMBER_COLUMNS = ("carrier", "carrier_name", "airport", "airport_name")


class StageError(RuntimeError):
    """A layer job failed; ``stage`` names it and nothing later ran."""

    def __init__(self, stage: str, message: str):
        self.stage = stage
        super().__init__(f"{stage} failed: {message}")


class IntegrityError(ValueError):
    """The gold star would break a key constraint; nothing was written."""

    def __init__(self, violations: list[tuple], total: int | None = None):
        self.violations = violations
        self.total = total or len(violations)
        shown = "; ".join(f"{src} code {code!r} in {n} distinct rows" for src, code, n in violations[:20])
        super().__init__(f"{self.total} key violation(s), among them {shown}")


@dataclass(frozen=True)
class Layout:
    """Folder of every layer table under ``base``."""

    base: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.base.rstrip('/')}/{layer}/{table}"


def read_layer(spark: SparkSession, layout: Layout, layer: str, table: str) -> DataFrame:
    """A stored layer table, in its last complete version."""
    return read_version(spark, layout.path(layer, table))


# ---------------------------------------------------------------- silver (in memory)


def silver_tables(raw: DataFrame, carriers: DataFrame, airports: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Silver statistics and both silver lookups, derived lazily from the raw inputs."""
    return clean_statistics(raw), normalize_all_strings(carriers), normalize_all_strings(airports)


def enriched_from_raw(raw: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Enriched rows (silver, derived measures, lookup names) straight from the raw inputs."""
    return enriched_rows(*silver_tables(raw, carriers, airports))


def facts_from_raw(raw: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Fact rows for the reports, straight from the raw inputs."""
    return fact_rows(enriched_from_raw(raw, carriers, airports))


# ---------------------------------------------------------------- bronze


def bronze_ingest(
    spark: SparkSession, raw: DataFrame, carriers: DataFrame, airports: DataFrame, layout: Layout
) -> DataFrame:
    """Check the delay columns, then write the three inputs unchanged as bronze tables.

    Fails before writing anything, naming every missing column. Returns the bronze
    statistics read back.
    """
    validate_columns(raw)
    inputs = zip(BRONZE_TABLES, (raw, carriers, airports), strict=True)
    replace_tables(spark, {layout.path("bronze", name): df for name, df in inputs})
    return read_layer(spark, layout, "bronze", "raw_dataset").select(*raw.columns)


# ---------------------------------------------------------------- silver


def silver_clean(spark: SparkSession, layout: Layout) -> DataFrame:
    """Clean the bronze tables into the three silver tables; returns silver statistics read back."""
    cleaned = silver_tables(*(read_layer(spark, layout, "bronze", name) for name in BRONZE_TABLES))
    replace_tables(spark, {layout.path("silver", name): df for name, df in zip(SILVER_TABLES, cleaned, strict=True)})
    return read_layer(spark, layout, "silver", "cleaned_dataset").select(*SILVER_COLUMNS)


# ---------------------------------------------------------------- gold


@dataclass(frozen=True)
class GoldStar:
    """The dimensions, the fact, and codes that several lookup rows or names share."""

    dim_carrier: DataFrame
    dim_airport: DataFrame
    fact: DataFrame
    ambiguous_codes: DataFrame | None = None


def _keyed_dimension(
    spark: SparkSession, members: DataFrame, stored_path: str | None, code: str, name: str, id_col: str, key_fn
) -> DataFrame:
    """One member for each code, under the smallest of its names; stored members keep their id and name."""
    one_each = members.groupBy(code).agg(F.min(name).alias(name))
    if stored_path is None or not is_stored(spark, stored_path):
        return key_fn(one_each)
    stored = read_version(spark, stored_path).select(id_col, code, name)
    return materialize(extend_dimension(stored, one_each, code, name, id_col, match_on=(code,)), id_col)


def build_gold_star(
    spark: SparkSession,
    silver: DataFrame,
    silver_carriers: DataFrame,
    silver_airports: DataFrame,
    layout: Layout | None = None,
) -> GoldStar:
    """Derive, key and check the star without writing it.

    Each dimension has one member per code, and the fact one row per silver row with both
    codes, however many names a code has; such codes are reported in ``ambiguous_codes``. A
    dimension that repeats a code, as a damaged stored one may, raises ``IntegrityError``.
    """
    shared_dir(spark)
    enriched = enriched_rows(silver, silver_carriers, silver_airports)
    members = materialize(enriched.select(*MEMBER_COLUMNS).distinct(), "members")
    ambiguous = check_unique_keys(
        members, silver_carriers, silver_airports, build_dim_carrier(members), build_dim_airport(members)
    )
    stored_c = layout.path("gold", "dim_carrier") if layout else None
    stored_a = layout.path("gold", "dim_airport") if layout else None
    dim_c = _keyed_dimension(spark, members, stored_c, "carrier", "carrier_name", "carrier_id", key_dim_carrier)
    dim_a = _keyed_dimension(spark, members, stored_a, "airport", "airport_name", "airport_id", key_dim_airport)
    repeated = materialize(
        duplicate_codes(dim_c, "carrier", "dim_carrier").unionByName(duplicate_codes(dim_a, "airport", "dim_airport")),
        "violations",
    )
    if total := repeated.count():
        raise IntegrityError([tuple(r) for r in repeated.orderBy("source", "code").limit(20).collect()], total)
    return GoldStar(dim_c, dim_a, build_fact(add_derived_fields(silver), dim_c, dim_a), ambiguous)


def build_named_star(
    spark: SparkSession, silver: DataFrame, silver_carriers: DataFrame, silver_airports: DataFrame
) -> GoldStar:
    """A star with a member for each code and name, and a fact row for each enriched row under its own member.

    Reports over it name and count rows as the reports over the raw inputs do.
    """
    enriched = materialize(enriched_rows(silver, silver_carriers, silver_airports), "enriched")
    dim_c, dim_a = key_dim_carrier(build_dim_carrier(enriched)), key_dim_airport(build_dim_airport(enriched))
    return GoldStar(dim_c, dim_a, build_fact(enriched, dim_c, dim_a, own_member=True, repeatable=False))


def gold_star_build(spark: SparkSession, layout: Layout) -> DataFrame:
    """Build the gold star from the silver tables, check it, then replace the gold tables together.

    Nothing is written when a check fails. The fact is replaced on every run, never
    appended; stored dimension members keep their ids. Returns the fact read back.
    """
    silver, s_carriers, s_airports = (read_layer(spark, layout, "silver", name) for name in SILVER_TABLES)
    star = build_gold_star(spark, silver.select(*SILVER_COLUMNS), s_carriers, s_airports, layout)
    orphans = check_foreign_keys(star.fact, star.dim_carrier, star.dim_airport).limit(1).collect()
    if orphans:
        raise StageError("gold", f"fact id without its dimension row: {orphans[0]}")
    fact_path = layout.path("gold", "fact_flight_performance")
    tables = {
        layout.path("gold", "dim_carrier"): star.dim_carrier,
        layout.path("gold", "dim_airport"): star.dim_airport,
        layout.path("gold", "ambiguous_codes"): star.ambiguous_codes,
        fact_path: star.fact,
    }
    replace_tables(spark, tables, partition_by={fact_path: "year"})
    return read_gold_fact(spark, layout)


def star_in_declared_types(spark: SparkSession, star: GoldStar, layout: Layout) -> DataFrame:
    """Store the star in the types its schema declares, beside ``gold/rejects``; returns the fact read back.

    Cause counts become whole numbers and texts have a greatest length. A value that doesn't fit
    is NULL in its row and listed whole among the rejects, with its table, column and row id.
    """
    parts = zip(GOLD_TABLES, (star.dim_carrier, star.dim_airport, star.fact), strict=True)
    fitted = {name: fit_to_types(rows, name, GOLD_TYPES[name], GOLD_IDS[name]) for name, rows in parts}
    tables = {layout.path("gold", name): rows for name, (rows, _) in fitted.items()}
    tables[layout.path("gold", "rejects")] = reduce(DataFrame.unionByName, (rejects for _, rejects in fitted.values()))
    replace_tables(spark, tables)
    return read_layer(spark, layout, "gold", "fact_flight_performance").select(*FACT_COLUMNS)


def star_with_carrier_versions(spark: SparkSession, raw: DataFrame, layout: Layout) -> DataFrame:
    """A star that keeps former carrier names: each row belongs to the version of its carrier in force on its date.

    Stores ``gold/dim_carrier_versions`` (the periods of an unchanged name, with a ``version_id``) and
    ``gold/fact_by_version``, one row per silver row with both codes. Rows without a date, or from before
    a carrier's first period, have no version. Returns the fact with its version's start and name.
    """
    numbered = dense_ids(carrier_name_history(raw), ["carrier", "valid_from"], "version_id")
    versions = layout.path("gold", "dim_carrier_versions")
    replace_tables(spark, {versions: numbered.select("version_id", "carrier", "carrier_name", "valid_from", "valid_to", "is_current")})
    periods = read_version(spark, versions).drop("is_current").withColumnRenamed("carrier", "_of")
    rows = clean_statistics(raw).filter(F.col("carrier").isNotNull() & F.col("airport").isNotNull()).drop("carrier_name")
    until = F.col("valid_to").isNull() | (F.col("date") < F.col("valid_to"))
    dated = rows.join(periods, (F.col("carrier") == F.col("_of")) & (F.col("valid_from") <= F.col("date")) & until, "left")
    fact = layout.path("gold", "fact_by_version")
    columns = ("year", "month", "date", "carrier", "version_id", "valid_from", "carrier_name", "airport")
    measures = ("arr_flights", "arr_del15", "arr_delay", "arr_cancelled", "arr_diverted")
    replace_tables(spark, {fact: dated.select(*columns, *measures)})
    return read_version(spark, fact)


def read_gold_fact(spark: SparkSession, layout: Layout) -> DataFrame:
    """The stored gold fact with its declared column order and types."""
    fact = read_layer(spark, layout, "gold", "fact_flight_performance").select(*FACT_COLUMNS)
    return fact.withColumn("year", F.col("year").cast("int"))


def read_gold(spark: SparkSession, layout: Layout) -> GoldStar:
    """The stored gold tables."""
    dim_c, dim_a, ambiguous = (
        read_layer(spark, layout, "gold", name) for name in ("dim_carrier", "dim_airport", "ambiguous_codes")
    )
    return GoldStar(dim_c, dim_a, read_gold_fact(spark, layout), ambiguous)


# ---------------------------------------------------------------- whole run


def layered_etl_run(
    spark: SparkSession, raw: DataFrame, carriers: DataFrame, airports: DataFrame, layout: Layout
) -> DataFrame:
    """Bronze, silver, gold in order, each reading what the previous one wrote.

    The first failing stage raises ``StageError`` naming it; later stages do not run and
    their tables keep their earlier contents. Returns the gold fact.
    """
    stages = (
        ("bronze", lambda: bronze_ingest(spark, raw, carriers, airports, layout)),
        ("silver", lambda: silver_clean(spark, layout)),
        ("gold", lambda: gold_star_build(spark, layout)),
    )
    result = None
    for stage, run in stages:
        try:
            result = run()
        except StageError:
            raise
        except Exception as exc:
            raise StageError(stage, str(exc)) from exc
    return result


# ---------------------------------------------------------------- quarantine


def quarantine_bad_rows(spark: SparkSession, raw: DataFrame, layout: Layout) -> DataFrame:
    """Write silver rows and, beside them, every dropped raw row with its reason; returns the quarantine.

    Reasons follow the silver rules in order; quarantined plus silver rows equal the
    input rows in number.
    """
    from flightlake.operators.revisions import split_by_silver_rules

    silver, dropped = split_by_silver_rules(raw)
    replace_tables(
        spark, {layout.path("silver", "cleaned_dataset"): silver, layout.path("silver", "quarantine"): dropped}
    )
    return read_layer(spark, layout, "silver", "quarantine")
