"""Ready-to-run jobs over a folder of input tables: each takes (spark, tables_dir) and returns a DataFrame.

The folder holds ``arrival_stats``, ``carrier_lookup``, ``airport_lookup`` and
``carrier_ids`` as ``<name>.parquet``. Jobs that write layer tables put them in a new
folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators import (
    analytics,
    checks,
    clean,
    derive,
    effects,
    enrich,
    graph,
    history,
    models,
    profile,
    reports,
    revisions,
    star,
    suggest,
    summaries,
    trends,
)
from pyspark.sql import functions as F

from flightlake.plans import gold_sql as gold_views
from flightlake.plans import incremental, layers, release
from flightlake.plans.layers import Layout, enriched_from_raw, facts_from_raw, silver_tables
from flightlake.schemas import SILVER_COLUMNS
from flightlake.session import materialize, scratch_path
from flightlake.sources import catalog, files
from flightlake.sources.files import read_inputs, read_stored, read_table


def report_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows derived from the raw inputs in ``tables_dir``."""
    return facts_from_raw(*read_inputs(spark, tables_dir))


def delayed_flight_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delayed_flight_percentage(report_facts(spark, tables_dir))


def delay_rate_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_rate_by_carrier(report_facts(spark, tables_dir))


def delay_rate_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_rate_by_airport(report_facts(spark, tables_dir))


def carrier_monthly_delay_rate(spark: SparkSession, tables_dir: str, carrier: str = "AA") -> DataFrame:
    return reports.carrier_monthly_delay_rate(report_facts(spark, tables_dir), carrier)


def delay_counts_by_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_counts_by_cause(report_facts(spark, tables_dir))


def delay_minutes_by_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_minutes_by_cause(report_facts(spark, tables_dir))


def avg_delay_per_delayed_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.avg_delay_per_delayed_flight(report_facts(spark, tables_dir))


def yearly_delay_trend(spark: SparkSession, tables_dir: str, first_year: int = 2000) -> DataFrame:
    return reports.yearly_delay_trend(report_facts(spark, tables_dir), first_year)


def yearly_delay_trend_rowwise(spark: SparkSession, tables_dir: str, first_year: int = 2000) -> DataFrame:
    return reports.yearly_delay_trend_rowwise(report_facts(spark, tables_dir), first_year)


def cancellations_by_carrier_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cancellations_by_carrier_year(report_facts(spark, tables_dir))


# ---------------------------------------------------------------- row-level cleaning steps


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "arrival_stats")


def drop_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.drop_exact_duplicates(_raw(spark, tables_dir))


def cast_and_drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.cast_and_drop_missing(_raw(spark, tables_dir))


def derive_month_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.derive_month_date(_raw(spark, tables_dir))


def normalize_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.normalize_categoricals(_raw(spark, tables_dir))


def filter_corrupt_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.filter_corrupt_rows(_raw(spark, tables_dir))


def normalize_all_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.normalize_all_strings(read_table(spark, tables_dir, "airport_lookup"))


def derive_on_time_flag(spark: SparkSession, tables_dir: str, threshold: float = 15) -> DataFrame:
    return derive.derive_on_time_flag(_raw(spark, tables_dir), threshold)


def derive_total_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive.derive_total_delay(_raw(spark, tables_dir))


# ---------------------------------------------------------------- profiling


def validate_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.validate_columns(read_stored(spark, tables_dir, "arrival_stats"))


def profile_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_schema(read_stored(spark, tables_dir, "arrival_stats"))


def profile_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_row_count(_raw(spark, tables_dir))


def profile_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_null_counts(_raw(spark, tables_dir))


def profile_numeric_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_numeric_stats(_raw(spark, tables_dir))


def profile_distinct_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_distinct_sample(_raw(spark, tables_dir))


def raw_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.raw_profile(read_stored(spark, tables_dir, "arrival_stats"))


# ---------------------------------------------------------------- enrichment and the star


def _silver(spark: SparkSession, tables_dir: str):
    return silver_tables(*read_inputs(spark, tables_dir))


def enrich_carrier_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, carriers, _ = _silver(spark, tables_dir)
    return enrich.enrich_carrier_name(silver, carriers)


def enrich_airport_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, _, airports = _silver(spark, tables_dir)
    return enrich.enrich_airport_name(silver, airports)


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_from_raw(*read_inputs(spark, tables_dir))


def build_dim_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.build_dim_carrier(_enriched(spark, tables_dir))


def build_dim_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.build_dim_airport(_enriched(spark, tables_dir))


def keyed_dimensions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Enriched rows (stored once in the shared folder) and both dimensions keyed 1..n by code, then name."""
    enriched = materialize(_enriched(spark, tables_dir), "enriched")
    dim_c = star.key_dim_carrier(star.build_dim_carrier(enriched))
    dim_a = star.key_dim_airport(star.build_dim_airport(enriched))
    return enriched, dim_c, dim_a


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    members = materialize(_enriched(spark, tables_dir).select(*layers.MEMBER_COLUMNS).distinct(), "members")
    return star.surrogate_key_table(
        star.key_dim_carrier(star.build_dim_carrier(members)), star.key_dim_airport(star.build_dim_airport(members))
    )


def build_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched, dim_c, dim_a = keyed_dimensions(spark, tables_dir)
    return star.build_fact(enriched, dim_c, dim_a, repeatable=False)


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = _enriched(spark, tables_dir)
    return checks.conform_to_schema(star.build_dim_carrier(enriched), star.build_dim_airport(enriched))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, carriers, airports = _silver(spark, tables_dir)
    members = materialize(enrich.enriched_rows(silver, carriers, airports).select(*layers.MEMBER_COLUMNS).distinct(), "members")
    return checks.check_unique_keys(
        members, carriers, airports, star.build_dim_carrier(members), star.build_dim_airport(members)
    )


def unmatched_lookup_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.unmatched_lookup_codes(*_silver(spark, tables_dir))


def measure_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.measure_consistency_check(_raw(spark, tables_dir))


# ---------------------------------------------------------------- deliveries and revisions


def latest_revision_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.latest_revision_per_key(_raw(spark, tables_dir))


def revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.revision_audit(_raw(spark, tables_dir))


def late_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.late_delivery_summary(_raw(spark, tables_dir))


def cleaning_loss_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.cleaning_loss_by_file(_raw(spark, tables_dir))


def carrier_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.carrier_name_history(_raw(spark, tables_dir))


# ---------------------------------------------------------------- analytics over fact rows


def delay_rate_by_carrier_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.delay_rate_by_carrier_year(report_facts(spark, tables_dir))


def delay_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.delay_rate_by_country(report_facts(spark, tables_dir))


def monthly_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_seasonality(report_facts(spark, tables_dir))


def cancellation_rate_by_airport_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cancellation_rate_by_airport_year(report_facts(spark, tables_dir))


def cause_minutes_pivot_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cause_minutes_pivot_by_year(report_facts(spark, tables_dir))


def cause_share_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cause_share_by_carrier(report_facts(spark, tables_dir))


def dominant_cause_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.dominant_cause_by_airport(report_facts(spark, tables_dir))


def top_delayed_airports_per_carrier(
    spark: SparkSession, tables_dir: str, k: int = 5, min_flights: int = 1000
) -> DataFrame:
    return analytics.top_delayed_airports_per_carrier(report_facts(spark, tables_dir), k, min_flights)


def yoy_carrier_delay_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.yoy_carrier_delay_change(report_facts(spark, tables_dir))


def rolling_12m_airport_delay_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rolling_12m_airport_delay_rate(report_facts(spark, tables_dir))


def delay_rollup_year_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.delay_rollup_year_carrier(report_facts(spark, tables_dir))


def carrier_market_share_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.carrier_market_share_by_airport(report_facts(spark, tables_dir))


def airport_carrier_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.airport_carrier_concentration(report_facts(spark, tables_dir))


def airports_served_per_carrier_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.airports_served_per_carrier_year(report_facts(spark, tables_dir))


def carrier_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.carrier_rank_by_year(report_facts(spark, tables_dir))


def cancellation_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cancellation_spikes(report_facts(spark, tables_dir))


def airport_delay_shrunk_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.airport_delay_shrunk_rate(report_facts(spark, tables_dir))


def approx_airports_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_airports_per_carrier(report_facts(spark, tables_dir))


def approx_delay_per_flight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_delay_per_flight_quantiles(report_facts(spark, tables_dir))


def sampled_delay_rate_by_carrier(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    return analytics.sampled_delay_rate_by_carrier(report_facts(spark, tables_dir), fraction)


def carrier_airport_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.carrier_airport_components(report_facts(spark, tables_dir))


def delay_rate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.delay_rate_forecast(report_facts(spark, tables_dir))


def delay_rate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.delay_rate_model(report_facts(spark, tables_dir))


def airport_cause_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.airport_cause_clusters(report_facts(spark, tables_dir))


# ---------------------------------------------------------------- layer jobs that write tables


def _layout(spark: SparkSession, name: str) -> Layout:
    return Layout(scratch_path(spark, name))


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = (read_stored(spark, tables_dir, name) for name in ("arrival_stats", "carrier_lookup", "airport_lookup"))
    return layers.bronze_ingest(spark, *stored, _layout(spark, "bronze"))


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _layout(spark, "silver")
    layers.bronze_ingest(spark, *read_inputs(spark, tables_dir), layout)
    return layers.silver_clean(spark, layout)


def gold_star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _layout(spark, "gold")
    layers.bronze_ingest(spark, *read_inputs(spark, tables_dir), layout)
    layers.silver_clean(spark, layout)
    return layers.gold_star_build(spark, layout)


def layered_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.layered_etl_run(spark, *read_inputs(spark, tables_dir), _layout(spark, "etl"))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.quarantine_bad_rows(spark, _raw(spark, tables_dir), _layout(spark, "quarantine"))


def parquet_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the statistics twice to one folder and reads the folder back."""
    raw = _raw(spark, tables_dir)
    path = scratch_path(spark, "parquet-overwrite")
    files.overwrite_parquet(raw, path)
    files.overwrite_parquet(raw, path)
    return spark.read.parquet(path)


def partitioned_silver_write(spark: SparkSession, tables_dir: str, from_year: int = 2010) -> DataFrame:
    """Silver written with one folder per year, read back with a year filter that prunes folders."""
    silver, _, _ = _silver(spark, tables_dir)
    path = scratch_path(spark, "silver-by-year")
    files.write_partitioned_by_year(silver, path)
    return files.read_partitioned(spark, path, list(SILVER_COLUMNS)).filter(F.col("year") >= from_year)


def publish_dual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver published to a Parquet folder and to the catalog table silver.cleaned_dataset."""
    silver, _, _ = _silver(spark, tables_dir)
    base = scratch_path(spark, "publish")
    catalog.publish_dual(
        spark, silver, f"{base}/parquet/cleaned_dataset", catalog.catalog_table_sink(spark, "silver", "cleaned_dataset", base)
    )
    return spark.table("silver.cleaned_dataset").select(*SILVER_COLUMNS)


def incremental_carrier_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = read_table(spark, tables_dir, "carrier_ids")
    return incremental.incremental_carrier_dimension(stored, _enriched(spark, tables_dir))


def monthly_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = incremental.IncrementalStore(scratch_path(spark, "incremental"))
    return incremental.load_history(spark, *read_inputs(spark, tables_dir), store)


def _named_star(spark: SparkSession, tables_dir: str) -> layers.GoldStar:
    return layers.build_named_star(spark, *_silver(spark, tables_dir))


def gold_sql(spark: SparkSession, tables_dir: str, text: str | None = None) -> DataFrame:
    """Caller SQL over the gold views; by default the airports and flights of each carrier."""
    star_ = _named_star(spark, tables_dir)
    return gold_views.gold_sql(spark, star_, text or gold_views.CARRIER_REACH)


def gold_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_views.gold_report_suite(_named_star(spark, tables_dir))


def cause_trend_by_carrier_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cause_trend_by_carrier_year(report_facts(spark, tables_dir))


def delay_rate_by_carrier_airport_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.delay_rate_by_carrier_airport_month(report_facts(spark, tables_dir))


# ---------------------------------------------------------------- carrier and airport effects, earlier reports


def _clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_statistics(_raw(spark, tables_dir))


def carrier_delay_percentile_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return effects.carrier_delay_percentile_by_airport(_clean_rows(spark, tables_dir))


def carrier_airport_excess_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return effects.carrier_airport_excess_delay(_clean_rows(spark, tables_dir))


def delay_change_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return effects.delay_change_decomposition(_clean_rows(spark, tables_dir))


def carrier_report_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.carrier_report_as_of(_raw(spark, tables_dir))


# ---------------------------------------------------------------- released and declared tables


def release_layer_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine layer tables filled from one complete run, in databases of their own, with their row counts."""
    base = scratch_path(spark, "release")
    return release.release_layer_tables(spark, *read_inputs(spark, tables_dir), base, prefix=f"run_{base[-8:]}_")


def star_in_declared_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    star_ = layers.build_gold_star(spark, *_silver(spark, tables_dir))
    return layers.star_in_declared_types(spark, star_, Layout(scratch_path(spark, "declared")))


def star_with_carrier_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.star_with_carrier_versions(spark, _raw(spark, tables_dir), Layout(scratch_path(spark, "versions")))


# ---------------------------------------------------------------- repairs, shifts and certainty


def suggest_lookup_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggest.suggest_lookup_entries(*_silver(spark, tables_dir))


def carrier_delay_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.carrier_delay_shifts(summaries.monthly_summary(_raw(spark, tables_dir)))


def airports_in_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct airports over every period, from one stored sketch for each month."""
    path = scratch_path(spark, "airport-sketches")
    return trends.airports_in_periods(trends.store_airport_sketches(spark, _clean_rows(spark, tables_dir), path))


def carrier_ranking_certainty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.carrier_ranking_certainty(_clean_rows(spark, tables_dir))
