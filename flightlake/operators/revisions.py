"""Delivery-level data quality: revisions, late deliveries, cleaning losses and quarantine.

The feed re-delivers corrected records in later files and loads some files twice. These
jobs key records by (year, month, carrier, airport) with cleaned codes and pick versions
with aggregates (max of a struct ordered by received_at, source_file), which combine
map-side, so a hot key never ships all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import clean_text, to_whole_int
from flightlake.operators.clean import cast_and_drop_missing, derive_month_date, filter_corrupt_rows, normalize_categoricals
from flightlake.schemas import NATURAL_KEY, RAW_COLUMNS, SILVER_COLUMNS, STAT_COLUMNS


def with_natural_key(raw: DataFrame) -> DataFrame:
    """Rows with carrier and airport trimmed and upper-cased; rows with a NULL key part dropped."""
    keyed = raw.withColumns({"carrier": clean_text("carrier"), "airport": clean_text("airport")})
    cond = None
    for k in NATURAL_KEY:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return keyed.filter(cond)


def latest_revision_per_key(raw: DataFrame) -> DataFrame:
    """One row per natural key: the latest received_at, ties to the greatest source_file."""
    keyed = with_natural_key(raw)
    rest = [c for c in RAW_COLUMNS if c not in NATURAL_KEY and c not in ("received_at", "source_file")]
    latest = keyed.groupBy(*NATURAL_KEY).agg(F.max(F.struct("received_at", "source_file", *rest)).alias("_v"))
    return latest.select(*NATURAL_KEY, "_v.*").select(*RAW_COLUMNS)


def revision_audit(raw: DataFrame) -> DataFrame:
    """Natural keys delivered at two or more distinct times, with the change in arr_flights."""
    keyed = with_natural_key(raw)
    per_time = keyed.groupBy(*NATURAL_KEY, "received_at").agg(F.max("arr_flights").alias("_flights"))
    return (
        per_time.groupBy(*NATURAL_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            (F.max_by("_flights", "received_at") - F.min_by("_flights", "received_at")).alias("flights_change"),
        )
        .filter(F.col("versions") >= 2)
    )


def late_delivery_summary(raw: DataFrame) -> DataFrame:
    """Rows and arrivals per reporting month and whole months between the month and its delivery."""
    received = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))  # in UTC
    lag = (F.year(received) * 12 + F.month(received)) - (F.col("year") * 12 + F.col("month"))
    return (
        raw.filter(F.col("year").isNotNull() & F.col("month").between(1, 12))
        .groupBy("year", "month", lag.cast("int").alias("lag_months"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("arr_flights").alias("flights"))
    )


def cleaning_loss_by_file(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows in, repeats, rows each silver rule drops (first rule wins), rows kept.

    Identical rows are counted once per group before the per-file totals, so a file
    loaded many times is reduced map-side.
    """
    groups = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    flights = to_whole_int("arr_flights")
    missing = F.col("arr_flights").isNull() | flights.isNull()
    negative = ~missing & (flights < 0)
    bad_delay = ~missing & ~negative & (F.col("arr_delay").isNull() | (F.col("arr_delay") < 0))
    return groups.groupBy("source_file").agg(
        F.min("received_at").alias("first_received_at"),
        F.sum("_copies").cast("long").alias("rows_in"),
        F.sum(F.col("_copies") - 1).cast("long").alias("duplicates"),
        F.count_if(missing).cast("long").alias("missing_flights"),
        F.count_if(negative).cast("long").alias("negative_flights"),
        F.count_if(bad_delay).cast("long").alias("bad_delay"),
        F.count_if(~missing & ~negative & ~bad_delay).cast("long").alias("rows_kept"),
    )


def split_by_silver_rules(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver rows, and every dropped raw row as read with the first reason that applies.

    Reasons in order: 'duplicate' (equal to the surviving row in the 21 statistic
    columns), 'missing_flights', 'negative_flights', 'bad_delay'. The survivor of each
    group is the copy with the smallest (source_file, received_at). Quarantined plus
    silver rows equal the input rows in number; repeated copies are re-emitted from
    their count.
    """
    copies = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    # Copies from one delivery are already one row here, so each window partition holds
    # one row per delivery that carried the record, not one per copy.
    first = Window.partitionBy(*STAT_COLUMNS).orderBy(F.col("source_file").asc(), F.col("received_at").asc())
    marked = copies.withColumn("_is_survivor", F.row_number().over(first) == 1)
    extra = F.when(F.col("_is_survivor"), F.col("_copies") - 1).otherwise(F.col("_copies"))
    duplicates = (
        marked.filter(extra > 0)
        .withColumn("_n", F.explode(F.sequence(F.lit(1), extra.cast("int"))))
        .select(*RAW_COLUMNS, F.lit("duplicate").alias("reason"))
    )
    kept = marked.filter("_is_survivor").select(*RAW_COLUMNS)
    flights = to_whole_int("arr_flights")
    reason = (
        F.when(flights.isNull(), F.lit("missing_flights"))
        .when(flights < 0, F.lit("negative_flights"))
        .when(F.col("arr_delay").isNull() | (F.col("arr_delay") < 0), F.lit("bad_delay"))
    )
    judged = kept.withColumn("reason", reason)
    dropped = judged.filter(F.col("reason").isNotNull())
    silver = (
        judged.filter(F.col("reason").isNull())
        .select(*STAT_COLUMNS)
        .transform(cast_and_drop_missing)
        .transform(derive_month_date)
        .transform(normalize_categoricals)
        .transform(filter_corrupt_rows)
        .select(*SILVER_COLUMNS)
    )
    return silver, duplicates.unionByName(dropped)


def clean_latest_versions(latest: DataFrame) -> DataFrame:
    """Silver rules 2-5 on latest versions, keeping received_at for the merge."""
    return (
        latest.select(*STAT_COLUMNS, "received_at")
        .transform(cast_and_drop_missing)
        .transform(derive_month_date)
        .transform(normalize_categoricals)
        .transform(filter_corrupt_rows)
        .select(*SILVER_COLUMNS, "received_at")
    )


def upsert_merge(table: DataFrame, batch: DataFrame, key: tuple[str, ...] = NATURAL_KEY) -> DataFrame:
    """Rows of ``batch`` replace the ``table`` rows with their key or are inserted; other rows stay.

    Keys are compared null-safely; each side must already hold one row per key.
    """
    cond = None
    for k in key:
        e = F.col(k).eqNullSafe(F.col(f"_b_{k}"))
        cond = e if cond is None else cond & e
    batch_keys = batch.select(*[F.col(k).alias(f"_b_{k}") for k in key])
    return table.join(batch_keys, cond, "left_anti").unionByName(batch)
