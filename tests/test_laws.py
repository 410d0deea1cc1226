"""Laws the cleaning steps promise: idempotence, whole-row comparison, unchanged untouched columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightlake.operators import clean
from flightlake.schemas import AIRPORT_LOOKUP_SCHEMA
from flightlake.sources.files import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_normalize_categoricals_is_idempotent_and_leaves_airport(spark, data_root):
    raw = read_table(spark, f"{data_root}/odd", "arrival_stats")
    once = clean.normalize_categoricals(raw)
    assert _same(clean.normalize_categoricals(once), once)
    assert _same(once.select("airport", "arr_flights", "source_file"), raw.select("airport", "arr_flights", "source_file"))


def test_normalize_keeps_tabs_and_inner_spaces(spark):
    # Made-up codes: only outer U+0020 spaces go, tabs and inner spaces stay.
    df = spark.createDataFrame([(" ab ", "x  y", "\tz ")], "carrier string, carrier_name string, airport_name string")
    row = clean.normalize_categoricals(df).first()
    assert (row.carrier, row.carrier_name, row.airport_name) == ("AB", "X  Y", "\tZ")


def test_normalize_all_strings_only_touches_text(spark):
    df = spark.createDataFrame([(" us ", "main field ", None, 3)], "iso_country string, name string, iata_code string, n int")
    once = clean.normalize_all_strings(df)
    assert tuple(once.first()) == ("US", "MAIN FIELD", None, 3)
    assert _same(clean.normalize_all_strings(once), once)
    lookup = spark.createDataFrame([(" us", "a", "b")], AIRPORT_LOOKUP_SCHEMA)
    assert clean.normalize_all_strings(lookup).columns == ["iso_country", "name", "iata_code"]


def test_drop_exact_duplicates_compares_whole_rows(spark, data_root):
    raw = read_table(spark, f"{data_root}/odd", "arrival_stats")
    once = clean.drop_exact_duplicates(raw)
    assert _same(clean.drop_exact_duplicates(once), once)
    assert once.count() == raw.distinct().count()
    padded = raw.limit(1).withColumn("carrier", F.concat(F.col("carrier"), F.lit(" ")))
    both = clean.drop_exact_duplicates(raw.limit(1).unionByName(padded))
    assert both.count() == 2


def test_filter_keeps_zero_and_drops_null(spark):
    df = spark.createDataFrame([(0.0, 0.0), (None, 1.0), (1.0, None), (-1.0, 5.0)], "arr_flights double, arr_delay double")
    assert [tuple(r) for r in clean.filter_corrupt_rows(df).collect()] == [(0.0, 0.0)]


def test_cast_drops_fraction_toward_zero(spark):
    df = spark.createDataFrame([(12.9,), (-0.5,), (3e12,), (None,)], "arr_flights double").withColumn("arr_delay", F.lit(1.0))
    assert [r.arr_flights for r in clean.cast_and_drop_missing(df).collect()] == [12, 0]


def test_month_date_guards_invalid_months(spark):
    df = spark.createDataFrame([(2020, 2), (2020, 13), (2020, 0), (None, 5)], "year int, month int")
    got = [r.date for r in clean.derive_month_date(df).collect()]
    assert [d.isoformat() if d else None for d in got] == ["2020-02-01", None, None, None]
