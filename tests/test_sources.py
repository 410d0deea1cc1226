"""Sources and sinks: CSV deliveries, Parquet overwrite, year partitions, dual publishing, catalog DDL."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from flightlake import queries
from flightlake.plans.layers import silver_tables
from flightlake.schemas import SILVER_COLUMNS, STAT_COLUMNS
from flightlake.sources import catalog, files, jdbc, versions
from tests.fixtures import edge_airports, edge_carriers, edge_raw
from tests.support import assert_same_rows


def test_csv_round_trip_keeps_padding_and_nulls(spark, workdir):
    # Made-up rows: padding, a tab, an empty name and NULLs must survive the CSV round trip.
    raw = edge_raw(spark).select(*STAT_COLUMNS)
    odd = raw.limit(1).withColumn("carrier", F.lit(" aa\t")).withColumn("carrier_name", F.lit(""))
    rows = raw.unionByName(odd)
    files.write_delivery_csv(rows, f"{workdir}/csv")
    back = files.read_delivery_csv(spark, f"{workdir}/csv")
    expected = [tuple(None if v == "" else v for v in r) for r in rows.collect()]
    assert back.columns == list(STAT_COLUMNS)
    assert_same_rows(back.collect(), expected)


def test_csv_keeps_line_breaks_quotes_and_backslashes(spark, workdir):
    names = ['one\ntwo', 'with "quotes"', '"', "back\\slash\\", '\\"', "comma, and\r\nmore", " padded ", '",\n"']
    rows = [(2020, i, "AA", name, None, "") for i, name in enumerate(names)]
    df = spark.createDataFrame(rows, "year int, month int, carrier string, carrier_name string, airport string, airport_name string")
    files.write_delivery_csv(df, f"{workdir}/csv")
    back = files.read_delivery_csv(spark, f"{workdir}/csv", schema=df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted((*r[:5], None) for r in rows)


def test_changed_layouts_load_into_one_table(spark, workdir):
    # Made-up deliveries: other orders, spellings and columns, and lines that are no record.
    texts = {
        "a": 'ARR_FLIGHTS, Carrier_Name ,note,year\n5.0,"Alpha\n""Air""",x,2001\ntotal\n,,,\n',
        "b": "year,carrier\n2002,AA\nlate,BB\n2003,CC,extra\n",
    }
    for name, text in texts.items():
        os.makedirs(f"{workdir}/{name}")
        with open(f"{workdir}/{name}/delivery.csv", "w") as file:
            file.write(text)
    found = files.ingest_changed_layouts(spark, [f"{workdir}/{name}" for name in texts], f"{workdir}/out", f"{workdir}/bad")
    assert found.columns == list(STAT_COLUMNS)
    rows = {(r.year, r.carrier, r.carrier_name, r.arr_flights) for r in found.collect()}
    assert rows == {(2001, None, 'Alpha\n"Air"', 5.0), (None, None, None, None), (2002, "AA", None, None)}
    assert {r.line for r in versions.read_version(spark, f"{workdir}/bad").collect()} == {"total", "late,BB", "2003,CC,extra"}


def test_csv_with_inferred_types_keeps_values(spark, workdir):
    raw = edge_raw(spark).select(*STAT_COLUMNS)
    files.write_delivery_csv(raw, f"{workdir}/csv")
    back = files.read_delivery_csv(spark, f"{workdir}/csv", infer_schema=True)
    assert back.count() == raw.count()
    assert dict(back.dtypes)["year"] == "int"


def test_parquet_overwrite_twice_leaves_one_copy(spark, sf_dir, workdir):
    raw = files.read_table(spark, sf_dir, "arrival_stats")
    files.overwrite_parquet(raw, f"{workdir}/t")
    files.overwrite_parquet(raw, f"{workdir}/t")
    back = spark.read.parquet(f"{workdir}/t")
    assert back.schema == raw.schema
    assert back.count() == raw.count()
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_partitioned_write_prunes_years(spark, sf_dir, workdir):
    silver, _, _ = silver_tables(*files.read_inputs(spark, sf_dir))
    files.write_partitioned_by_year(silver, f"{workdir}/p")
    folders = os.listdir(f"{workdir}/p")
    assert "year=__HIVE_DEFAULT_PARTITION__" in folders
    back = files.read_partitioned(spark, f"{workdir}/p", list(SILVER_COLUMNS)).filter(F.col("year") >= 2010)
    assert back.columns == list(SILVER_COLUMNS)
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    expected = silver.filter(F.col("year") >= 2010)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_publish_dual_computes_input_once(spark, workdir):
    # An input that differs between evaluations: both copies must still be equal.
    df = spark.range(200).withColumn("r", F.rand())
    written = []
    out = catalog.publish_dual(spark, df, f"{workdir}/pq", lambda d: written.append(d.collect()))
    parquet_rows = sorted(tuple(r) for r in spark.read.parquet(f"{workdir}/pq").collect())
    assert sorted(tuple(r) for r in written[0]) == parquet_rows
    assert sorted(tuple(r) for r in out.collect()) == parquet_rows


def test_publish_dual_keeps_parquet_when_table_write_fails(spark, workdir):
    def broken(_df):
        raise RuntimeError("database unavailable")

    with pytest.raises(RuntimeError):
        catalog.publish_dual(spark, spark.range(5), f"{workdir}/pq", broken)
    assert spark.read.parquet(f"{workdir}/pq").count() == 5


def test_publish_dual_to_catalog_table(spark, workdir):
    silver, _, _ = silver_tables(edge_raw(spark), edge_carriers(spark), edge_airports(spark))
    sink = catalog.catalog_table_sink(spark, "silver_test", "cleaned_dataset", workdir)
    catalog.publish_dual(spark, silver, f"{workdir}/pq", sink)
    catalog.publish_dual(spark, silver, f"{workdir}/pq", sink)
    assert_same_rows(spark.table("silver_test.cleaned_dataset").select(*SILVER_COLUMNS).collect(), silver.collect())


def test_create_layer_tables(spark, workdir):
    catalog.create_layer_tables(spark, workdir)
    catalog.create_layer_tables(spark, workdir)
    assert spark.table("gold.fact_flight_performance").count() == 0
    assert spark.table("silver.cleaned_dataset").columns == list(SILVER_COLUMNS)
    assert dict(spark.table("gold.dim_carrier").dtypes)["carrier_id"] == "bigint"


def test_jdbc_names_and_append_column_check(spark):
    assert jdbc.qualified_name("raw_dataset", "bronze") == "bronze.raw_dataset"
    assert jdbc.qualified_name("bronze.raw_dataset", "bronze") == "bronze.raw_dataset"
    df = spark.createDataFrame([(1, "x")], "a int, extra string")
    with pytest.raises(ValueError, match="extra"):
        jdbc.append_jdbc(df, "jdbc:none", "t", table_columns=["a", "b"])


def test_validation_and_profile_see_the_table_as_stored(spark, small_dir, workdir):
    raw = files.read_table(spark, small_dir, "arrival_stats").limit(5)
    odd = raw.drop("nas_delay", "weather_delay").withColumn("arr_delay", F.col("arr_delay").cast("string")).withColumn("extra", F.lit(1))
    odd.write.parquet(f"{workdir}/arrival_stats.parquet")
    types = {r.column_name: r.data_type for r in queries.profile_schema(spark, workdir).collect()}
    assert types["arr_delay"] == "string" and "extra" in types
    with pytest.raises(ValueError, match="(?s)(weather_delay.*nas_delay|nas_delay.*weather_delay)"):
        queries.validate_columns(spark, workdir)


def test_csv_deliveries_are_split_into_files_that_one_task_can_read(spark, workdir):
    rows = spark.range(2 * files.CSV_ROWS + 1).coalesce(1)
    files.write_delivery_csv(rows, f"{workdir}/csv")
    assert len(glob.glob(f"{workdir}/csv/*.csv")) == 3
    assert files.read_delivery_csv(spark, f"{workdir}/csv", rows.schema).exceptAll(rows).isEmpty()
