"""Surrogate keys depend only on the data: same ids whatever the partitioning or numbering path."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightlake import queries
from flightlake.operators.keys import dense_ids, extend_dimension


def _ids(df, id_col="id"):
    return sorted((r[id_col], *[r[c] for c in df.columns if c != id_col]) for r in df.collect())


def test_distributed_and_single_task_numbering_agree(spark):
    df = spark.range(5000).select((F.col("id") % 97).cast("string").alias("code"), (F.col("id") * 7 % 13).alias("n"))
    df = df.union(spark.createDataFrame([(None, 1)], "code string, n long"))
    small = dense_ids(df, ["code", "n"], "id")
    wide = dense_ids(df.repartition(11), ["code", "n"], "id", partitions=5)
    assert _ids(small) == _ids(wide)
    got = _ids(wide)
    assert [r[0] for r in got] == list(range(1, 5002))
    assert got[-1][1] is None


def test_ids_ignore_input_partitioning(spark):
    df = spark.range(3000).select((F.col("id") * 31 % 1000).cast("string").alias("code"))
    one = dense_ids(df.coalesce(1), ["code"], "id", partitions=3)
    many = dense_ids(df.repartition(17), ["code"], "id", partitions=8)
    assert _ids(one) == _ids(many)


def test_keys_order_by_code_then_name(spark, sf_dir):
    keys = queries.assign_surrogate_keys(spark, sf_dir).filter("dimension = 'carrier'").orderBy("id").collect()
    pairs = [(r.code, r.name) for r in keys]
    non_null = [p for p in pairs if p[0] is not None]
    assert non_null == sorted(non_null, key=lambda p: (p[0].encode(), (p[1] or "￿").encode()))
    assert [r.id for r in keys] == list(range(1, len(keys) + 1))


def test_fact_ids_dense_and_unique(spark, sf_dir):
    fact = queries.build_fact(spark, sf_dir)
    stats = fact.agg(F.min("flight_id"), F.max("flight_id"), F.count_distinct("flight_id"), F.count("*")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


def test_extend_dimension_keeps_stored_rows(spark):
    stored = spark.createDataFrame([(5, "AA", "ALPHA"), (9, "ZZ", "ZED")], "carrier_id long, carrier string, carrier_name string")
    members = spark.createDataFrame([("AA", "RENAMED"), ("CC", "CEE"), ("BB", "BEE")], "carrier string, carrier_name string")
    out = extend_dimension(stored, members, "carrier", "carrier_name", "carrier_id")
    assert sorted(tuple(r) for r in out.collect()) == [(5, "AA", "ALPHA"), (9, "ZZ", "ZED"), (10, "BB", "BEE"), (11, "CC", "CEE")]


def test_incremental_dimension_on_stored_ids(spark, sf_dir):
    stored = {r.carrier: tuple(r) for r in spark.read.parquet(f"{sf_dir}/carrier_ids.parquet").collect()}
    out = queries.incremental_carrier_dimension(spark, sf_dir).collect()
    by_code = {r.carrier: tuple(r) for r in out}
    assert len(by_code) == len(out)
    assert all(by_code[c] == row for c, row in stored.items())
    new = sorted((r.carrier_id, r.carrier) for r in out if r.carrier not in stored)
    top = max(row[0] for row in stored.values())
    assert [i for i, _ in new] == list(range(top + 1, top + 1 + len(new)))
    assert [c for _, c in new] == sorted(c for _, c in new)
