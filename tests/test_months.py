"""Monthly tables brought up to date batch by batch: one row per key, redone and stopped batches."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from flightlake.operators.revisions import latest_revision_per_key
from flightlake.schemas import NATURAL_KEY, RAW_SCHEMA
from flightlake.sources import months
from tests.support import assert_same_rows


def _rows(spark, *rows):
    """Made-up records: year, month, carrier, arrivals, day received; the airport is always the same."""
    full = []
    for year, month, carrier, flights, day in rows:
        given = {
            "year": year, "month": month, "carrier": carrier, "airport": "AAA", "arr_flights": float(flights),
            "source_file": f"{day}.csv", "received_at": dt.datetime(2020, 1, day),
        }
        full.append(tuple(given.get(name) for name in RAW_SCHEMA.names))
    return spark.createDataFrame(full, RAW_SCHEMA)


def _held(spark, table):
    got = months.read_months(spark, table, RAW_SCHEMA).collect()
    assert len({tuple(r[k] for k in NATURAL_KEY) for r in got}) == len(got)
    return sorted((r.year, r.month, r.carrier, int(r.arr_flights)) for r in got)


def test_each_batch_leaves_one_row_per_key(spark, workdir):
    table = f"{workdir}/table"
    batches = [
        _rows(spark, (2019, 1, "aa", 1, 2), (2019, 1, "BB", 2, 2), (2019, 2, "AA", 3, 2), (None, 2, "AA", 9, 2)),
        _rows(spark, (2019, 1, " AA", 5, 1), (2019, 1, "BB", 6, 3), (2019, 1, "BB", 7, 4)),  # an older and two newer versions
        _rows(spark).limit(0),
        _rows(spark, (2019, 2, "CC", 8, 5), (2019, 13, "CC", 8, 5), (2019, 2, None, 8, 5)),
    ]
    expected = [
        [(2019, 1, "AA", 1), (2019, 1, "BB", 2), (2019, 2, "AA", 3)],
        [(2019, 1, "AA", 1), (2019, 1, "BB", 7), (2019, 2, "AA", 3)],
        [(2019, 1, "AA", 1), (2019, 1, "BB", 7), (2019, 2, "AA", 3)],
        [(2019, 1, "AA", 1), (2019, 1, "BB", 7), (2019, 2, "AA", 3), (2019, 2, "CC", 8), (2019, 13, "CC", 8)],
    ]
    assert _held(spark, table) == []
    for number, (batch, rows) in enumerate(zip(batches, expected, strict=True)):
        for _ in range(2):  # the second time as after a restart
            months.upsert_months(batch, number, table, RAW_SCHEMA, latest_revision_per_key)
            assert _held(spark, table) == rows
    # The second batch left February alone.
    assert not glob.glob(f"{table}/year=2019/month=2/{months.BATCH}=1")


def test_a_stopped_batch_is_not_seen_until_it_is_done_again(spark, workdir, monkeypatch):
    table = f"{workdir}/table"
    months.upsert_months(_rows(spark, (2019, 1, "AA", 1, 1)), 0, table, RAW_SCHEMA, latest_revision_per_key)
    second = _rows(spark, (2019, 1, "AA", 2, 2), (2019, 3, "AA", 3, 2))

    def stopped(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(months, "complete", stopped)
        with pytest.raises(InterruptedError):
            months.upsert_months(second, 1, table, RAW_SCHEMA, latest_revision_per_key)
    assert glob.glob(f"{table}/year=2019/month=3/{months.BATCH}=1")
    assert _held(spark, table) == [(2019, 1, "AA", 1)]
    months.upsert_months(second, 1, table, RAW_SCHEMA, latest_revision_per_key)
    assert _held(spark, table) == [(2019, 1, "AA", 2), (2019, 3, "AA", 3)]


def test_equals_the_latest_versions_of_all_rows(spark, small_dir, workdir):
    raw = spark.read.parquet(f"{small_dir}/arrival_stats.parquet").select(*RAW_SCHEMA.names)
    for number in range(3):
        part = raw.where(F.pmod(F.hash("source_file"), F.lit(3)) == number)
        months.upsert_months(part, number, f"{workdir}/table", RAW_SCHEMA, latest_revision_per_key)
    got = months.read_months(spark, f"{workdir}/table", RAW_SCHEMA)
    assert_same_rows(got.collect(), latest_revision_per_key(raw).select(*got.columns).collect())
