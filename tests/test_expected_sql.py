"""Every query with expected-result SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from flightlake import queries
from flightlake.sql import available, expected_sql
from tests.support import assert_same_rows, duck_rows

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    job = getattr(queries, name)
    df = job(spark, tables)
    names, expected = duck_rows(expected_sql(name), tables)
    assert df.columns == names
    assert_same_rows(df.collect(), expected)
