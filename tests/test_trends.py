"""Suggestions for lookups, shifts, sketches and rankings, each against a plain computation on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest

from flightlake import queries
from flightlake.operators import suggest, trends


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_closest_names_are_those_of_a_plain_search(spark):
    rng = random.Random(1)
    entries = [("a", "".join(rng.choices("ABCÉ ", k=rng.randrange(1, 14)))) for _ in range(150)] + [("b", "X" * 30)]
    names = [("a", "".join(rng.choices("ABCÉ ", k=rng.randrange(1, 14)))) for _ in range(60)]
    names += [("a", "QQQQQQ"), ("a", "Q" * 40), ("b", "Y"), ("a", entries[0][1]), ("none", "ABC")]
    found = suggest.closest_names(spark.createDataFrame(names, "kind string, name string"), spark.createDataFrame(entries, "kind string, entry string"))
    want = set()
    for kind, name in set(names):
        distances = {entry: edits(name, entry) for of, entry in entries if of == kind}
        want |= {(kind, name, entry, d) for entry, d in distances.items() if d == min(distances.values())}
    assert {tuple(r) for r in found.collect()} == want


@pytest.mark.parametrize("seed", range(6))
def test_cuts_are_the_cheapest_of_all(seed):
    rng = np.random.default_rng(seed)
    values = np.round(rng.normal(0, 1, 13), 1) + 4 * (np.arange(13) >= 6)
    values, penalty = (np.full(13, 2.0), 0.0) if seed == 5 else (values, 1.5)
    divisions = []
    for number in range(5):
        for cuts in itertools.combinations(range(3, 11), number):
            ends = [0, *cuts, 13]
            if min(np.diff(ends)) >= 3:
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in itertools.pairwise(ends))
                divisions.append((round(cost, 9), number, list(cuts)))
    assert trends.best_cuts(values, 3, penalty) == min(divisions)[2]


def test_planted_shift_is_found(spark):
    rng = random.Random(2)
    rows = [("AA", 2000 + m // 12, m % 12 + 1, 20 + 10 * (m >= 40) + rng.random()) for m in range(100)]
    rows += [("BB", 2001, 1, 5.0), ("BB", 2001, 13, 99.0), ("BB", 2001, 2, None)]
    found = trends.carrier_delay_shifts(spark.createDataFrame(rows, "carrier string, year int, month int, delay_percentage double"))
    got = sorted((r["carrier"], r["from_year"], r["from_month"], r["to_year"], r["to_month"], r["months"], r["change"] and round(r["change"])) for r in found.collect())
    assert got == [("AA", 2000, 1, 2003, 4, 40, None), ("AA", 2003, 5, 2008, 4, 60, 10), ("BB", 2001, 1, 2001, 1, 1, None)]


def test_periods_are_counted_from_sketches(spark, small_dir, workdir):
    silver = queries._clean_rows(spark, small_dir).where("arr_flights > 0 AND airport IS NOT NULL AND date IS NOT NULL")
    sketches = trends.store_airport_sketches(spark, silver, workdir)
    found = {(r["from_month"], r["to_month"]): r["airports"] for r in trends.airports_in_periods(sketches).collect()}
    served: dict[dt.date, set] = {}
    for r in silver.select("date", "airport").distinct().collect():
        served.setdefault(r["date"], set()).add(r["airport"])
    months = sorted(served)
    assert len(found) == len(months) * (len(months) + 1) // 2
    for i in range(0, len(months), 17):
        seen: set = set()
        for month in months[i:]:
            seen |= served[month]
            assert abs(found[months[i], month] - len(seen)) <= 0.05 * len(seen)


def test_ranking_ranges_agree_with_a_plain_bootstrap(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    silver = queries._clean_rows(spark, folder)
    found = sorted(trends.carrier_ranking_certainty(silver).collect(), key=lambda r: r["rank"])
    rows = silver.where("carrier IS NOT NULL AND airport IS NOT NULL AND date IS NOT NULL").toPandas()
    rows["delayed"] = np.trunc(rows.arr_del15.fillna(0))
    flights, delayed = (rows.pivot_table(index="carrier", columns="date", values=v, aggfunc="sum", fill_value=0) for v in ("arr_flights", "delayed"))
    keep = (flights > 0).sum(axis=1) >= 24
    times = np.random.default_rng(3).multinomial(flights.shape[1], [1 / flights.shape[1]] * flights.shape[1], 4000)
    shares = 100 * (delayed[keep].to_numpy() @ times.T) / (flights[keep].to_numpy() @ times.T)
    at = {carrier: i for i, carrier in enumerate(flights.index[keep])}
    assert [r["carrier"] for r in found] == sorted(at, key=lambda c: (delayed.loc[c].sum() / flights.loc[c].sum(), c))
    for r, after in zip(found, [*found[1:], None], strict=True):
        low, high = np.quantile(shares[at[r["carrier"]]], [0.025, 0.975])
        assert abs(r["low"] - low) < 0.1 * (high - low) and abs(r["high"] - high) < 0.1 * (high - low)
        if after:
            assert abs(r["ahead_of_next"] - (shares[at[r["carrier"]]] < shares[at[after["carrier"]]]).mean()) < 0.05
    assert found[-1]["ahead_of_next"] is None
