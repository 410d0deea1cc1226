"""URL rules, vector search, source mix and shards."""

import math
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from flightlake.llm import jobs, mixing, sharding, urls, vectors

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


def test_longest_rule_wins(spark):
    cases = {
        "http://a.example.com/en/1?x=/de/": ("example.com/en/", "block"),
        "https://WWW.Example.com/en/#top": ("www.example.com/en/", "allow"),
        "https://example.com": (None, "allow"),
        "https://example.com/de/": ("com/", "allow"),
        "https://notexample.com/en/": ("com/", "allow"),
        "http://x.net/es/1": ("net/es/", "block"),
        "http://x.net/es": (None, "allow"),
        "http://net/es/?q": ("net/es/", "block"),
        "no scheme": (None, "allow"),
        "": (None, "allow"),
        "http://": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate([*cases, None])], "page_id int, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = {r["page_id"]: (r["rule"], r["verdict"]) for r in urls.judge_urls(pages, rules).collect()}
    assert [rows[i] for i in range(len(rows))] == [*cases.values(), (None, "allow")]
    assert urls.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(rows)
    # Even a filter of one block gives right verdicts; it only lets more through to the join.
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in urls.judge_urls(pages, rules, blocks=1).collect()} == rows


def test_products_are_those_of_a_plain_search(spark):
    rng = np.random.default_rng(2)
    held = rng.normal(0, 0.3, (700, 8))
    held[100:400] = held[100]  # one common vector
    rows = [(i, v.tolist()) for i, v in enumerate(held)]
    odd = [(700, None), (750, [1.0, None] * 4), (800, [float("nan")] * 8), (850, []), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = vectors.whole_numbers(table, "vec_id", "embedding")
    found = vectors.top_products(whole, whole.where("id % 50 = 0"), shard=150, block=5).collect()
    numbers = np.floor(256 * held).astype(int)
    scores, want = numbers @ numbers.T, []
    for q in range(0, 700, 50):
        best = sorted((-scores[q, i], i) for i in range(700) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want
    few = whole.where("id < 3")
    assert vectors.top_products(few, few).count() == 6
    assert vectors.top_products(few.limit(0), few.limit(0)).count() == 0


def test_neighbours_may_have_negative_ids(spark):
    rows = spark.createDataFrame([(i, [10 + abs(i)]) for i in range(-3, 1)], "id long, vector array<long>")
    found = vectors.top_products(rows, rows.where("id = -1 or id = 0"), k=2).collect()
    assert sorted(map(tuple, found)) == [(-1, 1, -3, 143), (-1, 2, -2, 132), (0, 1, -3, 130), (0, 2, -2, 120)]


def seats_one_by_one(weights, seats: int, caps) -> list[int]:
    """Each seat to the highest quotient of the moment, until all are full."""
    held = np.zeros(len(weights), int)
    for _ in range(seats):
        quotients = np.where((held < caps) & (np.asarray(weights) > 0), np.asarray(weights) / (2 * held + 1), -1)
        if quotients.max() < 0:
            break
        held[int(np.argmax(quotients))] += 1
    return held.tolist()


def test_highest_quotients():
    rng = random.Random(4)
    for _ in range(50):
        weights = np.array([rng.choice([0, 1, 5, 5, 30, 77]) for _ in range(6)])
        caps, seats = np.array([rng.randrange(20) for _ in range(6)]), rng.randrange(60)
        assert mixing.apportion(weights, seats, caps).tolist() == seats_one_by_one(weights, seats, caps)


def test_targets_stop_at_twice_the_source():
    assert mixing.capped_targets([10, 100, 100], [5, 2, 1], 315, 2) == [20, 590 / 3, 295 / 3]
    assert mixing.capped_targets([], [], 0, 2) == [] and mixing.capped_targets([0, 0], [1, 2], 0, 2) == [0, 0]


def corpus(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["word"] * rng.choice([1, 50, 300])), rng.choice(["a", "a", "a", "b", None]), "x") for i in range(600)]
    rows += [(600, None, "a", "x"), (601, "", "c", None), (5, *rows[5][1:]), (5, *rows[5][1:]), (None, "some words", "b", "x"), (602, "w " * 20_000, "b", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string")


def test_mix_takes_the_words_of_a_plain_reading(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(["word"] * rng.choice([0, 1, 9, 120])), rng.choice(["a", "a", "a", "b", None])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mixing.mix_sources(docs, shards=4).withColumn("draw", F.xxhash64(F.lit(42), "doc_id")).collect()
    shards, targets = defaultdict(list), {}
    for row in sorted(drawn, key=lambda r: r["draw"]):
        shards[row["source"], row["draw"] % 4].append(row)
        targets[row["source"]] = row["mix_target"]
    sources = ["a", "b", None]
    size = {s: sum(r["mix_size"] for r in drawn if r["source"] == s) for s in sources}
    block = int(sum(targets.values()) / 1000)
    assert 1 < block < 32
    total = round(sum(targets.values()) / block)
    quotas = seats_one_by_one([targets[s] for s in sources], total, [math.ceil(2 * size[s] / block) for s in sources])
    want = {}
    for source, quota in zip(sources, quotas, strict=True):
        own = [shards[source, shard] for shard in range(4)]
        words = [sum(r["mix_size"] for r in part) for part in own]
        caps = [math.ceil(2 * n / block) for n in words]
        full = targets[source] >= 2 * size[source]
        for part, blocks in zip(own, seats_one_by_one(words, sum(caps) if full else quota, caps), strict=True):
            reading = [r["doc_id"] for r in part for _ in range(r["mix_size"])] * 2
            want |= {r["doc_id"]: 0 for r in part}
            for doc_id in reading[: blocks * block]:
                want[doc_id] += 1
    assert {r["doc_id"]: r["mix_taken"] for r in drawn} == want


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = corpus(spark)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r["mix_taken"] <= 2 * r["mix_size"] for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["mix_taken"] for r in own) / own[0]["mix_target"] - 1) < 0.02
    assert sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(str, rows))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_shards_have_like_bytes_and_gapless_slots(spark):
    docs = corpus(spark)
    table, cuts = sharding.assign_shards(docs, shards=4, ranges=32)
    rows = table.collect()
    assert len(rows) == docs.count() and len(cuts) == 3
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    whole = sharding.shard_documents(docs, shards=4)
    assert dict(whole.dtypes)["shard"] == "int" and whole.count() == docs.count()
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_stages_keep_the_columns_of_documents(spark, tmp_path):
    docs = corpus(spark).drop("shard").withColumn("score", jobs.F.lit(1))
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "none of these")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (jobs.without_toxic, jobs.without_near_duplicates, jobs.without_benchmark, jobs.mixed):
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
