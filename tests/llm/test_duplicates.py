"""Near duplicates, repeated passages and benchmark leaks, each against a plain search."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlake.llm import decontamination, repeats, simhash

WORDS = [f"w{i}" for i in range(400)]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(WORDS, k=words))


def test_every_word_is_near_one_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    upper, causes = simhash._golay()
    assert sorted(np.bitwise_count(causes)) == sorted([0] + [1] * 23 + [2] * 253 + [3] * 1771)
    codewords = words ^ causes[upper[words >> 11] ^ (words & 0x7FF)]
    assert (simhash.codeword_index(codewords) == codewords >> 11).all()


def test_fingerprints_are_majorities_of_shingle_hashes(spark):
    rng = random.Random(8)
    texts = [prose(rng, words) for words in (1, 2, 3, 4, 5, 90)]
    texts += ["Same same SAME same same", "\u00c9t\u00e9\u00a0\u00c9T\u00c9 \u6f22\u5b57\tx\x0by\x0cz\r\n", " lead  and trail ", None, "", " \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Spark's own hash of a string is XXH64 with seed 42 over its UTF-8 bytes.
    lower = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lower, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1)))
    shingles = F.when(F.size("words") > 0, F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice("words", i, 3), " "))))
    hashed = docs.withColumn("words", words).select("doc_id", shingles.alias("hashes")).collect()
    want = {
        r["doc_id"]: sum((2 * sum(h >> bit & 1 for h in r["hashes"] or ()) > len(r["hashes"] or ())) << bit for bit in range(64))
        for r in hashed
    }
    assert len(set(want.values())) == len(texts) - 2
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in simhash.with_fingerprints(docs).collect()} == want


def test_near_pairs_are_those_of_a_plain_search(spark):
    rng = random.Random(3)
    prints = {0, 2**64 - 1}
    for _ in range(150):
        near = one = rng.getrandbits(64)
        for flips in range(5):
            near = one ^ sum(1 << b for b in rng.sample(range(64), flips))
            prints.add(near)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    assert {tuple(r) for r in simhash.near_pairs(table).collect()} == want
    with pytest.raises(ValueError):
        simhash.near_pairs(table, 4)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r["node"]: r["root"] for r in simhash.components(links).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_one_of_each_group_stays(spark):
    rng = random.Random(5)
    text = prose(rng, 300)
    rows = [(3, text, "x"), (2, text, "y"), (2, text, "y"), (5, prose(rng, 300), None), (None, None, None), (9, "", "z"), (None, "only one", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(0, "only one"), (2, text), (5, rows[3][1]), (9, "")])
    assert simhash.near_duplicate_groups(docs).count() == len(rows)
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def removed(texts: list[bytes], length: int) -> list[list[bool]]:
    seen: dict[bytes, int] = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] = seen.get(text[i : i + length], 0) + 1
    marks = []
    for text in texts:
        mark = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                mark[i : i + length] = [True] * length
        marks.append(mark)
    return marks


def test_repeats_are_those_of_a_plain_search(spark):
    rng = random.Random(7)
    shared, other = prose(rng, 120), "é" + prose(rng, 60)
    texts = [
        prose(rng, 80) + shared + prose(rng, 40), prose(rng, 30) + shared, shared[:230] + prose(rng, 50) + shared[10:205], "ab" * 400,
        other, other, other + "!", None, "", "short", shared[:199], prose(rng, 500), "x" * 199, "x" * 200, "\0" * 260,
    ]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    data = [(t or "").encode() for t in texts]
    marks = removed(data, 200)
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    for i, (text, mark) in enumerate(zip(data, marks, strict=True)):
        assert bytes(rows[i]["kept"]) == bytes(b for b, gone in zip(text, mark, strict=True) if not gone), i
        assert rows[i]["n_removed"] == sum(mark) == sum(s["end"] - s["start"] for s in rows[i]["removed"])
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_shards_of_passages_agree_with_one(spark):
    rng = random.Random(9)
    shared = [prose(rng, 90) for _ in range(5)]
    texts = [(i, (prose(rng, 20) + rng.choice(shared) + prose(rng, 20)).encode()) for i in range(60)]
    docs = spark.createDataFrame(texts, "row long, text binary")
    found = [{r["row"]: repeats.merge_spans(r["spans"]) for r in repeats.repeated_spans(docs, 200, size).collect()} for size in (4000, 1 << 20)]
    assert found[0] == found[1] and len(found[0]) == 60


def test_short_texts_share_the_powers_of_their_hashes():
    texts = [np.frombuffer(random.Random(n).randbytes(n), np.uint8) for n in (300, 5000, repeats.HELD_POWERS)]
    short, longer, longest = (repeats.RollingHash(text) for text in texts)
    assert np.shares_memory(short.back, longer.back) and not np.shares_memory(short.back, longest.back)
    joined = repeats.RollingHash(np.concatenate([texts[2], texts[0]])).windows(64)
    assert (joined[-237:] == short.windows(64)).all() and (joined[: len(texts[2]) - 63] == longest.windows(64)).all()


def test_suffix_order_and_common_prefixes():
    data = np.frombuffer(b"mississippi" * 3 + b"banana\x00\x00", np.uint8)
    text = data.tobytes()
    order = repeats.suffix_array(data, 64)
    assert [text[i:] for i in order if i < len(text) - 8] == sorted(text[i:] for i in range(len(text) - 8))
    shared = repeats.common_prefixes(data, order, 64)
    for k in range(1, len(order)):
        a, b = text[order[k - 1] :], text[order[k] :]
        want = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        assert shared[k] == want or b"\0" in a[:3]


def test_leaks_survive_changed_words(spark):
    rng = random.Random(11)
    item, short = prose(rng, 30), prose(rng, 6)
    changed = item.split()
    for i in (4, 9, 17, 25):
        changed[i] = "other"
    half = item.split()[:8] + prose(rng, 30).split()
    texts = [
        prose(rng, 20) + " " + item + " " + prose(rng, 20), "a " + " ".join(changed).upper() + "!", prose(rng, 200), " ".join(half), short,
        None, "", item, item,
    ]
    ids = [*range(8), 7]
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "too short"), (1, item)], "item_id long, text string")
    rows = decontamination.find_leaks(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["matched_words"]) for r in rows) == [(0, 1, 30), (1, 1, 26), (4, 2, 6), (7, 1, 30)]
    assert sorted(r["doc_id"] for r in decontamination.drop_leaks(docs, items).collect()) == [2, 3, 5, 6]
    assert decontamination.drop_leaks(docs.limit(0), items).count() == 0
    assert decontamination.drop_leaks(docs, items.limit(0)).count() == 9


def test_leaks_survive_every_placement_of_changes(spark):
    items, docs, want = [], [], set()
    for words in range(5, 15):
        item = [f"w{words}x{i}" for i in range(words)]
        items.append((words, " ".join(item)))
        allowed = min(words, 13) // 5
        for changed in itertools.combinations(range(words), allowed):
            want.add((len(docs), words))
            docs.append((len(docs), "before " + " ".join("other" if i in changed else w for i, w in enumerate(item)) + " after"))
        docs.append((len(docs), " ".join(["other"] * (allowed + 2) + item[allowed + 2 :])))
    rows = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == want
