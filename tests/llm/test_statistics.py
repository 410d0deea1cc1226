"""Collocations, whitening and secrets, each against a plain computation on rows made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from flightlake.llm import collocations, secrets, whitening

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, at_least, best):
    sizes, times = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            times.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in times.items() if a >= at_least and len(key[1]) > 1}
    gone = {
        (lang, phrase[i:j])
        for (lang, phrase), a in frequent.items()
        for i in range(len(phrase))
        for j in range(i + 2, len(phrase) + 1)
        if j - i < len(phrase) and a >= times[lang, phrase[i:j]]
    }
    found = []
    for lang in sizes:
        ranked = []
        for (of, phrase), a in frequent.items():
            if of == lang and (of, phrase) not in gone:
                cuts = [(times[lang, phrase[:k]], times[lang, phrase[k:]]) for k in range(1, len(phrase))]
                score, k = min((1000 * a * sizes[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        found += [
            (lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
            for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1)
        ]
    return sorted(found)


def test_tiles_count_every_pair(monkeypatch):
    for name, value in {"TILE": 4, "DENSE": 10, "MOST_DENSE": 3}.items():
        monkeypatch.setattr(collocations, name, value)
    numbers = np.minimum(np.random.default_rng(4).geometric(0.2, 2000) - 1, 30)
    found, dense = Counter(), {}
    for at in range(0, 2000, 100):
        some = numbers[at : at + 100]
        found.update(dict(zip(*collocations.count_tiles(some[:-1], some[1:], dense), strict=True)))
    assert len(dense) == 3
    for tile, counts in dense.items():
        found.update(dict(zip(*collocations.dense_addresses(tile, counts), strict=True)))
    pairs = Counter((a << 32 | b) for at in range(0, 2000, 100) for a, b in zip(numbers[at : at + 99], numbers[at + 1 : at + 100], strict=True))
    assert found == pairs


def test_long_texts_are_split_without_loss(monkeypatch):
    text = b"One two.  three\tFOUR\n\nfive" * 20
    whole = [word for words in collocations.tokens(text) for word in words]
    monkeypatch.setattr(collocations, "SLICE", 9)
    assert [word for words in collocations.tokens(text) for word in words] == whole and len(list(collocations.tokens(text))) > 20


@pytest.mark.parametrize("band", [1 << 20, 7])
def test_collocations_are_those_of_a_plain_count(spark, monkeypatch, band):
    monkeypatch.setattr(collocations, "BAND", band)
    rng = random.Random(1)
    words = ["New", "york", "É", "é", "a", "of", " x", "the", "b\0c", "city"]
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choices(words, k=60))) for _ in range(40)]
    rows += [("en", "New York City, new york\tcity!new  york city?A a a a a a a a.\nof;the")] * 9
    rows += [("en", None), (None, ""), ("fr", " . ,"), ("xx", "alone")]
    docs = spark.createDataFrame([(*row, "other") for row in rows], "lang string, text string, number string")
    found = collocations.mine_collocations(docs, at_least=5, best=30)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, 5, 30)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_polynomial_and_roots_are_exact(spark):
    matrix = np.array([[3, 1, 0, 0], [1, 3, 0, 0], [0, 0, 4, 0], [0, 0, 0, 0]], object)  # roots 4, 4, 2, 0
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -32, 32, -10, 1]
    assert [round(float(r), 12) for r in whitening.largest_roots(polynomial, 4)] == [4, 4, 2]
    large = np.random.default_rng(2).integers(-9, 10, (12, 20))
    large = large @ large.T
    found = whitening.largest_roots(whitening.characteristic_polynomial(spark, large.astype(object)), 12)
    assert np.allclose([float(r) for r in found], np.linalg.eigvalsh(large)[::-1])


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, []]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, vectors[0], vectors[0], *odd])]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>, component string")
    found = whitening.whitened_embeddings(table, "vec_id", "v").collect()
    assert len(found) == 302 * 4 and {r["n"] for r in found} == {300} and found[0]["identity_error"] < 1e-12
    whole = np.floor(256 * np.array(vectors)).astype(np.int64)
    values = np.zeros((302, 4))
    for r in found:
        values[r["id"], r["component"] - 1] = r["whitened"]
    assert np.allclose(np.cov(values[:300].T, bias=True), np.eye(4), atol=1e-9)
    assert np.allclose(values[300:], values[0])
    spread = np.linalg.eigvalsh(np.cov(whole.T, bias=True))[::-1]
    assert np.allclose(sorted({r["explained"] for r in found}, reverse=True), spread[:4] / spread.sum())
    wanted = ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert {(r["id"], int(r["deviation"])) for r in found if r["id"] < 300} == set(enumerate(wanted.tolist()))
    for few in (table.limit(0), table.limit(1), table.where("v IS NULL")):
        assert whitening.whitened_embeddings(few, "vec_id", "v").count() == 0


# All credentials below are made up for the tests.
def made_up_secret(rng: random.Random) -> str:
    return "".join(rng.choices("0123456789abcdef", k=rng.choice([16, 32, 40])))


def test_rules_find_exactly_their_spans():
    long = "x" * 30
    texts = {
        f'ſecret=aaaaaaaaaaaa PASSWORD: "{long}" token=short': [(20, 61, "assign")],
        "password: token:abcdefghijklmnop": [],  # the first match is too short and takes the second's name with it
        "AKIA" + "A" * 14 + " AKIA" + "B" * 13 + "é": [(0, 18, "access")],
        'api_key = "0123456789abcdef"': [(0, 27, "assign"), (11, 27, "hex")],
        "0123456789abcdeF 0123456789abcde": [],
        "": [],
    }
    for text, spans in texts.items():
        assert secrets.rule_findings(text) == spans, text


def test_network_finds_what_the_rules_miss(spark):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        harmless = rng.choice(["10.20.{}.{}:8080", "mail{}.example-{}.com", "chapter-{}-part-{}-notes"]).format(rng.randrange(99), rng.randrange(99))
        secret = rng.choice(['token = "{}"', "see {} there", "secret: {}"]).format(made_up_secret(rng))
        rows.append((i, f"some words {harmless} and then {secret if i % 3 else 'nothing'} at all", "old"))
    rows += [(None, None, "x"), (1, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    model = secrets.fit_secrets(docs)
    again = secrets.fit_secrets(docs)
    assert np.array_equal(model.filters, again.filters) and model.threshold == again.threshold
    found = secrets.find_secrets(docs, model)
    assert found.count() == len(rows)
    kinds = Counter(s["kind"] for r in found.collect() for s in r["secrets"])
    assert kinds["hex"] == 600 and not kinds[secrets.LEARNED]
    unseen = ["key 9F3A71C04D5E88B2A6C7D1E0F4B39A57 x", "some words mail7.example-88.com and then nothing at all"]
    assert [[s[0] for s in secrets.all_findings(t, model)] for t in unseen] == [["learned"], []]
    nothing = secrets.fit_secrets(docs.limit(0))
    assert not secrets.all_findings(unseen[0], nothing) and secrets.all_findings(made_up_secret(rng), nothing)[0][0] == "hex"


def test_network_learns_from_all_documents(spark, monkeypatch):
    rng, seen = random.Random(6), []
    texts = [(f"see {made_up_secret(rng)} or chapter-{i}-part-{i % 7}-notes",) for i in range(21_000)]
    train = secrets.train_network

    def watched(examples, parts, **_):
        seen.append((examples.count(), parts))
        return train(examples, parts, rounds=2)

    monkeypatch.setattr(secrets, "train_network", watched)
    docs = spark.createDataFrame(texts, "text string").repartition(4)
    model, again = secrets.fit_secrets(docs), secrets.fit_secrets(docs.repartition(3))
    assert seen[0] == seen[1] and seen[0][0] > 27_000 and seen[0][1] == 2
    assert np.array_equal(model.filters, again.filters) and model.threshold == again.threshold
    assert [[s[0] for s in secrets.all_findings(t, model)] for t in ("see 9F3A71C04D5E88B2A6C7D1E0F4B39A57 or", "see chapter-7-part-88-notes")] == [["learned"], []]
