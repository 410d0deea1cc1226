"""Secrets in texts: exact rules, and a small convolutional network that has learned from what the rules find."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.session import stored

# Kinds of findings, their pattern, the group that must have a least length, and that length.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
LEARNED = "learned"
# Runs of 12 or more characters that a secret may consist of, at least one of them a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_.=-]{11,}[A-Za-z0-9+/_=-]")

BEFORE, INSIDE, AFTER = 24, 40, 8  # characters that one look of the network takes in
CODES = 512  # 256 characters, beside a candidate and within one
WIDTH, TRAITS, FILTERS = 5, 8, 24
SHAPES = ((CODES, TRAITS), (WIDTH * TRAITS, FILTERS), (FILTERS,), (FILTERS,), (1,))
ROOTS = slice(-1 - sum(int(np.prod(shape)) for shape in SHAPES), -1)  # spreads in a state; averaged as roots, as they are tiny
PART = 20_000  # about how many examples one task learns from at a time
UNIT = 2.0**36  # parts of one in which the values of networks are added up


def rule_findings(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the rules find, by start, then in the order of the rules."""
    found = [
        (match.start(), match.end(), kind)
        for kind, (pattern, group, least) in RULES.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]
    return sorted(found, key=lambda f: f[0])


def windows(text: str, start: int, end: int) -> list[tuple[bytes, int]]:
    """The looks at a candidate: its characters piece by piece with what stands around, and each piece's length."""
    looks = []
    for at in range(start, end, INSIDE):
        stop = min(at + INSIDE, end)
        around = text[max(0, at - BEFORE) : at].rjust(BEFORE, "\0") + text[at : stop + AFTER].ljust(INSIDE + AFTER, "\0")
        looks.append((around[: BEFORE + INSIDE + AFTER].encode("latin-1", "replace"), stop - at))
    return looks


def codes(looks: list[tuple[bytes, int]]) -> np.ndarray:
    """A number for each character of each look."""
    chars = np.frombuffer(b"".join(chars for chars, _ in looks), np.uint8).reshape(len(looks), -1).astype(np.int32)
    place = np.arange(chars.shape[1]) - BEFORE
    return chars + 256 * ((place >= 0) & (place < np.array([size for _, size in looks])[:, None]))


@dataclass(frozen=True)
class SecretModel:
    """Character traits, one layer of filters of which the strongest answer counts, and a calibrated threshold."""

    traits: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0  # nothing is found

    def answers(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter to each look, and where it is."""
        seen = self.traits[numbers]
        runs = np.concatenate([seen[:, k : seen.shape[1] - WIDTH + 1 + k] for k in range(WIDTH)], axis=2)
        all_ = runs @ self.filters
        return np.maximum(all_.max(axis=1) + self.offsets, 0), all_.argmax(axis=1)

    def logits(self, looks: list[tuple[bytes, int]], batch: int = 2048) -> np.ndarray:
        parts = [self.answers(codes(looks[at : at + batch]))[0] @ self.weights + self.bias for at in range(0, len(looks), batch)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def scores(self, looks: list[tuple[bytes, int]]) -> np.ndarray:
        """The chance that each look shows a secret."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(looks) + self.shift, -500, 500)))


def first_state(seed: int = 42) -> np.ndarray:
    """Random values of a network, then the means and spreads of their gradients, then the number of steps so far."""
    rng = np.random.default_rng(seed)
    traits, filters = rng.normal(0, 0.5, SHAPES[0]), rng.normal(0, (WIDTH * TRAITS) ** -0.5, SHAPES[1])
    values = np.concatenate([traits.ravel(), filters.ravel(), np.zeros(FILTERS), rng.normal(0, 0.1, FILTERS), np.zeros(1)])
    return np.concatenate([values, np.zeros(2 * len(values) + 1)])


def arrays(state: np.ndarray) -> list[list[np.ndarray]]:
    """The values, means and spreads in ``state``, each in the shapes of a network."""
    ends = np.cumsum([np.prod(shape) for shape in SHAPES])[:-1]
    return [
        [v.reshape(shape) for v, shape in zip(np.split(part, ends), SHAPES, strict=True)]
        for part in np.split(state[:-1].astype(np.float32), 3)
    ]


def train_round(state: np.ndarray, looks: list[tuple[bytes, int]], labels: np.ndarray, seed: int, batch: int = 128) -> np.ndarray:
    """``state`` after stochastic gradients of all examples. Each is also shown without its surroundings, so that its own looks count too."""
    (values, means, spreads), step = arrays(state), state[-1]
    numbers, labels = codes(looks), np.asarray(labels, np.float32)
    numbers, labels = np.concatenate([numbers, np.where(numbers >= 256, numbers, 0)]), np.tile(labels, 2)
    order = np.random.default_rng(seed).permutation(len(labels))
    for at in range(0, len(order), batch):
        rows = order[at : at + batch]
        model = SecretModel(*values[:4], float(values[4][0]))
        answers, place = model.answers(numbers[rows])
        off = (1 / (1 + np.exp(-np.clip(answers @ values[3] + values[4], -50, 50))) - labels[rows]) / len(rows)
        back = off[:, None] * values[3] * (answers > 0)
        chars = np.take_along_axis(numbers[rows][:, :, None], place[:, None, :] + np.arange(WIDTH)[None, :, None], axis=1)
        runs = values[0][chars.transpose(0, 2, 1)].reshape(len(rows), FILTERS, -1)
        traits = np.zeros_like(values[0])
        spread = (back[:, :, None] * values[1].T).reshape(len(rows), FILTERS, WIDTH, TRAITS)
        np.add.at(traits, chars.transpose(0, 2, 1), spread)
        slopes = [traits, np.einsum("bf,bfi->if", back, runs), back.sum(axis=0), answers.T @ off, off.sum(keepdims=True)]
        step += 1
        for v, m, s, g in zip(values, means, spreads, slopes, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return np.concatenate([v.ravel() for v in (*values, *means, *spreads)] + [[step]])


def train_part(part: pd.DataFrame, state: np.ndarray, seed: int) -> pd.DataFrame:
    """``state`` after a round with the examples in ``part``: a row for each number in it, in whole units."""
    part = part.sort_values(["look", "size", "kind"])
    after = train_round(state, [*zip(part["look"], part["size"], strict=True)], part["kind"] != "", seed)
    after[ROOTS] = np.sqrt(after[ROOTS])
    return pd.DataFrame({"place": np.arange(len(after)), "value": np.rint(after * UNIT).astype(np.int64)})


def trainer(state: np.ndarray, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """``train_part`` from a given state."""
    return lambda part: train_part(part, state, seed)


def train_network(examples: DataFrame, parts: int, rounds: int = 12) -> SecretModel:
    """Fit to all ``examples`` (look, size, kind). In each round every part of them trains the network by itself; the mean of these goes on."""
    state = first_state()
    dealt = examples.withColumn("part", F.pmod(F.hash("look", "size"), F.lit(parts))).groupBy("part")
    for number in range(rounds):
        each = dealt.applyInPandas(trainer(state, number), "place int, value long")
        # Sums of whole numbers do not depend on their order, so that the same examples give the same network.
        means = each.groupBy("place").agg((F.sum("value") / F.count("value")).alias("mean")).toPandas()
        state = means.sort_values("place")["mean"].to_numpy() / UNIT
        state[ROOTS] **= 2
    values = arrays(state)[0]
    return SecretModel(*values[:4], float(values[4][0]))


def calibrated(model: SecretModel, logits: np.ndarray, kinds: np.ndarray, counts: np.ndarray, recall: float) -> SecretModel:
    """The model with scores that are chances, and a threshold that finds at least ``recall`` of every kind among these examples.

    ``counts`` is how many examples have each logit and kind; ``kinds`` is empty for what isn't a secret. Of all such
    thresholds those with the fewest harmless findings count, and of these the middle one, or a half if that is higher
    and still among them.
    """
    secret = kinds != ""
    # Labels drawn a little towards each other keep the fit finite where the classes are apart.
    aims = np.where(secret, (counts[secret].sum() + 1) / (counts[secret].sum() + 2), 1 / (counts[~secret].sum() + 2))
    slope, shift = 1.0, 0.0
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(slope * logits + shift, -50, 50)))
        off, weight = counts * (chance - aims), counts * (chance * (1 - chance) + 1e-9)
        second = np.array([[(weight * logits**2).sum() + 1e-3, (weight * logits).sum()], [(weight * logits).sum(), weight.sum() + 1e-3]])
        move = np.linalg.solve(second, [(off * logits).sum(), off.sum()])
        slope, shift = slope - float(np.clip(move[0], -1, 1)), shift - float(np.clip(move[1], -1, 1))
    fitted = replace(model, slope=max(slope, 1e-6), shift=shift)

    def missed(kind: str) -> float:
        """The highest logit that a threshold may have for this kind."""
        below = np.cumsum(counts[kinds == kind])
        return logits[kinds == kind][np.searchsorted(below, int((below[-1] - 1) * (1 - recall)), side="right")]

    highest = min(missed(kind) for kind in set(kinds) - {""})
    harmless = logits[~secret & (logits < highest)].max(initial=-np.inf)
    highest, harmless = (1 / (1 + np.exp(-np.clip(fitted.slope * x + shift, -500, 500))) for x in (highest, harmless))
    return replace(fitted, threshold=float(max(min(0.5, highest), (highest + harmless) / 2)))


def logit_counts(examples: DataFrame, model: SecretModel) -> pd.DataFrame:
    """How many of the examples have each kind and logit, in hundredths rounded down and up to 100 either way."""

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            logits = model.logits([*zip(batch["look"], batch["size"], strict=True)])
            yield pd.DataFrame({"kind": batch["kind"], "hundredths": np.floor(100 * np.clip(logits, -100, 100)).astype(np.int32)})

    found = examples.select("look", "size", "kind").mapInPandas(judged, "kind string, hundredths int")
    return found.groupBy("kind", "hundredths").count().toPandas().sort_values(["hundredths", "kind"])


def examples_of(text: str) -> Iterator[tuple[bytes, int, str]]:
    """The first look at every candidate with the kind of the finding that covers it, or nothing."""
    findings = rule_findings(text)
    for match in CANDIDATE.finditer(text):
        kind = next((k for start, end, k in findings if start < match.end() and match.start() < end), "")
        yield (*windows(text, match.start(), match.end())[0], kind)


def fit_secrets(docs: DataFrame, text_col: str = "text", recall: float = 0.99) -> SecretModel:
    """Learn from every different candidate in all documents: fit on two thirds of them and calibrate on the rest.

    A candidate is labelled by the rule whose finding covers it; all others count as harmless.
    Without secrets, or without anything else, in either part, nothing is learned or found.
    """

    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([e for text in batch.text for e in examples_of(text or "")], columns=["look", "size", "kind"])

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    found = texts.mapInPandas(labelled, "look binary, size int, kind string").distinct()
    examples = stored(found.withColumn("held_out", F.pmod(F.xxhash64("look", "size"), F.lit(3)) == 2))
    sizes = {(r["held_out"], r["secret"]): r["count"] for r in examples.groupBy("held_out", (F.col("kind") != "").alias("secret")).count().collect()}
    if len(sizes) < 4:
        empty = [np.zeros(shape, np.float32) for shape in SHAPES[:4]]
        return SecretModel(*empty, 0.0)
    parts = -(-(sizes[False, False] + sizes[False, True]) // PART)
    model = train_network(examples.where("NOT held_out"), parts)
    counts = logit_counts(examples.where("held_out"), model)
    return calibrated(model, counts["hundredths"].to_numpy() / 100, counts["kind"].to_numpy(str), counts["count"].to_numpy(), recall)


def all_findings(text: str, model: SecretModel) -> list[tuple[str, int, int, float | None]]:
    """Kind, start, end and score of what the rules find, and of every other candidate that reaches the threshold."""
    rules = rule_findings(text)
    spans = [match.span() for match in CANDIDATE.finditer(text)]
    looks = [windows(text, *span) for span in spans]
    scores = model.scores([look for each in looks for look in each])
    ends = np.cumsum([0, *map(len, looks)])
    best = [(start, end, float(scores[a:b].max())) for (start, end), a, b in zip(spans, ends, ends[1:], strict=False)]
    found, k = [], 0
    covered = 0  # the furthest end of a rule's finding so far
    learned = []
    for start, end, score in best:
        while k < len(rules) and rules[k][0] < end:
            covered, k = max(covered, rules[k][1]), k + 1
        if covered <= start and score >= model.threshold:
            learned.append((LEARNED, start, end, score))
    at = 0
    for start, end, kind in rules:
        while at < len(best) and best[at][1] <= start:
            at += 1
        held = at
        score = None
        while held < len(best) and best[held][0] < end:
            score, held = max(score or 0.0, best[held][2]), held + 1
        found.append((kind, start, end, score))
    order = {kind: i for i, kind in enumerate([*RULES, LEARNED])}
    return sorted(found + learned, key=lambda f: (f[1], order[f[0]]))


def find_secrets(docs: DataFrame, model: SecretModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: kind, start, end (in characters, exclusive) and score of each, in order of their starts.

    The rules' findings always stay: values of 12 or more characters given to a password, secret,
    token or key (``assign``), access key ids (``access``) and hexadecimal numbers of 16 or more digits
    (``hex``). The network looks at every candidate in the whole text and adds those that no rule covers
    (``learned``) if they reach its threshold. Null and empty texts hold none; a column of this name is replaced.
    """
    kind = "array<struct<kind: string, start: int, end: int, score: double>>"

    @F.pandas_udf(kind)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([
                [{"kind": k, "start": a, "end": b, "score": s} for k, a, b, s in all_findings(text or "", model)] for text in texts
            ], dtype=object)

    return docs.withColumn("secrets", found(F.col(text_col).cast("string")))
