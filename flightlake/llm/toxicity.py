"""Toxic documents by multiple-instance learning: sentence scores, trained from document labels only."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
STEM = 4


def features(sentence: str) -> set[str]:
    """The words of a sentence, and the first letters of longer ones, which inflected forms share."""
    words = set(WORD.findall(sentence.lower()))
    return words | {w[:STEM] + "-" for w in words if len(w) > STEM}


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence is toxic with probability sigmoid(bias + weights of its features)."""

    bias: float
    weights: dict[str, float]

    def sentence_logits(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and logit of every sentence that has a weighted feature."""
        known, found = self.weights, []
        for match in SENTENCE.finditer(text):
            held = known.keys() & features(match[0])
            if held:
                found.append((match.start(), match.end(), self.bias + sum(known[f] for f in sorted(held))))
        return found

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Noisy-or over the sentences, and those of them that score 0.5 or more: start, end, score."""
        found = self.sentence_logits(text or "")
        logits = np.array([self.bias, *(z for _, _, z in found)])
        score = -np.expm1(-np.logaddexp(0, logits).sum())
        return float(score), [(a, b, float(1 / (1 + np.exp(-z)))) for a, b, z in found if z >= 0]


def train(texts: list[str], labels: np.ndarray, penalty: float = 1.0, steps: int = 400) -> ToxicityModel:
    """Fit sentence weights so that noisy-or over sentences gives the document labels.

    Features enter if they stand in toxic documents more often than chance explains. Sentences
    without any share one term, the bias, which also takes up wrong labels.
    """
    labels = np.asarray(labels, float)
    base = float(np.clip(labels.mean(), 1e-6, 1 - 1e-6)) if len(labels) else 0.01
    toxic = Counter(f for text, label in zip(texts, labels, strict=True) if label for f in features(text or ""))
    candidates = {f for f, k in toxic.items() if k >= 3}
    total = Counter(f for text in texts for f in candidates & features(text or ""))
    names = sorted(f for f in candidates if toxic[f] - total[f] * base > 4 * np.sqrt(total[f] * base * (1 - base)))
    number = {f: i for i, f in enumerate(names)}

    of_doc, row, column = list(range(len(texts))), [], []  # the first row of each document has the bias alone
    for doc, text in enumerate(texts):
        for match in SENTENCE.finditer(text or ""):
            if held := number.keys() & features(match[0]):
                row += [len(of_doc)] * len(held)
                column += sorted(number[f] for f in held)
                of_doc.append(doc)
    of_doc, row, column = (np.array(x, dtype=np.int64) for x in (of_doc, row, column))
    theta = np.concatenate([[np.log(base / (1 - base))], np.zeros(len(names))])
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1 if len(texts) else 1):
        logits = theta[0] + np.bincount(row, theta[1:][column], len(of_doc))
        log_clean = np.bincount(of_doc, np.logaddexp(0, logits), len(texts))
        slope = np.where(labels > 0, -1 / np.expm1(np.maximum(log_clean, 1e-9)), 1.0)
        each = slope[of_doc] / (1 + np.exp(-logits))
        gradient = np.concatenate([[each.sum()], np.bincount(column, each[row], len(names)) + penalty * theta[1:]])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(float(theta[0]), {f: float(w) for f, w in zip(names, theta[1:], strict=True) if abs(w) > 1e-3})


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = 6000,
    longest: int = 20_000,
) -> ToxicityModel:
    """Train on at most ``sample`` labelled documents of at most ``longest`` characters, chosen by a hash of the id."""
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col), F.col(label_col).alias("label"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(sample)
    )
    texts = docs.select(id_col, F.col(text_col).alias("text")).where(F.length("text") <= longest)
    rows = texts.join(F.broadcast(chosen), id_col).orderBy(id_col, "text").limit(sample).collect()
    return train([r["text"] for r in rows], np.array([r["label"] for r in rows]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``toxic_sentences`` (start, end and score of each).

    Whole texts are read. Null and empty texts get the score of a text without any known word.
    Columns of these names are replaced; ``prefix`` gives others.
    """
    kind = "score double, sentences array<struct<start: int, end: int, score: double>>"

    @F.pandas_udf(kind)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.score(t) for t in texts], columns=["score", "sentences"])

    found = docs.withColumn(f"{prefix}_found", scored(F.col(text_col).cast("string")))
    return found.withColumns(
        {f"{prefix}score": F.col(f"{prefix}_found.score"), f"{prefix}toxic_sentences": F.col(f"{prefix}_found.sentences")}
    ).drop(f"{prefix}_found")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` without those that score ``threshold`` or more.

    Null and empty texts stay unless most documents are toxic; repeated rows stay or go together.
    """
    return score_toxicity(docs, model, text_col, "_tox_").where(F.col("_tox_score") < threshold).select(*docs.columns)
