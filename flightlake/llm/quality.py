"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "letters, capitals, digits, blanks, line breaks, full stops, commas, exclamation marks, bars, other signs, "
    "capitals within words, signs within words, words, distinct words, short words, characters"
).split(", ")
KINDS = np.full(256, 0, np.uint8)  # letters, other than capitals, and all of UTF-8 beyond ASCII
for _kind, _chars in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", "\n", ".", ",;:", "!?", "|"), 1):
    KINDS[[ord(c) for c in _chars]] = _kind
KINDS[[b for b in range(128) if not chr(b).isalnum() and KINDS[b] == 0]] = 9


def statistics(text: str | None) -> np.ndarray:
    """Log shares of kinds of characters and words, drawn towards a usual share in short texts."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    kinds = KINDS[raw]
    counts = np.bincount(kinds, minlength=10).astype(float)
    words = (text or "").split()
    after, before = kinds[1:], kinds[:-1]
    inner = [np.count_nonzero((after == 1) & (before <= 1)), np.count_nonzero((after >= 7) & (before != 3) & (before != 4))]
    shares = np.log((np.concatenate([counts, inner]) + 0.5) / (len(raw) + 50))
    spoken = len(words) + 10
    return np.concatenate([
        shares,
        np.log([spoken / (len(raw) + 60), (len(set(words)) + 10) / spoken, (sum(len(w) < 4 for w in words) + 4) / spoken]),
        [np.log(len(raw) + 20)],
    ])


@dataclass(frozen=True)
class QualityModel:
    """Per class: mean, inverse Cholesky factor of the covariance, and the constant of the log density."""

    centre: np.ndarray
    scale: np.ndarray
    classes: tuple[tuple[np.ndarray, np.ndarray, float], ...]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 from the difference of the two log densities."""
        rows = (rows - self.centre) / self.scale
        density = [c - 0.5 * (((rows - m) @ w.T) ** 2).sum(axis=1) for m, w, c in self.classes]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def train(rows: np.ndarray, labels: np.ndarray, shrinkage: float = 0.1) -> QualityModel:
    """Class covariances shrunk towards the pooled variance; each is factored once.

    Without rows of both classes, the model gives the share of label 1 (a half without any row).
    """
    width = rows.shape[1]
    centre, scale = (rows.mean(axis=0), rows.std(axis=0) + 1e-6) if len(rows) else (np.zeros(width), np.ones(width))
    scaled, classes = (rows - centre) / scale, []
    for label in (0, 1):
        own = scaled[labels == label]
        prior = np.log((len(own) + 1) / (len(rows) + 2))
        if not 0 < len(own) < len(rows):
            classes.append((np.zeros(width), np.eye(width), prior))
            continue
        mean = own.mean(axis=0)
        spread = (own - mean).T @ (own - mean) / len(own)
        weight = min(1.0, shrinkage + width / (width + len(own)))
        spread = (1 - weight) * spread + weight * np.eye(width) * max(np.trace(spread) / width, 1e-3)
        factor = np.linalg.cholesky(spread)
        classes.append((mean, np.linalg.inv(factor), prior - np.log(np.diag(factor)).sum()))
    return QualityModel(centre, scale, tuple(classes))


def _with_statistics(docs: DataFrame, text_col: str) -> DataFrame:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return docs.withColumn("statistics", of(F.col(text_col).cast("string")))


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = 20_000
) -> QualityModel:
    """Train on the statistics of at most ``sample`` labelled documents, chosen by a hash of the id."""
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col), F.col(label_col).alias("label"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(sample)
    )
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
    rows = _with_statistics(texts, "text").select("label", "statistics").limit(2 * sample).collect()
    rows = sorted((r["label"], *r["statistics"]) for r in rows)
    table = np.array(rows, float).reshape(-1, 1 + len(STATISTICS))
    return train(table[:, 1:], table[:, 0])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1; it replaces a column of that name.

    Whole texts are read. Null and empty texts are scored as texts without characters.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = [statistics(t) for t in texts]
            yield pd.Series(model.scores(np.array(rows).reshape(-1, len(STATISTICS))))

    return docs.withColumn("score", scored(F.col(text_col).cast("string")))
