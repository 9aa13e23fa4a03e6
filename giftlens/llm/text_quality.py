"""Quality of texts, learned from good examples and unlabelled text alone.

Unlabelled web text is a mixture of good and bad texts. Its share of good ones is estimated from
the region where good examples are densest: nearly all unlabelled texts there are good as well.
With that share, the risk of a classifier on bad texts is what remains of its risk on
unlabelled texts after the good ones' part is taken away. As a risk can't be negative,
training steps back where this remainder falls below zero, which keeps it from overfitting.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD_AT = 0.7
# Texts to learn from: this many good examples and as many unlabelled ones, or all if there are fewer.
SAMPLE_ROWS = 20_000
BINS = 12
STEPS, RATE, PENALTY = 400, 0.1, 1e-3
FEATURES = [
    "words", "vocabulary", "commonest word", "same word again", "word length", "long words", "compressed size", "capitals",
    "digits", "sentence marks", "other marks", "words a line", "repeated lines", "control characters",
]
_CAPITALS, _DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
_SENTENCE_MARKS, _OTHER_MARKS = b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~"
_CONTROLS = bytes(c for c in range(32) if c not in b"\t\n\r\x0b\x0c") + b"\x7f"


def text_features(text: str | None) -> list[float]:
    """Values of ``FEATURES`` for a whole text; a null text is as an empty one."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n, size = max(1, len(words)), max(1, len(raw))
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in raw.split(b"\n") if line.strip()]

    def share(characters: bytes, whole: int) -> float:
        return (len(raw) - len(raw.translate(None, characters))) / whole

    return [
        np.log1p(len(words)),
        np.log1p(len(number)) / np.log1p(n),
        np.bincount(ids).max(initial=0) / n,
        np.count_nonzero(ids[1:] == ids[:-1]) / n,
        lengths.sum() / n,
        np.count_nonzero(lengths > 20) / n,
        len(zlib.compress(raw, 1)) / (size + 20),
        share(_CAPITALS, size),
        share(_DIGITS, size),
        share(_SENTENCE_MARKS, n),
        share(_OTHER_MARKS, n),
        np.log1p(len(words) / max(1, len(lines))),
        1 - len(set(lines)) / max(1, len(lines)),
        share(_CONTROLS, size),
    ]


@dataclass
class QualityModel:
    """Weights for the range of values that each feature falls into; ``edges`` divide the ranges."""

    edges: list[np.ndarray]
    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that texts with these features are good."""
        return 1 / (1 + np.exp(-np.clip(_ranges(features, self.edges) @ self.weights, -30, 30)))


def _ranges(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """One column for each range of each feature, 1 where a value falls into it, and one of ones."""
    found = np.zeros((len(features), 1 + sum(len(e) + 1 for e in edges)), np.float32)
    found[:, 0] = 1
    start = 1
    for column, own in zip(features.T, edges):
        found[np.arange(len(features)), start + np.searchsorted(own, column, side="right")] = 1
        start += len(own) + 1
    return found


def _descend(gradient: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Weights after ``STEPS`` steps down ``gradient``, with a step size for each weight."""
    weights, mean, square = np.zeros((3, size), np.float32)
    for step in range(1, STEPS + 1):
        slope = gradient(weights)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts among the ``mixed`` ones.

    A classifier that tells good examples from mixed texts orders both halves that it hasn't seen.
    Above any cut, the mixed texts' share divided by the good examples' is at least the
    prior, and close to it where hardly any bad text is. The least such value is taken.
    """
    found = []
    for half in (0, 1):
        a, b = good[half::2], mixed[half::2]

        def slope(weights: np.ndarray) -> np.ndarray:
            return a.T @ (_sigmoid(a @ weights) - 1) / len(a) + b.T @ _sigmoid(b @ weights) / len(b) + 10 * PENALTY * weights

        weights = _descend(slope, good.shape[1])
        own, other = np.sort(good[1 - half :: 2] @ weights), np.sort(mixed[1 - half :: 2] @ weights)
        if len(own) and len(other):
            cuts = np.quantile(own, np.linspace(0, 0.5, 11))
            ratio = (1 - np.searchsorted(other, cuts) / len(other)) / (1 - np.searchsorted(own, cuts) / len(own))
            found.append(ratio.min())
    return float(np.clip(np.mean(found), 0.01, 0.99)) if found else 0.5


def learn(good: np.ndarray, mixed: np.ndarray) -> QualityModel:
    """Model from the features of good examples and of unlabelled texts, by non-negative unbiased risk."""
    if not len(good) or not len(mixed):
        return QualityModel([np.zeros(0)] * len(FEATURES), np.zeros(1 + len(FEATURES)), 0.5)
    both = np.concatenate([good, mixed])
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in both.T]
    # Ranges at the far ends of the good examples tell texts apart that are unlike any of them.
    edges = [np.unique(np.append(e, np.quantile(column, [0.002, 0.998]))) for e, column in zip(edges, good.T)]
    good, mixed = _ranges(good, edges), _ranges(mixed, edges)
    prior = estimate_prior(good, mixed)

    def slope(weights: np.ndarray) -> np.ndarray:
        of_good, of_mixed = good @ weights, mixed @ weights
        as_good = good.T @ (_sigmoid(of_good) - 1) / len(good)
        as_bad = mixed.T @ _sigmoid(of_mixed) / len(mixed) - prior * (good.T @ _sigmoid(of_good)) / len(good)
        risk_of_bad = np.logaddexp(0, of_mixed).mean() - prior * np.logaddexp(0, of_good).mean()
        return (prior * as_good + as_bad if risk_of_bad >= 0 else -as_bad) + PENALTY * weights

    return QualityModel(edges, _descend(slope, good.shape[1]), prior)


def _features(texts: DataFrame) -> np.ndarray:
    made = F.pandas_udf(lambda text: pd.Series([text_features(t) for t in text], dtype="object"), "array<double>")
    found = texts.select(made("text").alias("f")).toPandas()["f"]
    return np.array(found.tolist(), float).reshape(-1, len(FEATURES))


def _sample(rows: DataFrame) -> DataFrame:
    """About ``SAMPLE_ROWS`` random rows, and never more."""
    count = rows.count()
    return rows if count <= SAMPLE_ROWS else rows.sample(SAMPLE_ROWS / count, seed=7).limit(SAMPLE_ROWS)


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learned from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Model from the documents labelled good and from unlabelled ones, up to ``SAMPLE_ROWS`` each.

    A document is a good example if all of its labels say so. Labels of bad texts aren't used.
    """
    trusted = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    # At most SAMPLE_ROWS ids, whatever the size of the labels.
    good = docs.select("doc_id", "text").join(F.broadcast(_sample(trusted.select("doc_id"))), "doc_id", "left_semi")
    return learn(_features(good.limit(SAMPLE_ROWS)), _features(_sample(docs.select("text"))))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document of ``docs`` (doc_id, text, any other columns).

    Returns doc_id, held_out, score (0 to 1, higher for better texts) and predicted (1 from
    ``GOOD_AT`` on). Only the text enters a score: equal texts score alike, and a null one scores as
    an empty one. ``labels`` has doc_id and quality; held-out rows, nulls and other values
    are not used. Without good examples every text scores 0.5.
    """
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))).select("doc_id", "quality"))

    def scores(texts: pd.Series) -> pd.Series:
        features = np.array([text_features(t) for t in texts], float).reshape(-1, len(FEATURES))
        return pd.Series(model.score(features), dtype="float64")

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.pandas_udf(scores, "double")("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_AT).cast("int"))
