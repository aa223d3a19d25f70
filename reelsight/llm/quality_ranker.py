"""Quality classifier learned from preference pairs (Bradley-Terry).

Each document has a latent strength, a linear function of its text's shape:
how much of it is upper case, symbols or digits, how varied its words, word
windows and lines are. The chance that document *a* is preferred to *b* is the
logistic function of their difference in strength, so the weights come from a
logistic regression on feature *differences* of (preferred, rejected) pairs.
A quantile of the training strengths then becomes the accept threshold.

Nulls and empty texts have a feature vector of their own and always get a
score. Without labels of both kinds nothing can be learned: all documents
score 0.5 and are accepted. Other columns of the input are left alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LINE = 10
_UPPER = np.arange(ord("A"), ord("Z") + 1)
_DIGIT = np.arange(ord("0"), ord("9") + 1)
_STOP = np.array([ord(c) for c in ".,;:?'\"()-"])
_SPACE = np.array([9, 10, 11, 12, 13, 32])
_OTHER = np.array([c for c in range(33, 127) if not chr(c).isalnum() and c not in _STOP])
FEATURES = 13


def text_shape(text: str | None) -> np.ndarray:
    """Feature vector of one whole text; every feature is bounded or a logarithm."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return np.array([1.0] + [0.0] * (FEATURES - 1))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    visible = len(data) - counts[_SPACE].sum()
    n = len(words)
    triples = max(1, n - 2)
    lines = [line for line in data.split(b"\n") if line.strip()]
    mean_length = visible / n
    return np.array([
        0.0,
        counts[_UPPER].sum() / visible,
        min(0.3, counts[_OTHER].sum() / visible),
        min(1.0, counts[_OTHER].sum() / n),
        counts[_DIGIT].sum() / visible,
        min(1.0, counts[_STOP].sum() / n),
        counts[ord("|")] / n,
        np.log1p(n) / 10,
        min(20.0, mean_length) / 10,
        len(set(words)) / n,
        len(set(zip(words, words[1:], words[2:]))) / triples if n > 2 else 1.0,
        len(set(lines)) / len(lines),
        min(1.0, (counts[_LINE] + 1) / n),
    ])


@dataclass(frozen=True)
class PreferenceModel:
    """Standardised linear strength and the strength at which a text is accepted."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, shapes: np.ndarray) -> np.ndarray:
        strength = np.clip((shapes - self.mean) / self.scale, -8, 8) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(strength, -30, 30)))


UNTRAINED = PreferenceModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0)


def fit_preferences(shapes: np.ndarray, preferred: np.ndarray, pairs_per_text: int = 8, steps: int = 400,
                    l2: float = 1e-3, seed: int = 7) -> PreferenceModel:
    """Learn strengths from pairs of a preferred and a rejected text.

    Every text takes part in ``pairs_per_text`` pairs at least. The threshold
    is the quantile of the training strengths that separates the two kinds
    best, both kinds weighing the same.
    """
    good, bad = np.flatnonzero(preferred == 1), np.flatnonzero(preferred == 0)
    if not len(good) or not len(bad):
        return UNTRAINED
    mean, scale = shapes.mean(axis=0), shapes.std(axis=0)
    scale = np.where(scale > 1e-9, scale, 1.0)
    x = np.clip((shapes - mean) / scale, -8, 8)
    random = np.random.default_rng(seed)
    pairs = pairs_per_text * max(len(good), len(bad))
    difference = x[np.resize(random.permutation(good), pairs)] - x[np.resize(random.permutation(bad), pairs + 1)[1:]]
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(steps):
        doubt = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        gradient = difference.T @ doubt / pairs - l2 * weights
        speed = 0.9 * speed + gradient
        weights = weights + 0.3 * speed
    strength = x @ weights
    cuts = np.quantile(strength, np.linspace(0, 1, 1001), method="linear")
    above_good = 1 - np.searchsorted(np.sort(strength[good]), cuts) / len(good)
    above_bad = 1 - np.searchsorted(np.sort(strength[bad]), cuts) / len(bad)
    gain = above_good - above_bad
    return PreferenceModel(mean, scale, weights, float(np.median(cuts[gain >= gain.max() - 1e-12])))


def train_ranker(documents: DataFrame, labels: DataFrame, label: str = "quality",
                 max_texts: int = 6000) -> PreferenceModel:
    """Fit on at most ``max_texts`` labelled documents, the ones whose ids hash lowest.

    ``labels`` holds ``doc_id`` and a 0/1 column; rows with nulls don't count.
    Only the sample's feature vectors reach the driver, never texts.
    """
    sample = (labels.select("doc_id", F.col(label).cast("int").alias("_label"))
              .where("doc_id is not null and _label in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(max_texts))
    shape = F.pandas_udf(lambda texts: pd.Series([text_shape(t) for t in texts]), "array<double>")
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "_label", shape("text").alias("_shape")).toPandas())
    if rows.empty:
        return UNTRAINED
    rows = rows.sort_values(["doc_id", "_label"], kind="stable")
    return fit_preferences(np.stack(rows["_shape"].to_list()), rows["_label"].to_numpy())


def quality_score(model: PreferenceModel, text: str = "text") -> Column:
    """Score between 0 and 1 of each whole text; 0.5 and more means accepted."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(model.scores(np.stack([text_shape(t) for t in texts])))

    return score(F.col(text))
