"""Toxicity classifier: logistic regression over hashed word patterns, trained
with FTRL-Proximal.

A text's features are its words, its pairs of neighbouring words and its pairs
with one word between them, each hashed to one of 2^20 coordinates and counted
once. FTRL-Proximal keeps a learning rate per coordinate and sets the weight of
a coordinate to exactly 0 until its evidence exceeds the L1 bound, so the model
is a short list of (coordinate, weight), small enough to go to every task.

Null and empty texts have no features and get the base score. Without labels
of both kinds every text scores below 0.5. Other columns are left alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight.llm.words import WordHashes, windows

BITS = 20
_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_hashes = WordHashes(clean=lambda word: word.strip(_PUNCTUATION))


def word_patterns(text: str | None, bits: int = BITS) -> np.ndarray:
    """Coordinates of the words, word pairs and skip pairs of a whole text (with repeats)."""
    words = _hashes.of((text or "").lower().encode("utf-8", "replace").split())
    found = [windows(words, offsets) for offsets in ((0,), (0, 1), (0, 2))]
    found[2] = found[2] ^ np.uint64(0x5BD1E995 << 32)  # a skip pair differs from the pair of the same words
    return (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.uint32)


@dataclass(frozen=True)
class SparseLogistic:
    """Non-zero weights by coordinate, ascending, and the intercept."""

    coordinates: np.ndarray
    weights: np.ndarray
    intercept: float
    bits: int = BITS

    def table(self) -> np.ndarray:
        dense = np.zeros(1 << self.bits, dtype=np.float32)
        dense[self.coordinates] = self.weights
        return dense

    def score(self, patterns: np.ndarray, table: np.ndarray) -> float:
        held = patterns[table[patterns] != 0]
        return float(1 / (1 + np.exp(-np.clip(self.intercept + table[np.unique(held)].sum(), -30, 30))))


def fit_ftrl(texts: list[np.ndarray], toxic: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 30.0,
             l2: float = 0.1, epochs: int = 4, bits: int = BITS, seed: int = 11) -> SparseLogistic:
    """Pass over the texts ``epochs`` times, one FTRL-Proximal step per text.

    ``texts`` holds distinct coordinates per text. The rarer label weighs more,
    so that both labels count the same in total.
    """
    total, share = len(toxic), float(np.mean(toxic)) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return SparseLogistic(np.zeros(0, np.uint32), np.zeros(0, np.float32), -2.0, bits)
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)
    bias_z = bias_n = 0.0

    def weight(z_part, n_part, l1_bound):
        return np.where(np.abs(z_part) <= l1_bound, 0.0,
                        -(z_part - np.sign(z_part) * l1_bound) / ((beta + np.sqrt(n_part)) / alpha + l2))

    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(total):
            at = texts[i]
            w, bias = weight(z[at], n[at], l1), float(weight(bias_z, bias_n, 0.0))
            p = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30)))
            gradient = (p - toxic[i]) * (0.5 / share if toxic[i] else 0.5 / (1 - share))
            sigma = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - sigma * w
            n[at] += gradient**2
            bias_z += gradient - (np.sqrt(bias_n + gradient**2) - np.sqrt(bias_n)) / alpha * bias
            bias_n += gradient**2
    w = weight(z, n, l1)
    used = np.flatnonzero(w)
    return SparseLogistic(used.astype(np.uint32), w[used].astype(np.float32), float(weight(bias_z, bias_n, 0.0)), bits)


def train_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                   max_texts: int = 5000) -> SparseLogistic:
    """Fit on at most ``max_texts`` labelled documents, the ones whose ids hash lowest.

    ``labels`` holds ``doc_id`` and a 0/1 column; rows with nulls don't count.
    Only the sample's coordinates reach the driver, never texts.
    """
    sample = (labels.select("doc_id", F.col(label).cast("int").alias("_label"))
              .where("doc_id is not null and _label in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(max_texts))
    patterns = F.pandas_udf(lambda texts: pd.Series([np.unique(word_patterns(t)).tobytes() for t in texts]), "binary")
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "_label", patterns("text").alias("_patterns")).toPandas())
    rows = rows.sort_values(["doc_id", "_label"], kind="stable")
    return fit_ftrl([np.frombuffer(p, np.uint32) for p in rows["_patterns"]], rows["_label"].to_numpy(dtype=float))


def toxicity_score(model: SparseLogistic, text: str = "text") -> Column:
    """Score between 0 and 1 of each whole text; 0.5 and more means toxic."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        table = model.table()
        return pd.Series([model.score(word_patterns(t, model.bits), table) for t in texts], dtype="float64")

    return score(F.col(text))
