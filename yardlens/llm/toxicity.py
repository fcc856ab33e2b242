"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text is the set of hashed character n-grams it contains. Each feature is scaled by
the logarithm of how much more often toxic texts hold it than clean ones; a
logistic regression on the scaled features gives the weights. Scoring is one pass
over the bytes of every text with a fixed table of weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlens.llm.labelled import id_remainder, labelled_sample, score_texts
from yardlens.llm.text_arrays import mix64

# N-grams of bytes, A-Z lower-cased, hashed into 2**BITS features.
LENGTHS = (6, 8)
BITS = 18
# Most labelled rows of each class that the model is fitted on.
SAMPLE_PER_CLASS = 3_000
THRESHOLD = 0.7
# Features in fewer texts, or nearly as common in either class, are left out.
MIN_TEXTS = 5
MIN_RATIO = 1.0

_CODES = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_CODES[65:91] = _CODES[97:123]
# White space and ASCII punctuation all mark the end of a word.
_CODES[[c for c in range(128) if not chr(c).isalnum()]] = _CODES[32]
_SHIFTS = (mix64(np.arange(1, max(LENGTHS) + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)


def ngram_features(raw: np.ndarray) -> np.ndarray:
    """Hashed n-grams at every position of one text, with repeats."""
    codes = _CODES[raw]
    found = []
    for n in LENGTHS:
        if len(raw) < n:
            continue
        rolled = np.full(len(raw) - n + 1, n, np.uint32)
        for k in range(n):
            rolled += codes[k : len(raw) - n + 1 + k] * _SHIFTS[k]
        rolled ^= rolled >> np.uint32(15)
        rolled *= np.uint32(0x2C1B3C6D)
        found.append(rolled >> np.uint32(32 - BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _distinct_features(text: str) -> np.ndarray:
    return np.unique(ngram_features(np.frombuffer(text.encode(), np.uint8)))


@dataclass
class ToxicityModel:
    """Weight of each feature's presence, and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Toxicity (0 to 1) of each text in a buffer."""
        logits = np.full(len(offsets) - 1, self.intercept)
        last = np.zeros(1 << BITS, np.int32)
        for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            features = ngram_features(raw[start:end])
            places = np.arange(len(features), dtype=np.int32)
            last[features] = places
            logits[i] += self.weights[features[last[features] == places]].sum(dtype=np.float64)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit_toxicity(texts: list[str], toxic: np.ndarray, rounds: int = 120, penalty: float = 1e-3) -> ToxicityModel:
    """Fit the scaled logistic regression; without both classes the score is constant."""
    toxic = np.asarray(toxic, float)
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0 if len(toxic) == 0 else float(8 * toxic[0] - 4))
    width = 1 << BITS
    totals = np.zeros((2, width))
    for text, label in zip(texts, toxic.astype(int), strict=True):
        totals[label, _distinct_features(text)] += 1
    in_clean, in_toxic = totals
    ratio = np.log((in_toxic + 1) / (toxic.sum() + 2)) - np.log((in_clean + 1) / (len(toxic) - toxic.sum() + 2))
    ratio[(in_toxic + in_clean < MIN_TEXTS) | (np.abs(ratio) < MIN_RATIO)] = 0
    # Features are made again rather than kept: few of them are useful.
    rows = [found[ratio[found] != 0] for found in map(_distinct_features, texts)]
    features = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    scaled = ratio[features]
    # Both classes weigh the same, however rare toxic texts are. Adam on the full sample.
    weight = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (len(toxic) - toxic.sum()))
    weights, intercept = np.zeros(width), 0.0
    first, second = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, rounds + 1):
        logits = np.bincount(owner, scaled * weights[features], len(rows)) + intercept
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic) * weight
        gradient = np.append(np.bincount(features, scaled * error[owner], width) + penalty * weights, error.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        move = 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights -= move[:-1]
        intercept -= move[-1]
    return ToxicityModel((weights * ratio).astype(np.float32), float(intercept))


def fit_on_labels(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents outside the held-out third."""
    sample = labelled_sample(documents, labels, "toxic", per_class, id_remainder("doc_id", 3) != 1)
    return fit_toxicity(sample["text"].tolist(), sample["label"].to_numpy())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text in ``documents``, learnt from ``labels``.

    Documents whose id hashes into the held-out third are scored but not learnt
    from. Null and empty texts get the score of a text without features.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_on_labels(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_texts(documents, model).select(
        "doc_id",
        F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
