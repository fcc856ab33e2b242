"""Quality scores by pairwise ranking.

A Bradley-Terry model: the chance that one text beats another is the logistic
function of the difference of their scores. Scores are linear in the text's
features, so learning is a logistic regression on feature differences of all pairs of
one good and one poor text. Texts of nearly the same score weigh alike in it, so sums
over the texts of each narrow range of scores stand for all pairs, and Spark adds them
up over every labelled text. A quantile of the scores sets the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlens.llm.labelled import id_remainder, score_texts
from yardlens.llm.text_arrays import text_chunks, utf8_buffer, word_hashes

# Ranges of scores that are told apart while learning.
RANGES = 200
THRESHOLD = 0.3
# Every feature is cut at this many quantiles, which lets a linear score bend.
CUTS = 12

_KINDS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"|",
    b"#$%&*@^~<>=+_{}[]\\/",
    b"'\"()-",
    bytes(range(128, 256)),
]


def text_features(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of plain measures for each text: shares of character kinds, lengths and repetition."""
    sizes = np.diff(offsets)
    columns = []
    total = np.zeros(len(raw) + 1, np.int64)
    for kind in _KINDS:
        member = np.zeros(256, np.uint8)
        member[list(kind)] = 1
        np.cumsum(member[raw], out=total[1:])
        columns.append(np.diff(total[offsets]) / np.maximum(sizes, 1))
    words, first = word_hashes(raw, offsets)
    counts = np.diff(first)
    columns += [np.log1p(sizes), np.log1p(counts), sizes / np.maximum(counts, 1)]
    pairs = words[:-1] * np.uint64(3) + words[1:] if len(words) else words
    spans = list(zip(first[:-1].tolist(), first[1:].tolist(), strict=True))
    columns.append(np.array([len(np.unique(words[a:b])) / max(b - a, 1) for a, b in spans]))
    columns.append(np.array([len(np.unique(pairs[a : b - 1])) / (b - a - 1) if b - a > 1 else 1.0 for a, b in spans]))
    return np.stack(columns, axis=1) if len(sizes) else np.zeros((0, len(_KINDS) + 5))


@dataclass
class QualityModel:
    """Cut points of each feature, the worth of passing each, and the score's threshold."""

    cuts: np.ndarray
    worth: np.ndarray
    threshold: float = 0.0

    def raw_scores(self, features: np.ndarray) -> np.ndarray:
        out = np.zeros(len(features))
        for column, cuts, worth in zip(features.T, self.cuts, self.worth, strict=True):
            out += np.concatenate([[0.0], np.cumsum(worth)])[np.searchsorted(cuts, column, side="right")]
        return out

    def scores(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Quality (0 to 1) of each text; the threshold of the raw scores maps to ``THRESHOLD``."""
        above = self.raw_scores(text_features(raw, offsets)) - self.threshold
        return 1 / (1 + np.exp(-np.clip(above + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def features_of(texts: list[str], chunk: int = 200) -> np.ndarray:
    """Features of a list of texts."""
    found = [text_features(np.zeros(0, np.uint8), np.zeros(1, np.int64))]
    for start in range(0, len(texts), chunk):
        encoded = [text.encode() for text in texts[start : start + chunk]]
        offsets = np.concatenate([[0], np.cumsum([len(text) for text in encoded])]).astype(np.int64)
        found.append(text_features(np.frombuffer(b"".join(encoded), np.uint8), offsets))
    return np.concatenate(found)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


# Adds up an array that a function finds from the features and labels of some texts, over all texts.
Total = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


def _ranges(model: QualityModel) -> tuple[float, float]:
    """The lowest score that a text can have, and the width of a range of scores."""
    sums = np.concatenate([np.zeros((len(model.worth), 1)), np.cumsum(model.worth, axis=1)], axis=1)
    low, high = sums.min(axis=1).sum(), sums.max(axis=1).sum()
    return low, max(high - low, 1e-9) / RANGES


def _places(scores: np.ndarray, good: np.ndarray, low: float, width: float) -> np.ndarray:
    """Range of each score; those of good texts come after those of poor ones."""
    return np.clip((scores - low) / width, 0, RANGES - 1).astype(np.int64) + RANGES * good


def _counts(total: Total, models: list[QualityModel]) -> np.ndarray:
    """Poor and good texts in each range of scores, for each model."""

    def count(features: np.ndarray, good: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(_places(m.raw_scores(features), good, *_ranges(m)), minlength=2 * RANGES) for m in models]).astype(float)

    return total(count).reshape(len(models), 2, RANGES)


def _loss(model: QualityModel, counts: np.ndarray, penalty: float) -> float:
    """Mean surprise at the better text of a pair, and the penalty on large worths."""
    poor, good = counts / counts.sum(axis=1, keepdims=True)
    gaps = _ranges(model)[1] * (np.arange(RANGES)[:, None] - np.arange(RANGES))
    return float(good @ np.logaddexp(0, -gaps) @ poor + penalty / 2 * (model.worth**2).sum())


def _newton_step(total: Total, model: QualityModel, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Where the quadratic approximation of the loss has its minimum, as seen from the model."""
    low, width = _ranges(model)
    poor, good = counts / counts.sum(axis=1, keepdims=True)
    won = _sigmoid(width * (np.arange(RANGES)[:, None] - np.arange(RANGES)))
    bend = won * (1 - won)
    size = np.repeat(1 / counts.sum(axis=1), RANGES)
    weight = np.concatenate([good @ bend, bend @ poor]) * size

    def moments(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        passed = (features[:, :, None] >= model.cuts).reshape(len(features), -1).astype(float)
        places = _places(model.raw_scores(features), labels, low, width)
        sums = np.eye(2 * RANGES)[places].T @ passed
        return np.concatenate([sums, passed.T @ (passed * weight[places, None])])

    found = total(moments).reshape(-1, model.worth.size)
    in_poor, in_good = (found[: 2 * RANGES] * size[:, None]).reshape(2, RANGES, -1)
    slope = ((1 - won) @ poor) @ in_good - (good @ (1 - won)) @ in_poor - penalty * model.worth.ravel()
    across = in_good.T @ bend @ in_poor
    curve = found[2 * RANGES :] - across - across.T + penalty * np.eye(len(slope))
    return np.linalg.solve(curve, slope).reshape(model.worth.shape)


def _score_quantile(total: Total, model: QualityModel, share: float) -> float:
    """The score below which ``share`` of all texts lie, to a 40,000th of the possible scores."""
    low, width = _ranges(model)
    before = 0.0
    for _ in range(2):
        edges = low + width * np.arange(RANGES + 1)
        inside = total(lambda features, good, edges=edges: np.bincount(
            np.searchsorted(edges, model.raw_scores(features), side="right"), minlength=RANGES + 2).astype(float))
        reached = np.cumsum(inside)
        at = int(np.clip(np.searchsorted(reached, share * reached[-1]), 1, RANGES))
        low, width = edges[at - 1], width / RANGES
    return float(low)


def fit_ranking(total: Total, cuts: np.ndarray, poor_share: float, rounds: int = 20, penalty: float = 1e-3) -> QualityModel:
    """Fit scores on all pairs of a good and a poor text, by Newton's method.

    ``poor_share`` is the share of poor texts among all labelled ones; the threshold is
    that quantile of the scores.
    """
    model = QualityModel(cuts, np.zeros(cuts.shape))
    counts = _counts(total, [model])[0]
    loss = _loss(model, counts, penalty)
    for _ in range(rounds):
        step = _newton_step(total, model, counts, penalty)
        tried = [QualityModel(cuts, model.worth + step / part) for part in (1, 2, 4, 16)]
        found = _counts(total, tried)
        losses = [_loss(*pair, penalty) for pair in zip(tried, found, strict=True)]
        best = int(np.argmin(losses))
        if losses[best] > loss * (1 - 1e-4):
            break
        model, counts, loss = tried[best], found[best], losses[best]
    # Sums depend on the order of the texts in their last digits, which are dropped.
    model = QualityModel(cuts, np.round(model.worth, 6))
    model.threshold = _score_quantile(total, model, poor_share)
    return model


def _unfitted() -> QualityModel:
    return QualityModel(np.zeros((len(_KINDS) + 5, 0)), np.zeros((len(_KINDS) + 5, 0)))


_SHARES = np.linspace(0, 1, CUTS + 2)[1:-1]


def fit_quality(texts: list[str], good: np.ndarray, poor_share: float) -> QualityModel:
    """Fit on texts in memory; without both classes all scores are equal."""
    features = features_of(texts)
    if len(features) == 0 or good.min() == good.max():
        return _unfitted()
    # Poor texts may lie beyond all quantiles of the good ones, so both sets give cuts.
    cuts = np.concatenate([np.quantile(rows, _SHARES, axis=0, method="inverted_cdf") for rows in (features, features[good == 0])])
    return fit_ranking(lambda measure: measure(features, good), np.sort(cuts.T, axis=1), poor_share)


def _feature_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_chunks(whole, "text"):
            features = text_features(*utf8_buffer(batch.column("text")))
            lists = pa.ListArray.from_arrays(np.arange(len(features) + 1, dtype=np.int32) * features.shape[1], features.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "features"])


def _total_of(rows: DataFrame) -> Total:
    """Sums over all rows of ``features`` and ``good``, added up between the tasks."""

    def total(measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in batches:
                if batch.num_rows:
                    features = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                    part = measure(features, batch.column("good").to_numpy())
                    found = part if found is None else found + part
            if found is not None:
                yield pa.RecordBatch.from_pydict({"sums": pa.array([found.tobytes()], pa.binary())})

        parts = rows.mapInArrow(run, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums))
        return parts.treeReduce(np.add)

    return total


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all labelled documents outside the held-out fifth.

    Null labels, and null texts, teach nothing.
    """
    learnable = id_remainder("doc_id", 5) != 0
    poor_share = labels.where(learnable).agg(F.avg(F.lit(1) - F.col("quality"))).first()[0]
    usable = labels.where(learnable & F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("good")).distinct()
    texts = documents.where(learnable & F.col("text").isNotNull()).select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    # Features are found before the join, so that texts are never shuffled.
    rows = texts.mapInArrow(_feature_rows, f"doc_id {kind}, features array<double>").join(usable, "doc_id").select("features", "good").persist()
    poor = F.col("good") == 0
    columns = [F.col("features")[i] for i in range(len(_KINDS) + 5)]
    quantiles = [F.percentile_approx(x, _SHARES.tolist(), 10_000) for c in columns for x in (c, F.when(poor, c))]
    found = rows.agg(F.count_if(poor), F.count_if(~poor), *quantiles).first()
    if found[0] and found[1]:
        cuts = np.sort(np.array(found[2:]).reshape(len(columns), -1), axis=1)
        model = fit_ranking(_total_of(rows), cuts, poor_share)
    else:
        model = _unfitted()
    rows.unpersist()
    return model


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every text in ``documents``, learnt from ``labels``.

    Documents whose id hashes into the held-out fifth are scored but not learnt
    from. Null and empty texts are scored as texts without characters.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_on_labels(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_texts(documents, model).select(
        "doc_id",
        F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
