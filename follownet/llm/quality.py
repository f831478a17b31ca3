"""A text quality classifier learned from trusted good documents and unlabelled web text.

Only positive labels are learned from.  The risk over the unseen negatives is
what the unlabelled text has beyond the share of positives in it; it is kept
from going below zero, which would mean overfitting (non-negative
positive-unlabelled risk).  The model is linear over the byte frequencies of a
text and a few measures of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from follownet.llm.batches import by_text_size, map_batches, with_array, with_field

BLOCK = 1 << 20  # bytes of a long text counted at once


def text_features(text: str) -> np.ndarray:
    """Relative frequency of each byte, then measures of the words and lines; all zero for an empty text."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return np.zeros(262, np.float32)
    counts = sum(np.bincount(np.frombuffer(data[i : i + BLOCK], np.uint8), minlength=256) for i in range(0, len(data), BLOCK))
    distinct = len(set(words))
    measures = (
        distinct / len(words),
        np.log1p(len(words)) / 10,
        np.log(distinct) / np.log(len(words) + 1),
        min(len(data) / len(words), 100) / 10,
        counts[65:91].sum() / max(1, counts[65:91].sum() + counts[97:123].sum()),
        (counts[10] + 1) / len(words),
    )
    return np.concatenate([np.sqrt(counts / len(data)), measures]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that each row is good text."""
        return sigmoid((features - self.center) / self.scale @ self.weights + self.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.03, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss, by Adam on all rows."""
    everything = np.concatenate([good, unlabelled]).astype(np.float64)
    center, scale = everything.mean(0), everything.std(0) + 1e-3
    p, u = (good - center) / scale, (unlabelled - center) / scale
    weights = np.zeros(p.shape[1] + 1)
    p, u = np.c_[p, np.ones(len(p))], np.c_[u, np.ones(len(u))]
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        at_p, at_u = sigmoid(p @ weights), sigmoid(u @ weights)
        # The loss of calling x negative is -log(1 - s(x)); its gradient in the margin is s(x).
        negative = -np.log1p(-np.minimum(at_u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(at_p, 1 - 1e-12)).mean()
        negative_slope = at_u @ u / len(u) - prior * (at_p @ p) / len(p)
        if negative >= 0:
            slope = negative_slope - prior * ((1 - at_p) @ p) / len(p)
        else:
            slope = -negative_slope
        slope[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(center, scale, weights[:-1], float(weights[-1]))


def add_features(documents: DataFrame, name: str = "features") -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text"):
            rows = [text_features(t) for t in batch.column("text").to_pylist()]
            yield with_array(batch, name, pa.array(rows, pa.list_(pa.float32())))

    return map_batches(documents, run, with_field(documents.schema, name, T.ArrayType(T.FloatType())))


def fit(documents: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = 20_000) -> QualityModel | None:
    """Learn from the documents that ``labels`` calls good (quality 1) and from unlabelled ones.

    ``usable`` is a condition on ``doc_id`` that training rows must meet.  At
    most ``max_rows`` good and ``max_rows`` unlabelled documents are used,
    picked by a hash of their id; rows that share an id count as one.  The
    class prior is the share of good ones among all usable labels.  Returns
    None if there is no good example.
    """
    usable = F.lit(True) if usable is None else usable
    trusted = labels.where(usable & F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
    prior = trusted.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    if not prior:
        return None
    pick = lambda ids: ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    chosen = pick(trusted.where("quality = 1").select("doc_id")).withColumn("good", F.lit(True)).unionByName(
        pick(documents.where(usable).select("doc_id")).withColumn("good", F.lit(False))
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # 2 * max_rows ids at most
    rows = add_features(sample).groupBy("doc_id", "good").agg(F.min("features").alias("features")).select("good", "features").toArrow()
    features = np.array(rows.column("features").combine_chunks().flatten()).reshape(-1, 262)
    good = rows.column("good").to_numpy()
    if not good.any() or good.all():
        return None
    return train(features[good], features[~good], min(prior, 0.99))


def score(documents: DataFrame, model: QualityModel | None, name: str = "score") -> DataFrame:
    """Add the probability that a text is good: 0 for null and blank texts, 1 for all others without a model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text"):
            features = np.array([text_features(t) for t in batch.column("text").to_pylist()])
            scores = np.where(features.any(1), 1.0 if model is None else model.score(features), 0.0)
            yield with_array(batch, name, pa.array(scores, pa.float64()))

    return map_batches(documents, run, with_field(documents.schema, name, T.DoubleType()))


def held_out() -> Column:
    """Documents whose labels are kept for measuring: a fifth, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    model = fit(documents, labels, ~held_out())
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
