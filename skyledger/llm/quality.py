"""Text quality: random-indexing word vectors, pooled per document, feed a
two-layer network whose probabilities are calibrated by a temperature.

Every word, and every shape of a word (``Xx`` for ``Word``, ``x*`` for
``word***``), has a fixed random index vector.  A word's vector is its index
vector plus the mean index vector of the words around it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.descent import Adam, sigmoid
from skyledger.llm.text import SPACED, span_hashes, word_spans
from skyledger.sources.tables import read_table

#: Words and shapes share this many vectors of this length.
BUCKETS, WIDTH = 1 << 14, 32
CONTEXT_WORDS = 2
HIDDEN = 24
#: The model is fitted on at most this many labelled documents.
SAMPLE_ROWS = 4096
#: Every this many-th of them sets the temperature instead.
CALIBRATION_SHARE = 5
EPOCHS = 150

_LOWER, _UPPER, _DIGIT = 1, 2, 3
#: What a byte adds to a word's shape: its kind, or itself for punctuation.
_KINDS = np.array([
    _LOWER if 97 <= b <= 122 else _UPPER if 65 <= b <= 90 else _DIGIT if 48 <= b <= 57 else b + 4 for b in range(128)
] + [0] * 128, np.uint64)


def words_and_shapes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and of every word's shape, in order."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    starts, ends = word_spans(data)
    kinds = _KINDS[data]
    new = np.ones(len(data), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[starts] = True
    new &= kinds > 0
    at = np.concatenate([[0], np.cumsum(new)])
    shapes = span_hashes(kinds[new], at[starts], at[ends])
    words = span_hashes(SPACED[data], starts, ends)
    return tuple((x & np.uint64(BUCKETS - 1)).astype(np.int64) for x in (words, shapes))


def index_vectors() -> np.ndarray:
    """Sparse vectors of -1, 0 and 1, the same in every run."""
    return np.random.default_rng(0).choice([-1, 0, 0, 0, 0, 1], (BUCKETS, WIDTH)).astype(np.float32)


def context_vectors(texts: list[str | None]) -> np.ndarray:
    """The vectors of words and shapes, learned from these texts."""
    index, total, seen = index_vectors(), np.zeros((BUCKETS, WIDTH), np.float32), np.zeros(BUCKETS, np.float32)
    for text in texts:
        for buckets in words_and_shapes(text):
            for apart in range(1, CONTEXT_WORDS + 1):
                left, right = buckets[:-apart], buckets[apart:]
                np.add.at(total, left, index[right])
                np.add.at(total, right, index[left])
                seen += np.bincount(left, minlength=BUCKETS) + np.bincount(right, minlength=BUCKETS)
    return index + total / np.maximum(seen, 1)[:, None]


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """A document's features: the mean vector of its words, that of their
    shapes, its length, and how much it repeats itself."""
    words, shapes = words_and_shapes(text)
    n = len(words)
    if not n:
        return np.zeros(2 * WIDTH + 3, np.float32)
    means = []
    for buckets in (words, shapes):
        found, times = np.unique(buckets, return_counts=True)
        means.append(times.astype(np.float32) @ vectors[found] / n)
        distinct = len(found) if buckets is words else distinct
    return np.concatenate([*means, [np.log1p(n), distinct / n ** 0.8, (words[1:] == words[:-1]).mean() if n > 1 else 0]]).astype(np.float32)


def _trust(features: np.ndarray) -> np.ndarray:
    """How far each feature of a document counts: the mean vector of a few words
    says little."""
    words = np.expm1(features[:, 2 * WIDTH:2 * WIDTH + 1])
    return np.hstack([np.repeat(words / (words + 20), WIDTH, axis=1), np.repeat(words / (words + 2), WIDTH + 3, axis=1)])


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale * _trust(features)

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh(self.inputs(features) @ w1 + b1) @ w2 + b2

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is of good quality."""
        if not len(texts):
            return np.zeros(0)
        return sigmoid(self.logits(np.stack([pooled(t, self.vectors) for t in texts])) / self.temperature)


def _fit_layers(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Minimise the log loss with a small weight penalty."""
    rng = np.random.default_rng(1)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(())]
    descent = Adam(layers, rate=0.003)
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            w1, b1, w2, b2 = layers
            hidden = np.tanh(x[rows] @ w1 + b1)
            error = (sigmoid(hidden @ w2 + b2) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - hidden ** 2)
            descent.step([x[rows].T @ back + 1e-3 * w1, back.sum(axis=0), hidden.T @ error + 1e-3 * w2, error.sum()])
    return layers


def fit(texts: list[str | None], labels: np.ndarray) -> QualityModel:
    """Fit vectors, network and temperature on labelled texts."""
    held = np.arange(len(texts)) % CALIBRATION_SHARE == 0
    vectors = context_vectors([t for t, h in zip(texts, held) if not h])
    x = np.stack([pooled(t, vectors) for t in texts])
    y = np.asarray(labels, float)
    if held.all():
        held = ~held
    model = QualityModel(vectors, x[~held].mean(axis=0), x[~held].std(axis=0) + 1e-3, [])
    model.layers = _fit_layers(model.inputs(x[~held]), y[~held])
    if held.any():
        logits, options = model.logits(x[held]), np.geomspace(0.5, 8, 40)
        losses = [np.logaddexp(0, np.where(y[held] == 1, -1, 1) * logits / t).mean() for t in options]
        model.temperature = float(options[int(np.argmin(losses))])
    return model


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Learn ``labels.quality`` from the texts of ``docs``; None without a
    labelled document.  Where there are more than ``sample_rows`` of them, those
    with the smallest hashes of their ids are used, so the sample that reaches
    the driver is bounded."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = (
        docs.select("doc_id").join(known, "doc_id").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas()
    sample = sample.drop_duplicates("doc_id").sort_values("doc_id")
    if sample.empty:
        return None
    return fit(sample.text.tolist(), sample.quality.to_numpy())


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, and
    ``predicted``: 1 from 0.5 on, else 0.

    Null texts count as empty ones, which get a score like any other text.
    Without a model, every score is 0.5.  New columns replace columns of the
    same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()) if shared.value else np.full(len(texts), 0.5))

    return docs.withColumn("score", score(text_col)).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from labels of two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs.where(~held_out), read_table(spark, tables_dir, "labels"))
    return score_quality(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "score", "predicted")
