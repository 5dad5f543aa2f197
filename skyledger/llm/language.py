"""Language identification: multinomial naive Bayes over hashed n-grams of
characters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.tables import read_table

#: n-grams of one to three characters fall into this many buckets.
BUCKETS = 1 << 15
ORDERS = 3
MULTIPLIERS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9]
UNKNOWN = "und"


def buckets_of(text: str) -> np.ndarray:
    """The bucket of every n-gram of a text, which gets a space at either end."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    found, total = [], np.zeros(len(chars), np.uint64)
    for order, multiplier in enumerate(MULTIPLIERS[:ORDERS]):
        total = total[:len(chars) - order] + (chars[order:] + np.uint64(1)) * np.uint64(multiplier)
        found.append((total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - 15))
    return np.concatenate(found).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-grams of this task by language and bucket."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
            own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            own += np.bincount(buckets_of(text.as_py()), minlength=BUCKETS)
    for lang, own in counts.items():
        at = np.flatnonzero(own)
        yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "bucket": at.astype(np.int32), "n": own[at]})


class LanguageModel:
    """Log-probabilities of every bucket in every language."""

    def __init__(self, langs: list[str], counts: np.ndarray, texts: np.ndarray):
        self.langs = langs
        self.log_probs = np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)).astype(np.float32)
        self.priors = np.log(texts / texts.sum())

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability.  n-grams of a text aren't
        independent, so their evidence counts by the square root of its length:
        the probability then says more than 0 or 1."""
        bucket, n = np.unique(buckets_of(text), return_counts=True)
        logs = self.log_probs[:, bucket] @ n.astype(np.float32)
        scores = self.priors + logs / np.sqrt(n.sum())
        best = int(np.argmax(self.priors + logs))
        return self.langs[best], float(1 / np.exp(scores - scores[best]).sum())


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn from every row that has a text and a language; None if there are
    none.  The counts of all texts are added up in Spark; the model has one row
    of 32,768 numbers for each language."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    texts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy("lang").collect()}
    if not texts:
        return None
    langs = list(texts)
    counts = np.zeros((len(langs), BUCKETS))
    summed = rows.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[summed.lang.map({x: i for i, x in enumerate(langs)}), summed.bucket] = summed.n
    return LanguageModel(langs, counts, np.array(list(texts.values()), float))


def predict_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that
    language.

    A text without a letter, an empty or a null one has the language ``und``
    and the score 0; so has every text where the model learned from no row.
    New columns replace columns of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(t) if shared.value and t and any(map(str.isalpha, t)) else (UNKNOWN, 0.0) for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    predicted = docs.withColumn("lang_pred", predict(text_col))
    return predicted.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out))
    return predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")
